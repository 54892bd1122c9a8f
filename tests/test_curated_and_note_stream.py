"""Curated-table merge laws and streamed note scoring, on rows built here."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from heliofeat.plans import notes
from heliofeat.sources import curated
from heliofeat.streaming import notes as note_streams

SCHEMA = ("reading_id long, sensor_id long, station_id long, pk double, read_at string, time string, "
          "temperature double, solarpower double, rawdata double, received_at string")


def deliveries(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("read_at", F.to_timestamp_ntz("read_at")).withColumn("received_at", F.to_timestamp_ntz("received_at"))


def test_older_delivery_never_replaces_newer_and_reruns_change_nothing(spark, workdir):
    # Made-up deliveries of one measurement: a first reading and a later correction.
    first = (1, 7, 1001, 5.0, "2026-06-01 10:00:00", "AM", 20.0, 100.0, 0.1, "2026-06-01 10:00:04")
    fixed = (9, 7, 1001, 5.0, "2026-06-01 10:00:00", "AM", 20.0, 120.0, 0.1, "2026-06-03 08:00:00")
    other = (2, 8, 1001, 1.0, "2026-06-01 10:10:00", " pm", None, float("nan"), None, "2026-06-01 10:10:03")
    root = f"{workdir}/curated"
    curated.merge_deliveries(spark, root, deliveries(spark, [fixed, other]))
    curated.merge_deliveries(spark, root, deliveries(spark, [first]))
    curated.merge_deliveries(spark, root, deliveries(spark, [first, first]))
    rows = {(r.sensor_id, r.pk): r for r in curated.read_curated(spark, root).collect()}
    # Neither of the two later batches holds anything newer, so neither wrote a version.
    assert len(rows) == 2 and curated.current_version(spark, root) == 1
    assert rows[(7, 5.0)].reading_id == 9 and rows[(7, 5.0)].solarpower == 120.0
    kept = rows[(8, 1.0)]
    newest = (11, 7, 1001, 5.0, "2026-06-01 10:00:00", "AM", 20.0, 130.0, 0.1, "2026-06-04 08:00:00")
    assert curated.merge_deliveries(spark, root, deliveries(spark, [newest, first])) == 2
    assert {r.reading_id for r in curated.read_curated(spark, root).collect()} == {11, 2}
    assert kept.time == " pm" and kept.temperature is None and str(kept.solarpower) == "nan"


def test_merge_leaves_stored_rows_where_they_are(spark, workdir):
    """Only the changes of a batch are shuffled, not the whole table; here for a replaced, a new and an old delivery."""
    row = lambda reading, pk, day: (reading, 7, 1001, pk, "2026-06-01 10:00:00", "AM", 20.0, 100.0, 0.1, f"2026-06-{day} 10:00:04")
    stored = deliveries(spark, [row(1, 1.0, "02"), row(2, 2.0, "05"), row(3, 3.0, "02")]).select(*curated.COLUMNS)
    changes = curated.newer_deliveries(stored, deliveries(spark, [row(4, 1.0, "03"), row(5, 2.0, "04"), row(6, 4.0, "03")]))
    assert {(r.reading_id, r.replaces) for r in changes.collect()} == {(4, True), (6, False)}
    kept = curated._without_replaced(stored, changes.localCheckpoint())
    assert {r.reading_id for r in kept.collect()} == {2, 3}
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_restarted_stream_with_saved_model_scores_as_the_batch_does(spark, workdir):
    # Made-up technician notes; fault is null for the unreviewed ones.
    texts = [
        ("desiccant pink dome wet", 1), ("moisture inside the dome", 1), ("routine visit all fine", 0),
        ("cleaned glass readings nominal", 0), ("dome cracked water inside", 1), ("cable tight and dry", 0),
        ("pink desiccant replaced dome", None), ("visit nominal glass clean", None), ("water in dome", None),
    ]
    df = spark.createDataFrame([(i + 1, t, f) for i, (t, f) in enumerate(texts)], "note_id long, text string, fault int")
    df = df.withColumn("written_at", F.to_timestamp_ntz(F.lit("2026-06-01 10:00:00")))
    model = notes.fit_fault_classifier(df)
    model.save(f"{workdir}/model")
    landing, out, cp = f"{workdir}/land", f"{workdir}/out", f"{workdir}/cp"
    df.filter("note_id <= 7").coalesce(1).write.parquet(landing, mode="append")
    q = note_streams.note_scoring_writer(spark, PipelineModel.load(f"{workdir}/model"), landing, df.schema, out, cp).trigger(availableNow=True).start()
    q.awaitTermination()
    df.filter("note_id > 7").coalesce(1).write.parquet(landing, mode="append")
    q = note_streams.note_scoring_writer(spark, PipelineModel.load(f"{workdir}/model"), landing, df.schema, out, cp).trigger(availableNow=True).start()
    q.awaitTermination()
    streamed = {r.note_id: (r.probability, r.prediction) for r in spark.read.parquet(out).collect()}
    batch = {r.note_id: (r.probability, r.prediction) for r in notes.score_notes(model, notes.unreviewed(df)).collect()}
    assert streamed.keys() == batch.keys() == {7, 8, 9}
    assert all(abs(streamed[k][0] - batch[k][0]) < 1e-12 and streamed[k][1] == batch[k][1] for k in batch)
