"""Jobs over daily irradiance profiles (24 hourly Wh/m² values per sensor and day):
scaling, norms, cosine transform, principal components, vector entries,
similarity search, day types and the rules and vocabulary of alarm codes.

Each job takes ``(spark, tables_dir)`` and reads ``daily_profiles``. Unless a job
says otherwise it uses complete profiles: 24 values, none null or NaN.
Recomputed profiles (same values, new ``profile_id``) are separate rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.functions.arrays import is_complete_width, is_finite_width, to_array, to_vector, vector_entries
from heliofeat.operators import associations, numeric, similarity, vector_cells, vector_joins, vectors
from heliofeat.tables import fresh_dir, read_table, stored

HOURS = 24
# Distance in Wh/m² under which two days count as alike.
SIMILAR_DAY_DISTANCE = 60.0
# Hours that part a day into three times of similar variation.
DAY_PARTS = [0, 10, 14, 24]


def clear_sky_curve() -> list[float]:
    """Ideal clear-sky day: 1000 * max(0, sin(pi * (h - 5.5) / 12)) for hours 0..23."""
    return [1000.0 * max(0.0, math.sin(math.pi * (h - 5.5) / 12.0)) for h in range(HOURS)]


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_profiles")


def complete_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(profile_id, hourly_wh)`` of profiles with all 24 values present."""
    return (
        _profiles(spark, tables_dir)
        .filter(is_complete_width(F.col("hourly_wh"), HOURS))
        .select("profile_id", "hourly_wh")
    )


_COMPLETE = (
    "hourly_wh IS NOT NULL AND len(hourly_wh) = 24 "
    "AND len(list_filter(hourly_wh, lambda x: x IS NULL OR isnan(x))) = 0"
)


def profile_min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour rescaled to 0..1 by that hour's minimum and maximum over all profiles."""
    df = complete_profiles(spark, tables_dir)
    return numeric.scale_array(df, "hourly_wh", "scaled", "min_max").select("profile_id", "scaled")


MIN_MAX_SQL = f"""
WITH r AS (SELECT profile_id, hourly_wh AS h FROM daily_profiles WHERE {_COMPLETE}),
e AS (SELECT p, min(h[p + 1]) AS lo, max(h[p + 1]) AS hi FROM r CROSS JOIN range(24) t(p) GROUP BY p),
b AS (SELECT list(lo ORDER BY p) AS lo, list(hi ORDER BY p) AS hi FROM e)
SELECT profile_id, list_transform(range(24), lambda p:
    CASE WHEN b.hi[p + 1] = b.lo[p + 1] THEN 0.5 ELSE (h[p + 1] - b.lo[p + 1]) / (b.hi[p + 1] - b.lo[p + 1]) END
  ) AS scaled
FROM r CROSS JOIN b
"""


def profile_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile divided by its L1 norm and, separately, by its largest absolute value."""
    df = complete_profiles(spark, tables_dir).withColumn("_v", to_vector(F.col("hourly_wh")))
    df = vectors.normalize(df, "_v", "_l1", 1.0)
    df = vectors.normalize(df, "_v", "_linf", float("inf"))
    return df.select("profile_id", to_array("_l1").alias("l1"), to_array("_linf").alias("linf"))


NORMALIZE_SQL = f"""
WITH r AS (SELECT profile_id, hourly_wh AS h,
                  list_sum(list_transform(hourly_wh, lambda x: abs(x))) AS s1,
                  list_max(list_transform(hourly_wh, lambda x: abs(x))) AS sm
           FROM daily_profiles WHERE {_COMPLETE})
SELECT profile_id,
       CASE WHEN s1 = 0 THEN h ELSE list_transform(h, lambda x: x / s1) END AS l1,
       CASE WHEN sm = 0 THEN h ELSE list_transform(h, lambda x: x / sm) END AS linf
FROM r
"""


def profile_dct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orthonormal DCT-II frequency terms of each profile."""
    df = complete_profiles(spark, tables_dir)
    return vectors.array_stage(df, "hourly_wh", "dct", vectors.cosine_transform).select("profile_id", "dct")


DCT_SQL = f"""
SELECT profile_id, list_transform(range(24), lambda k:
    (CASE WHEN k = 0 THEN sqrt(1.0 / 24) ELSE sqrt(2.0 / 24) END)
    * list_sum(list_transform(range(24), lambda i: hourly_wh[i + 1] * cos(pi() * (2 * i + 1) * k / 48.0)))
  ) AS dct
FROM daily_profiles WHERE {_COMPLETE}
"""


def profile_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projection of each profile on the three leading principal components."""
    df = complete_profiles(spark, tables_dir).withColumn("_v", to_vector(F.col("hourly_wh")))
    return vectors.principal_components(df, "_v", 3, "pc").select("profile_id", "pc1", "pc2", "pc3")


def profile_vector_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nonzero ``(position, value)`` entries of each profile read back from its vector."""
    df = (
        _profiles(spark, tables_dir)
        .filter(F.col("hourly_wh").isNotNull() & ~F.exists("hourly_wh", lambda x: x.isNull()))
        .select("profile_id", to_vector(F.col("hourly_wh")).alias("_v"))
    )
    return vector_entries(df, "_v", ["profile_id"], "position", "value", drop_zeros=True)


VECTOR_ENTRIES_SQL = """
WITH r AS (SELECT profile_id, hourly_wh AS h FROM daily_profiles
           WHERE hourly_wh IS NOT NULL AND len(list_filter(hourly_wh, lambda x: x IS NULL)) = 0),
e AS (SELECT profile_id, unnest(range(len(h))) AS p, h FROM r)
SELECT profile_id, p::INTEGER AS position, h[p + 1] AS value FROM e WHERE h[p + 1] <> 0.0 OR isnan(h[p + 1])
"""


def profile_euclidean_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three random-projection buckets of width 2 per profile, for similarity search."""
    df = complete_profiles(spark, tables_dir)
    hashed = similarity.euclidean_hashes(df, "hourly_wh", "hashes", bucket_length=2.0, tables=3)
    return hashed.select("profile_id", "hashes")


def profile_similarity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of profiles closer than 60 Wh/m², such as similar days or recomputed copies."""
    df = complete_profiles(spark, tables_dir)
    return similarity.euclidean_threshold_join(
        df, "profile_id", "hourly_wh", SIMILAR_DAY_DISTANCE, "profile_id_a", "profile_id_b", parts=DAY_PARTS
    )


SIMILAR_DAYS_SQL = f"""
WITH r AS (SELECT profile_id, hourly_wh AS h FROM daily_profiles WHERE {_COMPLETE}),
d AS (SELECT a.profile_id AS profile_id_a, b.profile_id AS profile_id_b,
             sqrt(list_sum(list_transform(range(24), lambda i: pow(a.h[i + 1] - b.h[i + 1], 2)))) AS distance
      FROM r a JOIN r b ON a.profile_id < b.profile_id)
SELECT * FROM d WHERE distance < 60.0
"""


def profile_nearest_clear_sky(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two profiles nearest to the ideal clear-sky curve."""
    df = complete_profiles(spark, tables_dir)
    key = F.array(*[F.lit(v) for v in clear_sky_curve()])
    return similarity.nearest(df, "profile_id", similarity.euclidean_distance(F.col("hourly_wh"), key), 2)


CLEAR_SKY_SQL = f"""
WITH r AS (SELECT profile_id, hourly_wh AS h FROM daily_profiles WHERE {_COMPLETE}),
d AS (SELECT profile_id, sqrt(list_sum(list_transform(range(24), lambda i:
        pow(h[i + 1] - 1000.0 * greatest(0.0, sin(pi() * (i - 5.5) / 12.0)), 2)))) AS distance FROM r)
SELECT profile_id, distance FROM d ORDER BY distance, profile_id LIMIT 2
"""


# Number of alarm codes kept in the alarm vocabulary.
ALARM_VOCABULARY_SIZE = 5


def profile_alarm_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile, how often each of the most common logger alarm codes was raised.

    The vocabulary is the five codes with the largest total count among codes
    raised on at least two profiles (ties by smaller code); repeats within a
    day count, profiles without an alarm list are left out.
    """
    return count_alarm_codes(_profiles(spark, tables_dir))


def count_alarm_codes(profiles: DataFrame) -> DataFrame:
    """Counts of the most common codes over a table ``(profile_id, alarm_codes)``."""
    raised = profiles.select("profile_id", F.explode("alarm_codes").alias("alarm_code")).filter(F.col("alarm_code").isNotNull())
    counts = raised.groupBy("profile_id", "alarm_code").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("alarm_code").agg(F.count(F.lit(1)).alias("profiles"), F.sum("n").alias("n")).filter("profiles >= 2")
    common = totals.orderBy(F.desc("n"), "alarm_code").limit(ALARM_VOCABULARY_SIZE).select("alarm_code")
    return counts.join(F.broadcast(common), "alarm_code").select("profile_id", "alarm_code", F.col("n").cast("double").alias("count"))


ALARM_VOCABULARY_SQL = """
WITH t AS (SELECT profile_id, unnest(alarm_codes) AS code FROM daily_profiles WHERE alarm_codes IS NOT NULL),
c AS (SELECT profile_id, code, count(*) AS n FROM t WHERE code IS NOT NULL GROUP BY profile_id, code),
v AS (SELECT code FROM c GROUP BY code HAVING count(*) >= 2 ORDER BY sum(n) DESC, code LIMIT 5)
SELECT c.profile_id, c.code AS alarm_code, c.n::DOUBLE AS count FROM c JOIN v USING (code)
"""


# ---------------------------------------------------------------- curves like others

# Distance in Wh/m² under which a day may share the fault of another.
FAULT_LIKE_DISTANCE = 150.0


def fault_lookalikes(profiles: DataFrame, notes: DataFrame) -> DataFrame:
    """Pairs of a curve of a documented fault and another curve that resembles it.

    A fault is documented for the sensor and calendar day of a note with ``fault`` 1.
    """
    curves = stored(profiles.where(is_finite_width(F.col("hourly_wh"), HOURS)).select("profile_id", "sensor_id", F.to_date("day_start").alias("day"), "hourly_wh"))
    days = notes.where("fault = 1 and sensor_id is not null").select("sensor_id", F.to_date("written_at").alias("day")).distinct()
    faults = curves.join(days, ["sensor_id", "day"], "left_semi").withColumnRenamed("profile_id", "fault_profile_id")
    others = curves.join(days, ["sensor_id", "day"], "left_anti")
    return vector_joins.closer_than(faults, others, "fault_profile_id", "profile_id", "hourly_wh", DAY_PARTS, FAULT_LIKE_DISTANCE)


def fault_day_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily curves within 150 Wh/m² of the curve of a documented sensor fault."""
    return fault_lookalikes(_profiles(spark, tables_dir), read_table(spark, tables_dir, "station_notes"))


FAULT_LOOKALIKES_SQL = f"""
WITH f AS (SELECT DISTINCT sensor_id, written_at::DATE AS day FROM station_notes WHERE fault = 1 AND sensor_id IS NOT NULL),
p AS (SELECT profile_id, hourly_wh AS h, (sensor_id, day_start::DATE) IN (SELECT (sensor_id, day) FROM f) AS fault
      FROM daily_profiles WHERE {_COMPLETE} AND len(list_filter(hourly_wh, lambda x: isinf(x))) = 0),
d AS (SELECT a.profile_id AS fault_profile_id, b.profile_id, list_distance(a.h, b.h) AS distance
      FROM p a JOIN p b ON a.fault AND NOT b.fault)
SELECT * FROM d WHERE distance < {FAULT_LIKE_DISTANCE}
"""


MORNING_HOURS = 12
ANALOGUES = 5


def forecast_afternoons(profiles: DataFrame) -> DataFrame:
    """Each day's afternoon energy as the mean of the days of earlier months whose mornings were most alike.

    The index of mornings grows by one month at a time, after the month's own days were looked up.
    """
    spark = profiles.sparkSession
    total = F.aggregate(F.slice("hourly_wh", MORNING_HOURS + 1, HOURS - MORNING_HOURS), F.lit(0.0), lambda a, b: a + b)
    days = stored(
        profiles.where(is_finite_width(F.col("hourly_wh"), HOURS)).select(
            F.col("profile_id").alias("id"),
            F.date_format("day_start", "yyyy-MM").alias("month"),
            F.slice("hourly_wh", 1, MORNING_HOURS).alias("vector"),
            total.alias("afternoon_wh"),
        )
    )
    index = vector_cells.CellIndex(spark, fresh_dir(spark, "mornings"), vector_cells.pick_centres(days, "id", "vector"))
    forecasts = spark.createDataFrame([], "query_id bigint, near array<struct<distance: double, id: bigint, number: double>>")
    months = sorted(month for (month,) in days.select("month").distinct().collect())
    for before, month in zip([None, *months], months):
        own = days.where(F.col("month") == month)
        if before:
            forecasts = forecasts.union(index.nearest(own.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), ANALOGUES))
        if month != months[-1]:
            index.add(own, month, "afternoon_wh")
    joined = days.join(forecasts, F.col("id") == F.col("query_id"), "left")
    energy = F.aggregate("near", F.lit(0.0), lambda sum_wh, x: sum_wh + x["number"]) / F.size("near")
    return joined.select(
        F.col("id").alias("profile_id"),
        F.coalesce(F.col("near")["id"], F.array().cast("array<bigint>")).alias("analogue_ids"),
        F.element_at("near", -1)["distance"].alias("farthest"),
        energy.alias("forecast_wh"),
        F.col("afternoon_wh").alias("actual_wh"),
    )


def profile_analogue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Afternoon energy of every day, forecast from the five most similar mornings of earlier months."""
    return forecast_afternoons(_profiles(spark, tables_dir))


def imply_alarms(profiles: DataFrame) -> DataFrame:
    """Alarm codes that imply another one on the same day, from each sensor's latest profile of a day."""
    latest = F.max_by("alarm_codes", F.struct("computed_at", "profile_id")).alias("alarm_codes")
    days = profiles.groupBy("sensor_id", "day_start").agg(latest).where("alarm_codes is not null")
    found = associations.rules(days, "alarm_codes", min_support=(1, 100), min_confidence=(1, 2))
    return found.select(F.array_join("antecedent", ",").alias("antecedent"), "consequent", F.col("n").alias("n_days"), "support", "confidence", "lift")


def alarm_code_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm codes that point to other codes of the same day, to trace alarms to a common cause."""
    return imply_alarms(_profiles(spark, tables_dir))


ALARM_RULES_SQL = """
WITH d AS (SELECT list_distinct(alarm_codes) AS codes FROM daily_profiles
           QUALIFY row_number() OVER (PARTITION BY sensor_id, day_start ORDER BY computed_at DESC, profile_id DESC) = 1),
k AS (SELECT row_number() OVER () AS day, codes FROM d WHERE codes IS NOT NULL),
t AS (SELECT count(*) AS days FROM k),
e AS (SELECT day, unnest(codes) AS code FROM k),
a AS (SELECT day, code AS x, NULL AS y FROM e
      UNION ALL SELECT e.day, e.code, f.code FROM e JOIN e f ON e.day = f.day AND e.code < f.code),
l AS (SELECT x, y, count(*) AS n FROM a GROUP BY x, y),
r AS (SELECT code, count(*) AS n FROM e GROUP BY code),
b AS (SELECT a.x, a.y, e.code, count(*) AS n FROM a JOIN e ON a.day = e.day AND e.code <> a.x AND e.code IS DISTINCT FROM a.y GROUP BY ALL)
SELECT concat_ws(',', b.x, b.y) AS antecedent, b.code AS consequent, b.n AS n_days, b.n / days AS support,
       b.n / l.n AS confidence, b.n / l.n / (r.n / days) AS lift
FROM b JOIN l ON l.x = b.x AND l.y IS NOT DISTINCT FROM b.y JOIN r ON r.code = b.code CROSS JOIN t
WHERE 100 * b.n >= days AND 2 * b.n >= l.n
"""


def sort_days(profiles: DataFrame, types: int = 5) -> DataFrame:
    """Daily curves in groups of like ones, numbered from dark to clear, with the distance to the group's mean curve."""
    days = profiles.where(is_finite_width(F.col("hourly_wh"), HOURS)).select("profile_id", "hourly_wh")
    curves = stored(days.groupBy("hourly_wh").agg(F.count(F.lit(1)).cast("double").alias("_weight")))
    few = curves.limit(types + 1).collect()
    if len(few) > types:
        # Centres drawn from different curves are different, as the fit requires.
        clusters = KMeans(k=types, initMode="random", featuresCol="_curve", predictionCol="_group", weightCol="_weight", maxIter=100, tol=1e-3, seed=5)
        vector = to_vector(F.col("hourly_wh"))
        grouped = clusters.fit(curves.withColumn("_curve", vector)).transform(days.withColumn("_curve", vector)).drop("_curve")
    else:
        groups = profiles.sparkSession.createDataFrame([(row.hourly_wh, i) for i, row in enumerate(few)], "hourly_wh array<double>, _group int")
        grouped = days.join(F.broadcast(groups), "hourly_wh")
    grouped = stored(grouped)
    means = grouped.groupBy("_group").agg(F.array(*[F.avg(F.col("hourly_wh")[h]) for h in range(HOURS)]).alias("_mean"))
    ranked = sorted(means.collect(), key=lambda row: (sum(row["_mean"]), row["_group"]))
    numbered = [(row["_group"], number, row["_mean"]) for number, row in enumerate(ranked)]
    by_type = profiles.sparkSession.createDataFrame(numbered, "_group int, day_type int, _mean array<double>")
    squares = F.zip_with("hourly_wh", "_mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b))
    # One row for each of the few types.
    return grouped.join(F.broadcast(by_type), "_group").select("profile_id", "day_type", distance.alias("distance"))


def profile_day_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day type of every daily curve, from 0 (dark) to 4 (clear)."""
    return sort_days(_profiles(spark, tables_dir))
