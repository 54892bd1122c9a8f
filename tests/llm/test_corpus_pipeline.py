"""Each stage of the corpus pipeline, and all of them in a row, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from heliofeat.tables import read_table

ITEM = "which gas do green plants take from the air in order to build sugar with light"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good texts, poor ones (ids from 200), copies (300), near copies (400), and one with a benchmark item (500)."""
    draw = random.Random(6)
    good = lambda n: [draw.choice("alpha beta gamma delta stone river cloud".split()) + str(draw.randrange(900)) for _ in range(n)]
    texts = {i: " ".join(good(80)) for i in range(100)} | {200 + i: " ".join(f"{w} $$$ ###" for w in good(30)) for i in range(100)}
    texts |= {300 + i: "  " + texts[i] for i in range(5)} | {400 + i: texts[10 + i] + " more" for i in range(5)} | {500: f"{texts[20]} {ITEM} {texts[21]}"}
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = [(i, text, "en", "web", len(text)) for i, text in texts.items()] + [(None, texts[50] + " end", None, None, None)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in texts if i < 300], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


def test_stages_drop_what_they_should(spark, tables):
    docs = read_table(spark, tables, "documents")
    every, poor = _ids(docs), set(range(200, 300))
    assert _ids(corpus_pipeline.keep_good_quality(spark, docs, tables)) == every - poor
    # The longer of two texts that are equal without white space stays.
    assert _ids(corpus_pipeline.drop_exact_copies(spark, docs, tables)) == every - set(range(5))
    near = _ids(corpus_pipeline.drop_near_copies(spark, docs, tables))
    assert near == every - set(range(300, 305)) - set(range(400, 405))
    assert _ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, tables)) == every - {500}


def test_all_stages(spark, tables):
    encoded = corpus_pipeline.run(spark, tables)
    assert _ids(encoded) == {None, *range(5, 100), *range(300, 305)}
    assert encoded.where("length(ids) = 0").count() == 0
