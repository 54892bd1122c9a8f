"""Benchmark passages inside documents.

A document window as long as a benchmark item can only be similar to it where the
two share one of the item's rarest runs of five words, so every such run proposes the windows in
which it would sit at or near the item's own place. Each window and each item gets a 64-bit
SimHash of its runs. Fingerprints are cut into ``RADIUS + 1`` blocks: two that
differ in at most ``RADIUS`` bits agree in a whole block, so a join on blocks finds
all of them. What is left is decided by the exact weighted Jaccard similarity of
the runs, each weighted by how often it occurs.

``RADIUS`` lies more than four standard deviations above the distance expected at
similarity 0.8. The benchmark is read in blocks of at most ``BLOCK_RUNS`` runs, each
small enough to send to every executor; only documents that share a run are
read again for their windows. As that may be in another order, rows are known by a
hash of id and text.

Defined results: words are runs of letters and digits, in any letter case; an item
or text under five words is one run; null and empty texts and items match nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliofeat.functions.text import words
from heliofeat.llm.storage import saved
from heliofeat.tables import read_table

RUN = 5
RADIUS = 23
BLOCK_RUNS = 1_000_000

# The bit is set where more of the runs' hashes have it set than not.
SIMHASH = """aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(
    if(2 * aggregate({runs}, 0L, (n, h) -> n + getbit(h, b)) > size({runs}), 1L, 0L), b))"""


def _hashed_runs(tokens: Column) -> Column:
    """Hash of every five consecutive words in order; of all words where there are fewer."""
    last = F.greatest(F.size(tokens) - (RUN - 1), F.lit(1))
    return F.when(F.size(tokens) > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(tokens, i, RUN)))).otherwise(F.array().cast("array<bigint>"))


def _with_runs(table: DataFrame, keep: list[str], text: Column) -> DataFrame:
    tokens = table.select(*[table[c] for c in keep], words(F.coalesce(text, F.lit(""))).alias("_words"))
    return tokens.select(*keep, _hashed_runs(F.col("_words")).alias("_runs"))


def _blocks(fingerprint: str) -> Column:
    """Block number and content of each of the ``RADIUS + 1`` blocks."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    parts = [F.struct(F.lit(i).alias("block"), F.shiftright(F.col(fingerprint), a).bitwiseAND((1 << (b - a)) - 1).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    return F.explode(F.array(*parts))


def _common_weight(a: str, b: str) -> Column:
    """Total weight of the runs that two windows have in common."""
    times = lambda runs, run: F.size(F.filter(runs, lambda x: x == run))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, run: total + F.least(times(a, run), times(b, run)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Pairs of document and benchmark item of at least the given similarity.

    ``benchmark`` has ``item_id`` and ``text``. Returns the document's id, ``item_id``,
    ``begin`` (word number of the most similar window) and ``similarity``.
    """
    items = _with_runs(benchmark, ["item_id"], benchmark["text"]).where("size(_runs) > 0").distinct()
    items = saved(items.withColumn("_print", F.expr(SIMHASH.format(runs="_runs"))), "benchmark")
    total = items.agg(F.sum(F.size("_runs"))).first()[0] or 0
    parts = 1 + total // BLOCK_RUNS
    texts = docs.select(F.xxhash64(docs[id_col], docs[text_col]).alias("_row"), docs[id_col].alias("_id"), docs[text_col].alias("_text"))
    found = [_leaks(texts, items.where(F.pmod(F.xxhash64("item_id", "_runs"), F.lit(parts)) == part), similarity) for part in range(parts)]
    return reduce(DataFrame.union, found).withColumnRenamed("_id", id_col)


def _rarest_runs(items: DataFrame, similarity: float) -> DataFrame:
    """Those runs of each item of which a similar window must share one, the fewest other items having them.

    So a phrase that many items begin with proposes no windows.
    """
    runs = items.select(F.xxhash64("item_id", "_runs").alias("_item"), "item_id", F.size("_runs").alias("_size"), F.posexplode("_runs").alias("_place", "_run"))
    held = runs.groupBy("_run").agg(F.count_distinct("_item").alias("_held"))
    order = F.row_number().over(Window.partitionBy("_item").orderBy("_held", "_run", "_place"))
    needed = F.col("_size") - F.ceil(similarity * F.col("_size") - 1e-9) + 1
    return runs.join(held, "_run").withColumn("_order", order).where(F.col("_order") <= needed).select("item_id", "_size", "_place", "_run")


def _leaks(texts: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Leaks of a part of the benchmark that fits into memory."""
    anchors = _rarest_runs(items, similarity)
    # Only the runs travel through these explodes, never a text's whole array beside each of them. The outer
    # form keeps the optimizer from filtering by the array's size, which would compute the runs word by word again.
    runs = _with_runs(texts, ["_row"], texts["_text"]).select("_row", F.posexplode_outer("_runs").alias("_at", "_run"))
    # Words inserted or left out between the shared run and the rest move the best window a little.
    reach = F.ceil((1 - similarity) * F.col("_size") / 2).cast("int")
    first = F.col("_at") - F.col("_place")
    begins = F.array_distinct(F.transform(F.sequence(first - reach, first + reach), lambda at: F.greatest(at, F.lit(0))))
    places = runs.join(F.broadcast(anchors), "_run").select("_row", "item_id", F.explode(begins).alias("begin"), "_size").distinct()
    wanted = places.groupBy("_row").agg(F.collect_list(F.struct("item_id", "begin", "_size")).alias("_places"))

    matched = _with_runs(texts.join(wanted, "_row"), ["_id", "_places"], F.col("_text"))
    cut = F.transform("_places", lambda p: F.struct(p["item_id"].alias("item_id"), p["begin"].alias("begin"), F.slice("_runs", p["begin"] + 1, p["_size"]).alias("_window")))
    windows = matched.select("_id", F.explode_outer(F.when(F.size("_runs") > 0, cut)).alias("_w")).select("_id", "_w.*").distinct()
    windows = windows.withColumn("_window_print", F.expr(SIMHASH.format(runs="_window")))

    left = windows.select("*", _blocks("_window_print").alias("_block"))
    right = items.select(F.col("item_id"), "_runs", "_print", _blocks("_print").alias("_block"))
    near = left.join(F.broadcast(right), ["item_id", "_block"]).where(F.bit_count(F.col("_window_print").bitwiseXOR(F.col("_print"))) <= RADIUS)
    pairs = near.select("_id", "item_id", "begin", "_window", "_runs").distinct()
    common = _common_weight("_window", "_runs")
    scored = pairs.withColumn("similarity", common / (F.size("_window") + F.size("_runs") - common)).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("begin")).alias("back")))
    return scored.groupBy("_id", "item_id").agg(best.alias("_best")).select("_id", "item_id", (-F.col("_best.back")).alias("begin"), F.col("_best.similarity").alias("similarity"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
