"""Whole-table statistics: correlation matrices and chi-square independence tests.

Both run as one distributed aggregate whose result is sized by the number of
columns (a width-by-width matrix, or a per-value contingency table), never by
the number of rows. Results come back as flat rows.
"""

from __future__ import annotations

from pyspark.ml.feature import UnivariateFeatureSelector
from pyspark.ml.stat import ChiSquareTest, Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heliofeat.operators.vectors import assemble


def _matrix_rows(spark: SparkSession, cols: list[str], value) -> DataFrame:
    rows = [(a, b, float(value(i, j))) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return spark.createDataFrame(rows, "col_a string, col_b string, value double")


def average_ranks(df: DataFrame, col: str, out: str, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(col, out)``: each distinct value of ``col`` with its average 1-based rank.

    Also returns the cached range-partitioned counts it is built on, which the
    caller unpersists once the ranks have been used.

    Counts per value are combined map-side; the running count below each value
    is a distributed prefix sum: distinct values are range-partitioned, summed
    within each partition, and offset by the totals of the partitions before
    it (one number per partition reaches the driver).
    """
    spark = df.sparkSession
    n_parts = partitions or spark.sparkContext.defaultParallelism
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(n_parts, col).withColumn("_part", F.spark_partition_id())
    ranged = ranged.persist()
    ranged.count()
    totals = {r["_part"]: r["_t"] for r in ranged.groupBy("_part").agg(F.sum("_n").alias("_t")).collect()}
    offsets, acc = {}, 0
    for part in sorted(totals):
        offsets[part] = acc
        acc += totals[part]
    offset = F.element_at(F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))]), F.col("_part"))
    within = Window.partitionBy("_part").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.sum("_n").over(within) - F.col("_n")
    return ranged.select(col, (offset + below + (F.col("_n") + 1) / 2.0).alias(out)), ranged


def pearson_from_moments(df: DataFrame, cols: list[str]) -> list[list[float]]:
    """Pearson correlation of every pair of columns in one aggregate pass.

    Uses Spark's numerically stable population (co)variance aggregates; a
    constant column gives NaN off the diagonal, and the diagonal is 1.0.
    """
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.var_pop(a).alias(f"v{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_pop(a, cols[j]).alias(f"c{i}_{j}"))
    r = df.agg(*aggs).head()
    out = [[1.0] * len(cols) for _ in cols]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            vi, vj, c = r[f"v{i}"], r[f"v{j}"], r[f"c{i}_{j}"]
            value = c / (vi * vj) ** 0.5 if vi and vj and vi > 0 and vj > 0 else float("nan")
            out[i][j] = out[j][i] = value
    return out


def correlation_matrix(df: DataFrame, cols: list[str], method: str = "pearson") -> DataFrame:
    """``(col_a, col_b, value)`` rows of the Pearson or Spearman matrix of ``cols``.

    Pearson runs MLlib's correlation over the assembled columns. Spearman
    correlates average ranks, so tied values share their rank: each column's
    distinct values are ranked once and joined back (small rank tables are
    broadcast by the adaptive planner). A constant column gives NaN off the
    diagonal and 1.0 on it.
    """
    spark = df.sparkSession
    if method == "pearson":
        vec = assemble(df.select(*cols), cols, "_features")
        matrix = Correlation.corr(vec, "_features", method).head()[0].toArray()
        return _matrix_rows(spark, cols, lambda i, j: matrix[i, j])
    if method != "spearman":
        raise ValueError(f"unknown correlation method {method!r}")
    ranked = df.select(*cols)
    built = [average_ranks(ranked, c, f"_r{i}") for i, c in enumerate(cols)]
    try:
        for c, (table, _) in zip(cols, built):
            ranked = ranked.join(table, c, "left")
        rank_cols = [f"_r{i}" for i in range(len(cols))]
        matrix = pearson_from_moments(ranked.select(*rank_cols), rank_cols)
    finally:
        for _, cached in built:
            cached.unpersist()
    return _matrix_rows(spark, cols, lambda i, j: matrix[i][j])


def chi_square(df: DataFrame, feature_cols: list[str], label_col: str) -> DataFrame:
    """Pearson's chi-square test of each feature against the label.

    Every distinct value is a category. One row per feature with the statistic,
    degrees of freedom ``(values - 1) * (labels - 1)`` and the upper-tail
    p-value.
    """
    vec = assemble(df.select(label_col, *feature_cols), feature_cols, "_features")
    res = ChiSquareTest.test(vec, "_features", label_col, flatten=True)
    names = F.array(*[F.lit(c) for c in feature_cols])
    return res.select(
        names[F.col("featureIndex")].alias("feature"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("dof"),
        F.col("pValue").cast("double").alias("p_value"),
    )


def select_by_chi_square(df: DataFrame, vec_col: str, label_col: str, out: str, k: int = 1) -> DataFrame:
    """Keep the ``k`` vector positions most dependent on the label by chi-square p-value.

    Equal p-values keep the earlier position.
    """
    selector = UnivariateFeatureSelector(
        featuresCol=vec_col, labelCol=label_col, outputCol=out, selectionMode="numTopFeatures"
    )
    selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(k)
    return selector.fit(df).transform(df)


def term_chi_square(rows: DataFrame, by: str, terms_col: str, positive: str, ignored: DataFrame) -> DataFrame:
    """How much each term depends on a yes-no label, for any number of terms.

    ``rows`` has one array of terms for each text; ``positive`` is its label, 1 or 0, and texts are compared within
    each value of ``by``. Terms in ``ignored`` (``by``, ``term``) are left out. Returns ``by``, ``term``,
    ``n_positive`` and ``n_negative`` (texts that hold the term) and ``statistic``, which is null where a row or
    column of the table is empty. Counts are combined before the shuffle, so a frequent term costs no more than a rare one.
    """
    yes, no = F.sum(F.col(positive)), F.sum(1 - F.col(positive))
    totals = rows.groupBy(by).agg(yes.alias("_yes"), no.alias("_no"))
    terms = rows.select(by, positive, F.explode(F.array_distinct(terms_col)).alias("term"))
    counted = terms.groupBy(by, "term").agg(yes.alias("n_positive"), no.alias("n_negative")).join(F.broadcast(ignored), [by, "term"], "left_anti")
    with_yes, with_no, all_yes, all_no = (F.col(name).cast("double") for name in ("n_positive", "n_negative", "_yes", "_no"))
    held, total = with_yes + with_no, all_yes + all_no
    product = held * (total - held) * all_yes * all_no
    statistic = F.when(product > 0, total * (with_yes * all_no - with_no * all_yes) ** 2 / product)
    return counted.join(totals, by).select(by, "term", "n_positive", "n_negative", statistic.alias("statistic"))
