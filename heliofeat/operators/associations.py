"""Rules of the form "sets that hold these items also hold that one"."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeat.tables import stored


def _subsets(sets: DataFrame) -> list[DataFrame]:
    """All subsets of one, two and three items of ascending arrays ``items``."""
    rest = lambda place: F.slice("items", F.col(place) + 2, F.size("items"))
    one = sets.select(F.posexplode("items").alias("_i", "a"), "items")
    two = one.select("a", F.posexplode(rest("_i")).alias("_j", "b"), rest("_i").alias("items"))
    three = two.select("a", "b", F.explode(rest("_j")).alias("c"))
    return [rows.select(F.array(*names).alias("items")) for rows, names in ((one, "a"), (two, "ab"), (three, "abc"))]


def rules(sets: DataFrame, items_col: str, min_support: tuple[int, int], min_confidence: tuple[int, int]) -> DataFrame:
    """Rules with one or two items on the left and one on the right.

    The limits are fractions of whole numbers, so that a rule exactly at a limit counts.
    Nulls and repeats within a set are ignored; an empty set counts as a set. Items under the
    support limit cannot be in a rule and go first: what is left are few distinct items, whose
    subsets are counted by partial aggregation.
    """
    (support, of_sets), (confidence, of_matches) = min_support, min_confidence
    rows = stored(sets.select(F.array_sort(F.array_distinct(F.array_compact(items_col))).alias("items")))
    total = rows.count()
    often = F.col("n") * of_sets >= F.lit(total * support)
    count = lambda found: found.groupBy("items").agg(F.count(F.lit(1)).alias("n")).where(often)
    kind = rows.schema["items"].dataType.simpleString()
    # At most as many items as the average set is long, times the inverse of the support limit.
    frequent = [items[0] for items, _ in count(_subsets(rows)[0]).collect()]
    known = F.array(*map(F.lit, frequent)).cast(kind)
    kept = rows.select(F.array_sort(F.array_intersect("items", known)).alias("items")).where(F.size("items") > 0)
    counts = stored(reduce(DataFrame.union, map(count, _subsets(kept))))
    split = counts.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("consequent"))
    split = split.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    left = counts.select(F.col("items").alias("antecedent"), F.col("n").alias("n_left"))
    right = counts.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_right"))
    found = split.join(left, "antecedent").join(right, "consequent").where(F.col("n") * of_matches >= F.col("n_left") * confidence)
    share = F.col("n") / F.col("n_left")
    return found.select("antecedent", "consequent", "n", (F.col("n") / total).alias("support"), share.alias("confidence"), (share / (F.col("n_right") / total)).alias("lift"))
