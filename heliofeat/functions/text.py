"""Word-level expressions over free text.

Used by the similarity jobs, which compare notes by their sets of words rather
than by MLlib's token arrays: a word is a maximal run of Unicode letters or
digits, after Unicode lower-casing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Words of the text in order, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def shingles(tokens: Column, n: int) -> Column:
    """Distinct runs of ``n`` consecutive tokens, each joined by single spaces.

    Built by zipping ``n`` shifted copies of the token array, so no per-element
    lambda refers back to ``tokens``: if the optimizer inlines an expensive
    ``tokens`` expression, it is evaluated ``n`` times per row, not once per
    shingle.
    """
    names = [f"t{i}" for i in range(n)]
    shifted = [F.slice(tokens, i + 1, F.greatest(F.size(tokens), F.lit(1))).alias(names[i]) for i in range(n)]
    zipped = F.arrays_zip(*shifted)
    complete = F.filter(zipped, lambda z: z[names[-1]].isNotNull())
    return F.array_distinct(F.transform(complete, lambda z: F.concat_ws(" ", *[z[c] for c in names])))
