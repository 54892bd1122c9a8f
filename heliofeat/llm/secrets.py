"""Secrets in texts: known formats, and strings that look randomly generated.

Three patterns find assignments, access keys and long hexadecimal strings. Other
long strings are put through a battery of randomness tests over the alphabet
their characters suggest: chi-squared uniformity, number of runs, and correlation
of neighbours. Ordinary long words, paths and identifiers fail one of them. The
failures are controlled for the number of strings tested, separately for each
length class because longer strings give the tests more power; what is left is
reported as kind ``random``.

Everything is a column expression. The p-values of all strings are counted in a
histogram of at most ``CLASSES`` times ``LOWEST_P`` rows, which yields one limit
for each length class.

Defined results: a null or empty text has no spans. Spans count code points, with
the end exclusive. A random span that touches a span of a known format is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliofeat.llm.storage import saved
from heliofeat.tables import read_table

# Known formats in their order of precedence. A hexadecimal string needs 24
# characters, an access key 20, an assigned value 6.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

# Letters from frequent to rare in written language. A random string is uniform over any
# order, while words gather at the front of this one.
LOWER = "enaistrohlducmgpbwfkvyzjqx"
UPPER = LOWER.upper()
DIGITS = "0123456789"
# Alphabets by the smallest that holds every character of a string.
ALPHABETS = {
    "^[0-9]+$": DIGITS,
    "^[0-9a-f]+$": DIGITS + "abcdef",
    "^[0-9A-F]+$": DIGITS + "ABCDEF",
    "^[a-z]+$": LOWER,
    "^[A-Z]+$": UPPER,
    "^[A-Z2-7]+$": UPPER + "234567",
    "^[a-z0-9]+$": LOWER + DIGITS,
    "^[A-Z0-9]+$": UPPER + DIGITS,
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
# Hexadecimal digits in groups, as in UUIDs. Dates and numbers in groups have no letter.
GROUPED_HEX = "^(?=.*[a-fA-F])([0-9a-f-]+|[0-9A-F-]+)$"
CELLS = 8
CLASSES = 4
LOWEST_P = 3000  # p-values are kept in hundredths of a power of ten, down to 1e-30


def located(text: Column, pattern: str, found: Column) -> Column:
    """Begin, end and text of each match, from the lengths of the matches and of the text between them."""
    steps = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)), lambda hit, gap: F.struct(hit.alias("hit"), F.length(gap).alias("gap")))
    none = F.array().cast("array<struct<begin:int,end:int,hit:string>>")

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.length(step["hit"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(begin.alias("begin"), end.alias("end"), step["hit"].alias("hit")))).alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(none)


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic form, relative error of a few per cent)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(600.0))))


def randomness(value: Column) -> Column:
    """Chance that a random string over the inferred alphabet does as badly in the battery's worst test."""
    signs = F.when(value.rlike(GROUPED_HEX), F.replace(value, F.lit("-"), F.lit(""))).otherwise(value)
    return _bound(signs, lambda text: _bound(_alphabet(text), lambda letters: _bound(_places(text, letters), lambda x: _worst_test(x, F.length(letters)))))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _alphabet(text: Column) -> Column:
    alphabet = F.lit(ALPHABETS[""])
    for pattern, letters in reversed([item for item in ALPHABETS.items() if item[0]]):
        alphabet = F.when(text.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    return alphabet


def _places(text: Column, letters: Column) -> Column:
    """Place of each character in the alphabet, between 0 and 1."""
    return F.transform(F.split(text, ""), lambda sign: (F.instr(letters, sign) - 0.5) / F.length(letters))


def _worst_test(x: Column, size: Column) -> Column:
    n = F.size(x).cast("double")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def misfit(cell: Column) -> Column:
        # The alphabet's size is seldom a multiple of CELLS, so some cells hold a letter more.
        expected = n * (F.ceil((cell + 1) * size / CELLS - 0.5) - F.ceil(cell * size / CELLS - 0.5)) / size
        seen = F.size(F.filter(x, lambda v: F.floor(v * CELLS) == cell))
        return (seen - expected) * (seen - expected) / expected

    chi = total(F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), misfit))
    spread = 2 / (9.0 * (CELLS - 1))
    uniform = upper_tail((F.pow(chi / (CELLS - 1), F.lit(1 / 3)) - (1 - spread)) / spread**0.5)

    pairs = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.size(F.filter(pairs, lambda p: (p["a"] < 0.5) != (p["b"] < 0.5))).cast("double")
    runs = 2 * upper_tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    serial = total(F.transform(pairs, lambda p: (p["a"] - 0.5) * (p["b"] - 0.5))) * 12 / F.sqrt(n - 1)
    return F.least(F.lit(1.0), 3 * F.least(uniform, runs, 2 * upper_tail(F.abs(serial))))


def _ranked(spans: Column, rank: int) -> Column:
    """Spans of one kind in the form that sorts by begin and then by the kind's rank."""
    return F.transform(spans, lambda s: F.struct(s["begin"].alias("begin"), F.lit(rank).alias("rank"), s["end"].alias("end")))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _length_class(size: Column) -> Column:
    return F.when(size < 32, 0).when(size < 48, 1).when(size < 96, 2).otherwise(CLASSES - 1)


def find_secrets(docs: DataFrame, keep: list[str], text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """``keep`` columns with ``spans``: kind, begin and end of every secret, by begin and then kind.

    ``false_share`` is the allowed share of truly random strings among those
    dismissed as ordinary, within each length class.
    """
    text = F.coalesce(docs[text_col], F.lit("")).alias("_text")
    found = docs.select(*[docs[c] for c in keep], text)
    patterns = dict(zip(KINDS, [ASSIGN, ACCESS, HEX, CANDIDATE]))
    found = found.withColumns({f"_{kind}": F.regexp_extract_all("_text", F.lit(pattern), 0) for kind, pattern in patterns.items()})
    found = found.withColumns({f"_{kind}": located(F.col("_text"), pattern, F.col(f"_{kind}")) for kind, pattern in patterns.items()})
    assigned = F.filter("_assign", lambda span: F.length(F.regexp_extract(span["hit"], ASSIGN, 1)) >= 6)
    known = F.concat(*[_ranked(spans, rank) for rank, spans in enumerate([assigned, F.col("_access"), F.col("_hex")])])
    found = saved(found.select(*keep, known.alias("_known"), F.col("_random").alias("_candidates")), "secrets")

    apart = F.filter("_candidates", lambda c: ~F.exists("_known", lambda k: (k["begin"] < c["end"]) & (c["begin"] < k["end"])))
    tested = F.transform(apart, lambda c: F.struct(
        c["begin"].alias("begin"), c["end"].alias("end"), _length_class(c["end"] - c["begin"]).alias("size"),
        F.least(F.lit(LOWEST_P), F.floor(-100 * F.log10(F.greatest(randomness(c["hit"]), F.lit(1e-300)))).cast("int")).alias("level"),
    ))
    found = saved(found.select(*keep, "_known", tested.alias("_tested")), "secrets")

    levels = found.select(F.explode("_tested").alias("t")).groupBy("t.size", "t.level").agg(F.count(F.lit(1)).alias("n"))
    by_size = Window.partitionBy("size")
    ranked = levels.withColumns({"rank": F.sum("n").over(by_size.orderBy(F.desc("level"))), "all": F.sum("n").over(by_size)})
    failing = ranked.where(F.pow(F.lit(10.0), -F.col("level") / 100) <= false_share * F.col("rank") / F.col("all"))
    limits = {row["size"]: row["level"] for row in failing.groupBy("size").agg(F.min("level").alias("level")).collect()}
    limit = F.array(*[F.lit(limits.get(size, LOWEST_P + 1)) for size in range(CLASSES)])
    left = F.filter("_tested", lambda t: t["level"] < F.get(limit, t["size"]))
    spans = F.array_sort(F.concat("_known", _ranked(left, KINDS.index("random"))))
    named = F.transform(spans, lambda s: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"), s["begin"].alias("begin"), s["end"].alias("end")))
    return found.select(*keep, named.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:begin:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of the known ones, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"), ["doc_id"])

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[_count("spans", kind).alias(f"n_{kind}") for kind in KINDS[:3]], F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
