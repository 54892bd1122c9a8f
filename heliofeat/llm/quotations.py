"""Conversations in reply order, with quotations linked to the messages they repeat.

Lines that begin with ``>`` are quoted, once for each mark. Neighbouring lines of one
level form a passage, up to a blank line. A quoted passage is normalised and hashed as
a whole, by sentence and by line, and looked up among the passages, sentences and
lines that messages of the same conversation wrote themselves; the first message that
wrote one is its original. So a quotation may be wrapped anew or be part of a longer
line. Quoted sentences and lines of fewer than ``PART_WORDS`` words only count where they are a whole passage.
A message answers the latest original of its outermost quotations.

Replies hang below the message they answer, so a conversation read by ``thread``
and then ``turn`` keeps each answer with its question. Quotations are removed from
the text where their original stands above it.

Defined results: a null text is empty; quoted text without an original stays in the
text and links to nothing; a message without a linked quotation begins a
thread of its own; repeated rows of one turn share their thread.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeat.llm.storage import saved
from heliofeat.tables import read_table

MARKS = r"^(?:[ \t]*>)+"
# A sentence or line of fewer words is too common to be a quotation by itself; a whole passage may be that short.
PART_WORDS = 4
QUOTING = r"(?m)^[ \t]*>"
SENTENCE_END = r"(?<=[.!?])\s+"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _plain(line: Column) -> Column:
    """A line without quote marks and differences in white space."""
    return F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " "))


def _key(words: Column) -> Column:
    return F.struct(F.xxhash64(F.lower(words)).alias("a"), F.hash(F.lower(words)).alias("b"))


def _is_long(words: Column) -> Column:
    return F.size(F.split(F.trim(words), " ")) >= PART_WORDS


def _passages(text: Column) -> Column:
    """Quote level, lines, plain lines and sentences of each passage; blank lines are passages of their own."""
    tag = lambda line: F.struct(F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[^>]", "")).alias("level"), (_plain(line) == "").alias("blank"))

    def cut(lines: Column, tags: Column, starts: Column) -> Column:
        def passage(start: Column, i: Column) -> Column:
            own = F.slice(lines, start, F.coalesce(F.get(starts, i + 1), F.size(lines) + 1) - start)
            plain = F.transform(own, _plain)
            return F.struct(F.get(tags, start - 1)["level"].alias("level"), own.alias("lines"), plain.alias("plain"), F.split(F.array_join(plain, " "), SENTENCE_END).alias("sentences"))

        return F.transform(starts, passage)

    def starts(lines: Column, tags: Column) -> Column:
        return F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: (i == 1) | (F.get(tags, i - 1) != F.get(tags, i - 2)))

    return _bound(F.split(text, "\r?\n"), lambda lines: _bound(F.transform(lines, tag), lambda tags: _bound(starts(lines, tags), lambda begins: cut(lines, tags, begins))))


def _units(messages: DataFrame) -> DataFrame:
    """Keys of all passages, sentences and lines with their quote level."""
    passages = messages.select("conv_id", "turn", F.explode(_passages(F.col("text"))).alias("p"))
    parts = F.filter(F.concat("p.sentences", "p.plain"), lambda part: (F.col("p.level") == 0) | _is_long(part))
    units = F.array_distinct(F.concat(F.array(F.array_join("p.plain", " ")), parts))
    return passages.select("conv_id", "turn", "p.level", F.explode(units).alias("unit")).where("trim(unit) != ''").select("conv_id", "turn", "level", _key(F.col("unit")).alias("key"))


def _replies(messages: DataFrame) -> DataFrame:
    """The turn that each quoting turn answers, and the keys of its quotations that have an original."""
    messages = messages.where("conv_id is not null and turn is not null")
    quoting = messages.where(F.col("text").rlike(QUOTING))
    conversations = messages.join(quoting.select("conv_id").distinct(), "conv_id", "left_semi")
    originals = _units(conversations).where("level = 0").groupBy("conv_id", "key").agg(F.min("turn").alias("original"))
    quotes = _units(quoting).where("level > 0").groupBy("conv_id", "key", "turn").agg(F.min("level").alias("level"))
    linked = quotes.join(originals, ["conv_id", "key"]).where("original < turn")
    answered = F.min(F.struct("level", (-F.col("original")).alias("back")))
    return linked.groupBy("conv_id", "turn").agg(answered.alias("nearest"), F.collect_set("key").alias("found")).select("conv_id", "turn", (-F.col("nearest.back")).alias("reply_to"), "found")


def _left(passage: Column, found: Column) -> Column:
    """Lines of a passage that stay in the text."""
    has = lambda words: F.array_contains(found, _key(words))
    none = F.array().cast("array<string>")
    has_part = lambda words: _is_long(words) & has(words)
    others = F.filter(passage["sentences"], lambda sentence: ~has_part(sentence))
    rest = F.array(F.concat(F.regexp_extract(passage["lines"][0], MARKS, 0), F.lit(" "), F.array_join(others, " ")))
    return (
        F.when((passage["level"] == 0) | (F.size(found) == 0), passage["lines"])
        .when((F.array_join(passage["plain"], "") == "") | has(F.array_join(passage["plain"], " ")) | (F.size(others) == 0), none)
        .when(F.exists(passage["plain"], has_part), F.filter(passage["lines"], lambda line: ~has_part(_plain(line))))
        .when(F.size(others) < F.size(passage["sentences"]), rest)
        .otherwise(passage["lines"])
    )


def _linked_lines(passage: Column, found: Column) -> Column:
    """Number of lines of a quoted passage of which a part has an original."""
    units = F.concat(F.array(F.array_join(passage["plain"], " ")), F.filter(passage["sentences"], _is_long), F.filter(passage["plain"], _is_long))
    return F.when((passage["level"] > 0) & F.exists(units, lambda unit: F.array_contains(found, _key(unit))), F.size(passage["lines"])).otherwise(0)


def _threads(replies: DataFrame) -> DataFrame:
    """First turn of each reply's thread; every round doubles the distance looked back."""
    threads = saved(replies.withColumn("thread", F.col("reply_to")), "replies")
    while True:
        further = threads.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("_further"))
        moved = threads.join(further, ["conv_id", "thread"], "left")
        if moved.where("_further is not null").isEmpty():
            return threads
        threads = saved(moved.withColumn("thread", F.coalesce("_further", "thread")).select(threads.columns), "replies")


def order_replies(messages: DataFrame) -> DataFrame:
    """Every message of a table ``(conv_id, turn, role, text)`` without quotations of earlier messages.

    Adds ``thread`` and ``reply_to`` (turns), ``n_quoted`` and ``n_linked`` (lines).
    Sort by ``conv_id, thread, turn`` to read the conversations.
    """
    messages = messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    joined = messages.join(_threads(_replies(messages)), ["conv_id", "turn"], "left")
    passages, linked = _passages(F.col("text")), F.col("found").isNotNull()
    own = F.when(linked, F.array_join(F.flatten(F.transform(passages, lambda p: _left(p, F.col("found")))), "\n")).otherwise(F.regexp_replace("text", "\r?\n", "\n"))
    n_quoted = F.when(F.col("text").rlike(QUOTING), F.size(F.filter(F.split("text", "\r?\n"), lambda line: line.rlike(MARKS)))).otherwise(0)
    n_linked = F.when(linked, F.aggregate(F.transform(passages, lambda p: _linked_lines(p, F.col("found"))), F.lit(0), lambda a, b: a + b)).otherwise(0)
    return joined.select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", "role", F.trim(own).alias("text"), n_quoted.cast("long").alias("n_quoted"), n_linked.cast("long").alias("n_linked"))


def conversation_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations in reply order, without quotations of earlier messages."""
    return order_replies(read_table(spark, tables_dir, "conversations"))
