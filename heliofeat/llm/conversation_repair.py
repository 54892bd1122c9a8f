"""Repair of conversations whose turns are missing, empty, doubled, cut off or out of order.

A repaired conversation is empty, or an optional system message followed by pairs of a
user's message and an assistant's reply. It is reached by edits, each with a letter:
keep a message (K, free), give it the role that is due (R, 2), delete it (D, 3) or insert
an empty message (I, 2). Blank and repeated messages must go; a message that ends in the
middle of a sentence costs 1 more where it stays. The audit of a conversation spells the
cheapest edits in order; of equally cheap ones, the least in ASCII order.

1. One letter describes each message: its role and its first fault. A conversation is the
   string of its letters, put together from pieces, so texts are never gathered.
2. Costs to the end are computed backwards for every message and due role.
3. Edits on cheapest ways lead from node to node. Nodes are ranked by the audits of
   1, 2, 4, ... letters that begin at them, each rank made of two ranks of half the length, and
   pointers to the node that many edits ahead double alongside. The least way is read off
   by the pointers; conversations of equal rank have the same audit, which is spelled once.
   Strings longer than ``STRETCH`` are worked on in stretches, joined at their costs.
4. Audits meet their messages in one shuffle and are applied row by row as a stream.

Defined results: a missing role or text is a single space; messages without ``conv_id``
belong to no conversation and are left out; messages of one turn follow each other by role and
text; messages without a turn come first; a conversation without messages has an empty audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliofeat.llm.batches import small
from heliofeat.llm.storage import saved

ROLES, FAULTS = "sua", ["blank", "duplicate", "truncated"]
LEGAL = [4 * ROLES.index(a) + ROLES.index(b) for a, b in ("su", "ua", "au")]
PIECE_BITS = 14
STRETCH = 1 << 14
TABLE_NODES = 1 << 19

# Messages written so far: none, a system message only, up to a user's, up to an assistant's.
NONE, SYSTEM, USER, ASSISTANT = range(4)
DUE = np.array([USER, USER, ASSISTANT, USER])  # after writing the message that is due
# After keeping a message of each role (s, u, a, other); -1 where it can't stand here.
KEEP = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
NEVER = 1 << 40
END = np.array([0, NEVER, NEVER, 0])


def _with_inserts(costs: np.ndarray) -> np.ndarray:
    """Costs where up to two messages may be inserted first; a third one never pays."""
    return np.minimum(costs, np.minimum(2 + costs[:, DUE], 4 + costs[:, DUE[DUE]]))


def _step_costs(codes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
    """Costs of deleting, keeping and changing messages in each state, ``after`` being those behind them."""
    role, fault = codes // 4, codes % 4
    extra = np.where(fault == 3, 1, np.where(fault == 0, 0, NEVER))[..., None]
    to = KEEP.T[role]
    kept = np.where(to < 0, NEVER, np.take_along_axis(after, np.maximum(to, 0), -1)) + extra
    return 3 + after, kept, 2 + extra + after[..., DUE]


def _costs(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost to the end before each message, by state: ``(strings, messages + 1, 4)``."""
    costs = np.empty((codes.shape[0], codes.shape[1] + 1, 4), np.int64)
    costs[:, -1] = ends
    for at in range(codes.shape[1] - 1, -1, -1):
        costs[:, at] = _with_inserts(np.minimum.reduce(_step_costs(codes[:, at], costs[:, at + 1])))
    return costs


def _least_edits(codes: np.ndarray, costs: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Letter of the least edit on a cheapest way from every node, and the node it leads to."""
    n, length = codes.shape
    node = np.arange(costs.size).reshape(costs.shape)
    letter, ahead = np.zeros(costs.shape, np.uint8), node.copy()
    inserted = node - np.arange(4) + DUE
    if last:
        open_end = costs[:, -1] != END
        letter[:, -1], ahead[:, -1] = np.where(open_end, ord("I"), 0), np.where(open_end, inserted[:, -1], node[:, -1])
    if length:
        deleted, kept, changed = _step_costs(codes, costs[:, 1:])
        here, behind = costs[:, :-1], node[:, 1:] - np.arange(4)
        ways = [deleted == here, 2 + here[..., DUE] == here, kept == here]
        letter[:, :-1] = np.select(ways, [ord(c) for c in "DIK"], ord("R"))
        ahead[:, :-1] = np.select(ways, [node[:, 1:], inserted[:, :-1], behind + KEEP.T[codes // 4]], behind + DUE)
    return letter.ravel(), ahead.ravel()


def _spelled(letter: np.ndarray, ahead: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The letters on the way from each start, and the node where it ends."""
    rank, way = letter.astype(np.int64), starts[:, None]
    while letter[way[:, -1]].any():
        way = np.concatenate([way, ahead[way]], axis=1)
        rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)[1]
        ahead = ahead[ahead]
    _, first, which = np.unique(rank[starts], return_index=True, return_inverse=True)
    audits = [letter[way[i]].tobytes().rstrip(b"\0") for i in first]
    return [audits[i] for i in which], way[:, -1]


def _long_audit(codes: np.ndarray) -> tuple[bytes, int]:
    cuts = range(0, len(codes), STRETCH)
    ends = [_with_inserts(END[None])]
    for begin in reversed(cuts):
        ends.append(_costs(codes[None, begin:begin + STRETCH], ends[-1])[:, 0])
    state, audit = NONE, []
    for begin, end in zip(cuts, ends[-2::-1]):
        part = codes[None, begin:begin + STRETCH]
        letters, last = _spelled(*_least_edits(part, _costs(part, end), begin == cuts[-1]), np.array([state]))
        audit, state = audit + letters, int(last[0] % 4)
    return b"".join(audit), int(ends[-1][0, NONE])


def cheapest_audits(strings: list[bytes]) -> dict[bytes, tuple[bytes, int]]:
    """Audit and cost of each string of message codes (role times 4 plus fault, from ``@`` on)."""
    found, waiting = {}, sorted(set(strings), key=len)
    while waiting:
        longest = len(waiting[-1])
        if longest > STRETCH:
            text = waiting.pop()
            found[text] = _long_audit(np.frombuffer(text, np.uint8) - 64)
            continue
        take = max(1, TABLE_NODES // (4 * longest + 4))
        waiting, table = waiting[:-take], waiting[-take:]
        # Strings end together; the places before a shorter one are never visited.
        codes = np.frombuffer(b"".join(s.rjust(longest, b"@") for s in table), np.uint8).reshape(len(table), longest) - 64
        costs = _costs(codes, np.repeat(_with_inserts(END[None]), len(table), 0))
        begin = longest - np.array([len(s) for s in table])
        starts = (np.arange(len(table)) * (longest + 1) + begin) * 4 + NONE
        audits, _ = _spelled(*_least_edits(codes, costs, True), starts)
        found |= dict(zip(table, zip(audits, costs.reshape(-1)[starts].tolist())))
    return found


def _messages(messages: DataFrame) -> DataFrame:
    """The four columns used, with the keys that order messages of one turn."""
    one = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = messages.select("conv_id", "turn", one("role"), one("text")).where("conv_id is not null")
    return rows.select("*", F.left("text", F.lit(32)).alias("head"), F.unhex(F.md5("text")).alias("digest"))


# Columns that order the messages of a conversation, nulls first.
ORDER_BY = ["turn", "role", "head", "digest"]


def _own_fault(text: Column) -> Column:
    solid = F.rtrim(F.translate(text, "\t\n\x0b\f\r", "     "))
    return F.when(solid == "", 1).when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)


def _message_codes(messages: DataFrame) -> DataFrame:
    """``conv_id`` and the string of its messages' codes."""
    role = F.coalesce(F.nullif(F.instr(F.lit(ROLES), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    role = F.when(F.length("role") > 0, role).otherwise(3)
    rows = _messages(messages).select("conv_id", *ORDER_BY, role.alias("initial"), _own_fault(F.col("text")).alias("fault"))
    spread = rows.repartitionByRange("conv_id", *ORDER_BY).sortWithinPartitions("conv_id", *ORDER_BY)
    rows = saved(spread.select("conv_id", "role", "digest", "initial", "fault", F.monotonically_increasing_id().alias("place")), "messages")
    # A repeat is known by its place, so a text that many messages share needs no join of its own.
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != 1) & F.col("first").isNull(), 2).otherwise(F.col("fault"))
    coded = rows.join(first, "place", "left").select("conv_id", "place", F.char(64 + 4 * F.col("initial") + fault).alias("code"))
    joined = lambda name, text: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(name, text))), lambda x: x[text]), "")
    pieces = coded.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(joined("place", "code").alias("codes"))
    return pieces.groupBy("conv_id").agg(joined("piece", "codes").alias("codes"))


def audit_conversations(messages: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` messages, ``illegal`` neighbouring roles, ``cost`` and ``audit``.
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            strings = [text.encode() for text in batch.column(1).to_pylist()]
            found = cheapest_audits(strings)
            counts = []
            for text in strings:
                codes = np.frombuffer(text, np.uint8) - 64
                pairs = codes[:-1] // 4 * 4 + codes[1:] // 4
                illegal = len(pairs) - np.isin(pairs, LEGAL).sum()
                counts.append([*np.bincount(codes % 4, minlength=4)[1:], illegal, found[text][1]])
            numbers = [pa.array(column, pa.int64()) for column in zip(*counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, pa.array([found[text][0].decode() for text in strings])], names)

    names = ["conv_id", *FAULTS, "illegal", "cost", "audit"]
    kind = messages.schema["conv_id"].dataType.simpleString()
    repaired = _message_codes(messages).mapInArrow(audit, f"conv_id {kind}, " + ", ".join(f"{name} bigint" for name in names[1:-1]) + ", audit string")
    turns = messages.where("conv_id is not null").groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    return turns.select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps")).join(repaired, "conv_id")


def repaired_messages(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The messages of every conversation after the edits of its audit: ``conv_id, role, text``.

    A conversation's messages lie in one partition, in order.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, edits, due = None, iter(()), "user"
        for batch in small(batches):
            out = []

            def write(role, text):
                nonlocal due
                out.append((current, role, text))
                due = "assistant" if role.startswith("u") else "user"

            def next_edit():
                for edit in edits:
                    if edit != "I":
                        return edit
                    write(due, "")

            for conversation, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if audit is not None:
                    next_edit()  # insertions behind the last message
                    current, edits, due = conversation, iter(audit), "user"
                    continue
                edit = next_edit()
                if edit != "D":
                    write(role if edit == "K" else due, text)
            yield rows_of(out, batch)
            last = batch
        if current is not None:
            out = []
            next_edit()
            yield rows_of(out, last)

    def rows_of(out, batch):
        columns = list(zip(*out)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())], ["conv_id", "role", "text"])

    rows = _messages(messages).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    sorted_rows = both.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), *ORDER_BY)
    kind = messages.schema["conv_id"].dataType.simpleString()
    return sorted_rows.select("conv_id", "audit", "role", "text").mapInArrow(apply, f"conv_id {kind}, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and SHA-256 of the lines ``role:text`` of each conversation, as ``repaired_messages`` returns them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation != current:
                    done += [(current, sha.hexdigest())] if sha else []
                    current, sha = conversation, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            kind = batch.schema.field(0).type
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done])], ["conv_id", "sha256"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([sha.hexdigest()])], ["conv_id", "sha256"])

    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, audit and ``repaired_sha256`` of every id in ``conversations``, with or without messages."""
    audits = saved(audit_conversations(messages), "audits")
    digests = conversation_digests(repaired_messages(messages, audits))
    joined = conversations.select("conv_id").distinct().join(audits, "conv_id", "left").join(digests, "conv_id", "left")
    return joined.fillna(0).fillna({"audit": "", "sha256": hashlib.sha256().hexdigest()}).withColumnRenamed("sha256", "repaired_sha256")
