"""Conversation repair on made-up conversations, against a search over all edits."""

from __future__ import annotations

import random
from functools import cache

import pytest

from heliofeat.llm import conversation_repair
from heliofeat.llm.conversation_repair import audit_conversations, cheapest_audits, repair_report, repaired_messages

SCHEMA = "conv_id long, turn int, role string, text string, audit string, place int"


def search(codes: bytes):
    """Least cost and audit of message codes by trying every edit."""

    @cache
    def best(at, state, inserted):
        due = "a" if state == "u" else "u"
        ways = [(0, "")] if at == len(codes) and state in "a" else []
        step = lambda cost, letter, rest: (cost + rest[0], letter + rest[1])
        if inserted < 2:
            ways.append(step(2, "I", best(at, due, inserted + 1)))
        if at < len(codes):
            role, fault = "sua?"[(codes[at] - 64) // 4], (codes[at] - 64) % 4
            ways.append(step(3, "D", best(at + 1, state, 0)))
            if fault in (0, 3):
                ways.append(step(2 + fault // 3, "R", best(at + 1, due, 0)))
                if role == due or (role == "s" and state == ""):
                    ways.append(step(fault // 3, "K", best(at + 1, role, 0)))
        return min(ways, default=(10**9, ""))

    cost, audit = best(0, "", 0)
    return audit.encode(), cost


@pytest.mark.parametrize("stretch", [3, 1 << 14])
def test_audits_equal_search(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    draw = random.Random(1)
    strings = [bytes(64 + draw.choice([draw.randrange(16), 4, 8]) for _ in range(draw.randrange(12))) for _ in range(400)]
    assert cheapest_audits(strings) == {s: search(s) for s in strings}


def test_rows(spark):
    """Invented turns: a system message, a repeat, an empty reply, a cut-off reply, nulls and clashing columns."""
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello"),
        (2, None, None, None), (2, 5, "assistant", "Yes!"), (2, 8, "user", "\t\n"),
        (None, 1, "user", "Lost."), (4, 1, "tool", "x."),
    ]
    table = spark.createDataFrame([(*row, "other", 7) for row in rows], SCHEMA)
    audits = audit_conversations(table)
    assert sorted(map(tuple, audits.collect())) == [(1, 0, 0, 1, 1, 1, 4, "KKDK"), (2, 2, 2, 0, 0, 1, 8, "DIKD"), (4, 0, 0, 0, 0, 0, 3, "D")]
    written = [tuple(r) for r in repaired_messages(table, audits).collect()]
    assert sorted(r for r in written if r[0] == 1) == sorted([(1, "system", "Be brief."), (1, "user", "Hi."), (1, "assistant", "Hello")])
    assert [r for r in written if r[0] == 2] == [(2, "user", ""), (2, "assistant", "Yes!")]
    report = repair_report(table.limit(0), table.where("conv_id is not null")).collect()
    assert len(report) == 3 and {(r.cost, r.audit, r.repaired_sha256[:8]) for r in report} == {(0, "", "e3b0c442")}


def test_one_long_conversation(spark):
    rows = spark.range(50_000).selectExpr("1L conv_id", "int(id) turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Line ', id, '.') text")
    assert audit_conversations(rows).first().audit == "K" * 50_000
    assert repaired_messages(rows, audit_conversations(rows)).count() == 50_000
