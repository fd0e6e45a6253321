"""Conversation repair against a plain search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
from functools import lru_cache

import pytest

from tidemark.llm.conversations import (
    COUNTS, RepairAutomaton, audit_conversations, digest_conversations, repair_conversations,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(signature: str) -> tuple[int, str]:
    """The lowest cost and then the lowest letters over all ways to edit, tried one by one."""

    @lru_cache(None)
    def rest(place: int, before: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if place == len(signature) and before in ("", "a") else []
        if place < len(signature):
            letter = signature[place]
            steps = [(3, "D", before)]
            if letter != "x":
                extra = letter.isupper()
                steps.append((2 + extra, "R", NEXT[before]))
                if letter.lower() == NEXT[before] or (letter.lower(), before) == ("s", ""):
                    steps.append((int(extra), "K", letter.lower()))
            for cost, edit, after in steps:
                more = rest(place + 1, after, 0)
                ways.append((cost + more[0], edit + more[1]))
        if inserted < 4:
            more = rest(place, NEXT[before], inserted + 1)
            ways.append((2 + more[0], "I" + more[1]))
        return min(ways, default=(10**6, ""))

    return rest(0, "", 0)


def test_every_short_signature():
    automaton = RepairAutomaton()
    for length in range(6):
        for letters in itertools.product("suaoxUA", repeat=length):
            signature = "".join(letters)
            assert automaton.audit(signature) == cheapest(signature), signature


def test_equal_ends_share_nodes():
    automaton = RepairAutomaton()
    automaton.audit("suaua")
    nodes = len(automaton.rest)
    automaton.audit("uaua")
    assert len(automaton.rest) == nodes
    automaton.audit("xuaua")
    assert len(automaton.rest) == nodes + 1


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 4, "user", "One."), (2, 1, "assistant", "Zero."), (2, 4, "user", "One."), (2, 6, "user", "cut of"),
        (3, None, None, None), (3, None, "user", " \t "),
        (4, 0, "assistant", "First."), (4, 1, "other", "What?"), (4, 2, "assistant", "End. "),
        (None, 0, "user", "Lost?"),
    ]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' as audit", "0 as mark")


def test_conversations_with_faults(turns):
    audits = audit_conversations(turns)
    found = {row.conv_id: row for row in audits.collect()}
    counts = {key: tuple(row[name] for name in COUNTS) for key, row in found.items()}
    assert counts == {1: (0,) * 5, 2: (3, 0, 1, 1, 2), 3: (0, 2, 0, 0, 1), 4: (0, 0, 0, 0, 2), None: (0,) * 5}
    assert {key: (row.cost, row.audit) for key, row in found.items()} == {
        key: cheapest(row.signature) for key, row in found.items()
    }
    repaired = repair_conversations(turns, audits)
    written = {}
    for row in sorted(repaired.collect(), key=lambda row: (row.conv_id or 0, row.position)):
        written.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert written[1] == ["system:Be kind.", "user:Hello?", "assistant:Hello!"]
    assert written[None] == ["user:Lost?", "assistant:"]
    assert 3 not in written
    assert {row.conv_id: row.sha256 for row in digest_conversations(repaired).collect()} == {
        key: hashlib.sha256("\n".join(lines).encode()).hexdigest() for key, lines in written.items()
    }


def test_no_turns(turns):
    none = turns.limit(0)
    audits = audit_conversations(none)
    assert audits.collect() == [] and digest_conversations(repair_conversations(none, audits)).collect() == []


def test_one_very_long_conversation(spark):
    long = spark.range(60_000).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Line ', id, '.') as text"
    )
    row = audit_conversations(long).first()
    assert row.cost == 0 and row.audit == "K" * 60_000
