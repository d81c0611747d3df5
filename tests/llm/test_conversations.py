"""Repair of conversations against a search of all edits, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from rentscope.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, block string, mark int"  # two names used inside


def _faults(turns: list[tuple]) -> list[str]:
    seen, found = set(), []
    for _, role, text in turns:
        text = text or ""
        stripped = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not stripped else "duplicate" if (role, text) in seen
                     else "" if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _cheapest(turns: list[tuple], faults: list[str]) -> tuple[int, str, list[tuple]]:
    """The least (cost, edits) that gives well-formed roles, by trying edits in order of cost."""
    queue = [(0, "", 0, ())]
    done = set()
    while queue:
        cost, audit, at, kept = heapq.heappop(queue)
        roles = "".join((role or " ")[0] for role, _ in kept)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(kept)
        state = at, roles[-1:], len(roles) == 0
        if (state, audit[-1:] == "I") in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add((state, audit[-1:] == "I"))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, (*kept, (role, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, kept))
            if faults[at] in ("", "truncated"):
                fee = faults[at] == "truncated"
                heapq.heappush(queue, (cost + fee, audit + "K", at + 1, (*kept, (role, text))))
                for due in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + fee, audit + "R", at + 1, (*kept, (due, text))))


@pytest.fixture(scope="module")
def turns():
    pick, rows = random.Random(2), []
    for conv in range(150):
        for turn in range(pick.randint(1, 9)):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            rows.append((conv, 2 * turn + pick.randint(0, 1), role, pick.choice(["Yes.", f"Well {turn}.", f"So {turn}", "", " \n", "Why?\t"])))
    rows += [(1000, None, "user", "First."), (1000, 3, "assistant", "Then."), (1001, 1, None, None), (None, 1, "user", "Hi."), (1002, 5, "", "x.")]
    return rows


@pytest.mark.parametrize("block", [conversations.BLOCK, 2, 3])
def test_repairs_are_the_cheapest_of_all(spark, turns, block):
    table = spark.createDataFrame([(*row, "b", 1) for row in turns], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(0,), (7777,)], "conv_id long")
    found = {r.conv_id: r for r in conversations.describe_repairs(table, ids, block=block).collect()}
    kept = {}
    for r in conversations.repaired_turns(table, block=block).collect():
        kept.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert set(found) == {row[0] for row in turns} | {7777}
    for conv in {row[0] for row in turns}:
        own = sorted((row[1:] for row in turns if row[0] == conv), key=lambda row: -1 if row[0] is None else row[0])
        faults = _faults(own)
        cost, audit, repaired = _cheapest(own, faults)
        row, numbers = found[conv], [turn for turn, *_ in own if turn is not None]
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
        assert [(role, text) for _, role, text in sorted(kept.get(conv, []))] == repaired
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        initials = [(role or " ")[:1] for _, role, _ in own]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert (found[7777].cost, found[7777].audit, found[7777].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())


def test_repeated_rows_fill_several_blocks(spark):
    rows = [(1, 1, "user", "Hello.")] * 10 + [(1, 2, "assistant", "Hello!")] * 3
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = conversations.describe_repairs(table, block=2).first()
    assert (row.duplicate, row.cost, row.audit) == (11, 33, "K" + 9 * "D" + "KDD")


def test_a_table_without_turns_gives_none(spark):
    assert conversations.describe_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
    assert conversations.repaired_turns(spark.createDataFrame([], SCHEMA)).count() == 0
