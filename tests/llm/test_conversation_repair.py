"""Repair of conversations against a plain search.  All turns are made up for the tests."""

import heapq
import random

import pytest

from tally.llm.conversation_repair import BLOCK, repair_conversations, turn_digests

ROLES = ("system", "user", "assistant", "tool", "", None)
TEXTS = ("Well met.", "And then", "Who?", " \t", "", None, "Yes!  ", "so it goes", "Fine.", "«ok»")
SHAPE = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        inner = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not inner else "duplicate" if (role, text) in seen else "" if inner[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plainly_repaired(turns):
    """Cost, letters and turns of the cheapest repair, by trying the cheapest beginnings first."""
    faults, done = faults_of(turns), set()
    todo = [(0, "", 0, "", ())]
    while True:
        cost, letters, at, last, out = heapq.heappop(todo)
        if at == len(turns) and last in ("", "a"):
            return cost, letters, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        new = SHAPE[last][-1]
        heapq.heappush(todo, (cost + 3, letters + "I", at, new, (*out, (NAMES[new], ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(todo, (cost + 4, letters + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                cost += 3 * (faults[at] == "truncated")
                heapq.heappush(todo, (cost + 3, letters + "R", at + 1, new, (*out, (NAMES[new], text))))
                if role and role[0] in SHAPE[last]:
                    heapq.heappush(todo, (cost, letters + "K", at + 1, role[0], (*out, (role, text))))


def by_number(turn):
    return (turn[0] is not None, turn[0] or 0, turn[1], turn[2])


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    rows = []
    for conv_id in [None, *range(60)]:
        length = rng.choice((1, 2, 5, 9)) if conv_id != 7 else 3 * BLOCK + 5
        for turn in range(length):
            role = rng.choice(ROLES) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice(TEXTS) if rng.random() < 0.5 else f"Turn {turn} is well."
            rows.append((conv_id, None if rng.random() < 0.1 else turn * rng.choice((1, 1, 2)), role, text))
    return rows + rows[:7]


def test_repairs_match_a_plain_search(spark, conversations):
    table = spark.createDataFrame(conversations, "conv_id bigint, turn bigint, role string, text string").repartition(7)
    report, repaired = repair_conversations(table)
    found = {r.conv_id: r for r in report.collect()}
    kept = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    groups = {}
    for conv_id, turn, role, text in conversations:
        groups.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert found.keys() == groups.keys()
    for conv_id, turns in groups.items():
        turns.sort(key=by_number)
        row, faults = found[conv_id], faults_of(turns)
        assert (row.cost, row.audit, kept.get(conv_id, [])) == plainly_repaired(turns)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        numbers = {t[0] for t in turns} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repairs_of_an_empty_table_are_empty(spark):
    table = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string, place string")
    report, repaired = repair_conversations(table)
    assert report.isEmpty() and turn_digests(repaired).isEmpty()
