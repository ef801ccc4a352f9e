"""Conversations brought back into a legal order of turns at the least cost.

A legal conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Turns can be kept, given another role, deleted or
inserted.  The edits of a conversation are paths through a lattice of its turns
and of what the turn before was.  An auction finds the cheapest path: every node
has a price, a path grows along the arc that its last node finds cheapest, and
steps back from a node whose price has to rise.  At the end, all cheapest paths
run over arcs that cost just the difference of their ends' prices; among them,
the first one in the order of the edits' letters counts.

Long conversations are cut into blocks.  A block is solved for every state that
it can be entered and left in, so a task never holds more than a block's turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import run_folder

BLOCK = 32
SPACE = " \t\n\x0b\x0c\r"

# What the last turn was.  START: there is none yet.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The state after the user or assistant turn that may follow, and the turn's role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Inserts that complete a conversation.
CLOSING = ("", "II", "I", "")

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
# A turn's mark: its role's initial, as a capital if truncated.  These stand for another role, and for a turn that has to go.
OTHER, GONE = "x", "-"
UNREACHABLE = 1 << 60


def _edits(marks: str, node: int) -> list[tuple[str, int, int]]:
    """Letter, cost and end of every arc from ``node``, which is 4 * turns passed + state."""
    at, state = divmod(node, 4)
    if at == len(marks):
        return []
    mark = marks[at]
    arcs = [("D", DELETE_COST, node + 4), ("I", INSERT_COST, 4 * at + NEXT[state])]
    if mark != GONE:
        extra = TRUNCATED_COST if mark.isupper() else 0
        arcs.append(("R", REROLE_COST + extra, 4 * at + 4 + NEXT[state]))
        if mark.lower() == "s" and state == START:
            arcs.append(("K", extra, 4 * at + 4 + SYSTEM))
        elif mark.lower() == ROLE[NEXT[state]][0]:
            arcs.append(("K", extra, 4 * at + 4 + NEXT[state]))
    return arcs


def _reaches(marks: str, at: int, state: int, leave: int) -> bool:
    """Whether some edits of ``marks[at:]`` lead from ``state`` to ``leave``."""
    if state == leave:
        return True
    if leave == SYSTEM:
        return state == START and "s" in marks[at:].lower()
    return leave != START and at < len(marks)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(marks: str, enter: int, leave: int) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of a block between two states, or None if no edits lead there."""
    if not _reaches(marks, 0, enter, leave):
        return None
    least = [4 if m == GONE else {OTHER: 3, OTHER.upper(): 4}.get(m, 3 * m.isupper()) for m in marks]
    # No node can be passed for less than the turns after it cost by themselves.
    price = [sum(least[at:]) if _reaches(marks, at, state, leave) else UNREACHABLE for at in range(len(marks) + 1) for state in STATES]
    path, target = [enter], 4 * len(marks) + leave
    while path[-1] != target:
        node = path[-1]
        offer, end = min((cost + price[end], end) for _, cost, end in _edits(marks, node))
        if offer > price[node]:
            price[node] = offer
            if len(path) > 1:
                path.pop()
        else:
            path.append(end)

    def tight(node: int) -> list[tuple[str, int]]:
        return sorted((letter, end) for letter, cost, end in _edits(marks, node) if price[node] == cost + price[end])

    @cache
    def arrives(node: int) -> bool:
        return node == target or any(arrives(end) for _, end in tight(node))

    node, letters = enter, []
    while node != target:
        letter, node = next(arc for arc in tight(node) if arrives(arc[1]))
        letters.append(letter)
    return price[enter] - price[target], "".join(letters)


def _pass_block(found: dict[int, tuple[int, str]], marks: str) -> dict[int, tuple[int, str]]:
    """The cheapest cost and letters up to each state, once a block's turns are passed too."""
    out: dict[int, tuple[int, str]] = {}
    for leave in STATES:
        ways = [(cost + more[0], letters + more[1]) for enter, (cost, letters) in found.items() if (more := cheapest_edits(marks, enter, leave))]
        if ways:
            out[leave] = min(ways)
    return out


def _mark(role: str, fault: str) -> str:
    if fault in ("blank", "duplicate"):
        return GONE
    mark = role[:1] if role[:1] in ("s", "u", "a") else OTHER
    return mark.upper() if fault == "truncated" else mark


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, turn, role, text, fault``: every turn's place in its conversation, from 1, and its first fault.

    A turn is ``blank`` without any character but ASCII white space, a
    ``duplicate`` if an earlier turn has its role and text, and ``truncated`` if
    it ends in another character than ``.``, ``!`` or ``?``.
    """
    own = Window.partitionBy("conv_id")
    inner = F.btrim(F.col("text"), F.lit(SPACE))
    fault = F.when(inner == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(inner, F.lit(1)).isin(".", "!", "?"), "truncated")
    space = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    source = turns.select("conv_id", "turn", space("role"), space("text")).repartition("conv_id")
    copies = source.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
    placed = copies.withColumn("place", F.row_number().over(own.orderBy("turn", "role", "text", "copy")))
    return placed.select("conv_id", "place", "turn", "role", "text", F.coalesce(fault, F.lit("")).alias("fault"))


def _conversations(df: DataFrame) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", "place")


REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def repair_report(ordered: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``ordered_turns``, one row each.

    ``gaps`` is the number of turn numbers missing between the first and the last,
    ``illegal`` that of neighbours whose roles may not follow each other.
    ``audit`` holds the edits in order: Keep, Rerole, Delete, Insert.
    """
    names = [part.split()[0] for part in REPORT.split(", ")]
    faults = ("blank", "duplicate", "truncated")

    def close(row: dict, found: dict, marks: str) -> dict:
        if marks:
            found = _pass_block(found, marks)
        cost, letters = min((cost + INSERT_COST * len(CLOSING[s]), letters + CLOSING[s]) for s, (cost, letters) in found.items())
        numbers = 0 if row["first"] is None else row["last"] - row["first"] + 1 - row["numbers"]
        return {**row, "gaps": numbers, "cost": cost, "audit": letters}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, found, marks, initial = None, {}, "", ""
        for batch in batches:
            out = []
            for conv_id, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if row is None or row["conv_id"] != conv_id:
                    if row is not None:
                        out.append(close(row, found, marks))
                    row = {"conv_id": conv_id, "illegal": 0, "first": None, "last": None, "numbers": 0, **dict.fromkeys(faults, 0)}
                    found, marks, initial = {START: (0, "")}, "", None
                if turn is not None and turn != row["last"]:
                    row["first"] = turn if row["first"] is None else row["first"]
                    row["last"] = turn
                    row["numbers"] += 1
                if fault:
                    row[fault] += 1
                row["illegal"] += initial is not None and initial + role not in ("su", "ua", "au")
                initial = role
                if len(marks) == BLOCK:
                    found, marks = _pass_block(found, marks), ""
                marks += _mark(role, fault)
            yield pa.RecordBatch.from_pylist(out, schema)
        if row is not None:
            yield pa.RecordBatch.from_pylist([close(row, found, marks)], schema)

    schema = pa.schema([(name, pa.string() if name == "audit" else pa.int64()) for name in names])
    slim = ordered.select("conv_id", "place", "turn", F.left("role", F.lit(1)).alias("role"), "fault")
    return _conversations(slim).select("conv_id", "turn", "role", "fault").mapInArrow(run, REPORT)


def repaired_turns(ordered: DataFrame, report: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of the repaired conversations; inserted turns have an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, letters, at, state, place = None, "", 0, START, 0
        out: list[dict] = []

        def emit(role: str, text: str) -> None:
            nonlocal state, place
            state, place = SYSTEM if role[:1] == "s" else NEXT[state], place + 1
            out.append({"conv_id": current, "place": place, "role": role, "text": text})

        def insert() -> None:
            nonlocal at
            while letters[at : at + 1] == "I":
                emit(ROLE[NEXT[state]], "")
                at += 1

        for batch in batches:
            out.clear()
            for conv_id, turn_place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if turn_place == 0:  # the conversation's edits come before its turns
                    insert()
                    current, letters, at, state, place = conv_id, text, 0, START, 0
                    continue
                insert()
                if letters[at] != "D":
                    emit(role if letters[at] == "K" else ROLE[NEXT[state]], text)
                at += 1
            yield pa.RecordBatch.from_pylist(out, schema)
        out.clear()
        insert()
        yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    edits = report.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(ordered.select("conv_id", "place", "role", "text"))
    return _conversations(both).mapInArrow(run, "conv_id bigint, place bigint, role string, text string")


def turn_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the SHA-256 of each conversation's ``role:text``, joined by line feeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda conv_id, digest: {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}
        current, digest = None, None
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                line = f"{role}:{text}".encode("utf-8", "surrogatepass")
                if digest is None or conv_id != current:
                    if digest is not None:
                        out.append(row(current, digest))
                    current, digest = conv_id, sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield pa.RecordBatch.from_pylist(out, schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([row(current, digest)], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    return _conversations(repaired).select("conv_id", "role", "text").mapInArrow(run, "conv_id bigint, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report on each conversation, and the repaired turns.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are ignored.  Turns are taken by their number, those without one first; ties
    are taken by role and text.  A null role or text counts as one space, and the
    turns without a ``conv_id`` as one conversation.  Repeated rows are
    duplicates.  A role counts by its initial: s, u or a.  An empty table gives
    empty results.
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "turns")
    ordered_turns(turns).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")
    repair_report(ordered).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    return report, repaired_turns(ordered, report)
