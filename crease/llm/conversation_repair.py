"""Repair the structure of conversations: who speaks when, and turns that are blank, repeated or cut off.

A sound conversation is an optional system turn followed by user and assistant in turn. Of all
ways to get there by keeping, renaming, deleting and inserting turns, the cheapest is found by
Wagner-Fischer alignment of the turns with the alternating string of every feasible length. These
strings differ only at their start, so one table, filled from the last turn backwards, serves all of
them. Its cells are limited to an Ukkonen band: a plain repair gives a first cost, and cells
whose surplus of turns or places alone costs more can't lie on a better path. Where several lengths
are equally cheap, the edits are traced for each and the alphabetically first list of edits stays.

Spark gathers each conversation in one row, the unit that is repaired; a task works on one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = ("user", "assistant")
SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
# More than any repair costs, with room for additions.
NEVER = 1 << 40

RESULT = (
    "conversation {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired array<struct<role: string, text: string>>"
)


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): ``blank``, ``duplicate``, ``truncated`` or None."""
    seen, found = set(), []
    for turn in turns:
        said = turn[1].strip(SPACE)
        if not said:
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append(None if said[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return found


def _plain_repair(initials: list[str], keep: np.ndarray) -> int:
    """The cost of deleting the turns that must go and renaming the others where they don't alternate."""
    cost, place = 0, 0
    for initial, price in zip(initials, keep.tolist(), strict=True):
        if price >= NEVER:
            cost += DELETE_COST
        else:
            cost += price + REROLE_COST * (initial != "ua"[place % 2])
            place += 1
    return cost + INSERT_COST * (place % 2)


def cheapest_edits(initials: list[str], found: list[str | None]) -> tuple[int, str]:
    """The lowest cost of a sound conversation and its edits, alphabetically first among equals."""
    n = len(initials)
    keep = np.array([NEVER if f in ("blank", "duplicate") else TRUNCATED_COST * (f == "truncated") for f in found], np.int64)
    limit = min(DELETE_COST * n, _plain_repair(initials, keep))
    below, above = limit // DELETE_COST + 1, limit // INSERT_COST + 1
    width = below + above + 1
    # cost[i, c]: turns from i on against the last (n - i) + c - below places, which end in "ua".
    cost = np.full((n + 1, width + 1), NEVER, np.int64)
    inserts = np.arange(width) * INSERT_COST
    cost[n, below:width] = inserts[: width - below]
    matched = np.zeros(width, np.int64)
    for i in range(n - 1, -1, -1):
        first = below - (n - i)  # the column without any place left
        matched[first % 2 :: 2] = keep[i] + REROLE_COST * (initials[i] != "u")
        matched[1 - first % 2 :: 2] = keep[i] + REROLE_COST * (initials[i] != "a")
        best = np.minimum(cost[i + 1, 1:] + DELETE_COST, cost[i + 1, :-1] + matched)
        best[: max(first, 0)] = NEVER
        cost[i, :-1] = np.minimum.accumulate(best - inserts) + inserts
    # The last column stands for cells above the band and never changes.

    def at(i: int, left: int) -> int:
        column = left - (n - i) + below
        return int(cost[i, column]) if 0 <= column < width else NEVER

    def traced(i: int, left: int) -> str:
        edits = []
        while i < n or left:
            now = at(i, left)
            if i < n and at(i + 1, left) + DELETE_COST == now:
                edits.append(DELETE)
                i += 1
            elif left and at(i, left - 1) + INSERT_COST == now:
                edits.append(INSERT)
                left -= 1
            else:
                edits.append(KEEP if initials[i] == "ua"[left % 2] else REROLE)
                i, left = i + 1, left - 1
        return "".join(edits)

    # Every start: the alternating places alone, or after deleted turns and a system turn that is kept.
    starts = [(0, 0, "")] + [(DELETE_COST * i + int(keep[i]), i + 1, DELETE * i + KEEP) for i in range(min(n, below)) if initials[i] == "s" and keep[i] < NEVER]
    options = []
    for paid, i, edits in starts:
        for column in range(width):
            left = n - i + column - below
            # A system turn alone is no conversation.
            if left >= (2 if edits else 0) and left % 2 == 0 and paid + cost[i, column] <= limit:
                limit = paid + int(cost[i, column])
                options.append((limit, i, left, edits))
    return min((paid, edits + traced(i, left)) for paid, i, left, edits in options if paid == limit)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns that ``edits`` leave: renamed and inserted ones alternate with their neighbours."""
    length = len(edits) - edits.count(DELETE)
    repaired, rest = [], iter(turns)
    for edit in edits:
        role = ROLES[(length - len(repaired)) % 2]
        if edit == INSERT:
            repaired.append((role, ""))
            continue
        turn = next(rest)
        if edit != DELETE:
            repaired.append(turn if edit == KEEP else (role, turn[1]))
    return repaired


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with what is wrong in it and its cheapest repair.

    ``conversation``, ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` turns (each turn counts for its first fault), ``illegal``
    neighbours, ``cost`` and ``audit`` of the repair, and the ``repaired`` turns.

    Turns are taken by number, null numbers first, equal numbers by role and text. A null role or
    text is an empty one. A null conversation id is a conversation of its own. Other columns play no
    part. Time and memory of a repair grow with the turns times the cost of the repair.
    """
    row = F.struct(F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    result = RESULT.format(id=turns.schema[conversation].dataType.simpleString())
    arrow = to_arrow_schema(StructType.fromDDL(result))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, listed in zip(batch.column(0), batch.column(1), strict=True):
                listed = listed.as_py()
                numbers = {t["turn"] for t in listed} - {None}
                said = [(t["role"], t["text"]) for t in listed]
                initials, found = [r[:1] for r, _ in said], faults(said)
                cost, audit = cheapest_edits(initials, found)
                rows.append({
                    "conversation": key.as_py(),
                    "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
                    "cost": cost,
                    "audit": audit,
                    "repaired": [{"role": r, "text": t} for r, t in apply_edits(said, audit)],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return gathered.mapInArrow(repair, result).withColumnRenamed("conversation", conversation)
