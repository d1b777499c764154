"""Repair of conversations whose turns are damaged, by a generalised LR parse.

A conversation is right when its roles follow the grammar

    C -> (nothing) | P | s P        P -> u a | P u a

with s, u and a for system, user and assistant. Rows that break it are deleted (D), get
another role (R) or get an empty row before them (I); all others are kept (K). The parse
keeps every stack that the edits so far allow in one graph-structured stack: stacks with
equal tops are merged, and the cheapest way to each stays. Of equally cheap ones the edits
first in ASCII order stay.

The parse keeps one reference for each row; texts stream past it. Once the edits are known,
a second sort within the partition brings a conversation's edits before its rows, and
they are applied on the way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The grammar's LR automaton: state and symbol to state.
SHIFTS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
# Complete right sides: how many symbols P takes off the stack, and where it leads from there.
REDUCES = {5: 2, 7: 3}
GOTO_PAIRS = {0: 3, 1: 4}
ACCEPTING = {0, 3, 4}
ROLES = {"u": "user", "a": "assistant"}

REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
MOST_INSERTS = 2  # a third row in a line would be part of a whole pair, which is never needed

SPACE = r"\x20\x09-\x0D"
LEGAL_PAIRS = {"su", "ua", "au"}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = f"conv_id long, place long, role string, text string, {REPORT}"
NO_REPORT = (None,) * 7

Stack = tuple[int, ...]
Tops = tuple[tuple[Stack, int], ...]  # stacks with their costs, in the order of their edits


def _shift(stack: Stack, symbol: str) -> Stack | None:
    """The stack after reading ``symbol`` and all reductions; None where the grammar has no way on."""
    state = SHIFTS.get((stack[-1], symbol))
    if state is None:
        return None
    stack = (*stack, state)
    while (taken := REDUCES.get(stack[-1])) is not None:
        stack = stack[:-taken]
        stack = (*stack, GOTO_PAIRS[stack[-1]])
    return stack


def _wanted(stack: Stack) -> str:
    """The role that may come next, of those that an edit can give."""
    return next(symbol for symbol in ROLES if (stack[-1], symbol) in SHIFTS)


def _with_inserts(tops: Tops) -> Iterator[tuple[int, str, Stack, int]]:
    for parent, (stack, cost) in enumerate(tops):
        for count in range(MOST_INSERTS + 1):
            yield parent, count * "I", stack, cost + count * INSERT
            stack = _shift(stack, _wanted(stack))


@lru_cache(maxsize=1 << 14)
def _read(tops: Tops, role: str, fault: str | None) -> tuple[Tops, tuple[tuple[int, str], ...], int]:
    """Read one row: the new stack tops, the way to each (earlier top and edits), and their least cost.

    Costs in ``tops`` count from the cheapest, so that few different calls occur. An edit's
    row ends every way, so no way's edits begin another's and their order stays what it is.
    """
    found: dict[int, tuple[int, int, str, Stack]] = {}

    def reach(cost: int, parent: int, edits: str, stack: Stack | None) -> None:
        if stack is not None and (stack[-1] not in found or (cost, parent, edits) < found[stack[-1]][:3]):
            found[stack[-1]] = cost, parent, edits, stack

    for parent, edits, stack, cost in _with_inserts(tops):
        reach(cost + DELETE, parent, edits + "D", stack)
        if fault not in ("blank", "duplicate"):
            kept = cost + (CUT_SHORT if fault else 0)
            reach(kept, parent, edits + "K", _shift(stack, role[:1]))
            reach(kept + REROLE, parent, edits + "R", _shift(stack, _wanted(stack)))
    ways = sorted(found.values(), key=lambda way: way[1:3])
    least = min(cost for cost, *_ in ways)
    return tuple((way[3], way[0] - least) for way in ways), tuple(way[1:3] for way in ways), least


class Parse:
    """The cheapest edits of one conversation, read row by row."""

    def __init__(self) -> None:
        self._tops: Tops = (((0,), 0),)
        self._ways: list[tuple[tuple[int, str], ...]] = []
        self._cost = 0

    def read(self, role: str, fault: str | None) -> None:
        self._tops, ways, cost = _read(self._tops, role[:1], fault)
        self._ways.append(ways)
        self._cost += cost

    def result(self) -> tuple[int, str]:
        """The least cost of a right conversation, and its edits in order."""
        cost, at, last = min((cost, parent, edits) for parent, edits, stack, cost in _with_inserts(self._tops)
                             if stack[-1] in ACCEPTING)
        edits = [last]
        for ways in reversed(self._ways):
            at, letters = ways[at]
            edits.append(letters)
        return self._cost + cost, "".join(reversed(edits))


def with_faults(rows: DataFrame) -> DataFrame:
    """``rows`` dealt by conversation, with each row's first fault: blank, duplicate or truncated.

    A duplicate's role and text were seen earlier in the conversation. A truncated text
    doesn't end in a full stop, an exclamation mark or a question mark.
    """
    seen = Window.partitionBy("conv_id", "is_row", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.row_number().over(seen) > 1, "duplicate")
             .when(~F.col("text").rlike(f"[.!?][{SPACE}]*\\z"), "truncated"))
    return rows.repartition("conv_id").withColumn("fault", fault)


def repaired_turns(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's repaired rows in order, each conversation behind a row with its report.

    ``rows`` has ``conv_id, turn, role, text``; other columns are not read. Rows follow each
    other by turn (nulls first), role and text; a null role or text counts as empty.
    ``conversations`` may name ids (``conv_id``) that get a report even without rows.

    The result has ``conv_id, place, role, text`` for places from 0 on. At place -1 it has
    the report: missing turn numbers (``gaps``), rows by first fault, neighbouring roles that
    the grammar never has side by side (``illegal``), and cost and letters of the edits
    (``audit``). Empty tables give an empty result.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    every = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text, F.lit(True).alias("is_row"))
    if conversations is not None:
        every = every.unionByName(
            conversations.select(F.col("conv_id").cast("long")).distinct().withColumn("is_row", F.lit(False)),
            allowMissingColumns=True)
    ordered = with_faults(every).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    parsed = ordered.select("conv_id", "turn", "role", "text", "is_row", "fault").mapInArrow(_parsed, TURNS)
    return parsed.sortWithinPartitions("conv_id", "place").mapInArrow(_edited, TURNS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def _in_batches(turns: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in TURNS.split(", ")]

    def batch(ready: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*ready, strict=True), fields, strict=True)]
        return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])

    ready, size = [], 0
    for turn in turns:
        ready.append(turn)
        size += len(turn[3] or "")
        if size > 1 << 22 or len(ready) >= 10_000:
            yield batch(ready)
            ready, size = [], 0
    if ready:
        yield batch(ready)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows as they are, numbered, and each conversation's report."""

    def turns() -> Iterator[tuple]:
        for conv_id, own in _rows(batches):
            parse, faults, illegal = Parse(), dict.fromkeys(["blank", "duplicate", "truncated"], 0), 0
            place, before, numbers, first, last = 0, None, 0, None, None
            for row in own:
                if not row["is_row"]:
                    continue
                role, fault, turn = row["role"], row["fault"], row["turn"]
                parse.read(role, fault)
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + role[:1] not in LEGAL_PAIRS
                before = role[:1]
                if turn is not None:
                    first = turn if first is None else first
                    numbers += turn != last
                    last = turn
                yield (conv_id, place, role, row["text"], *NO_REPORT)
                place += 1
            gaps = 0 if last is None else last - first + 1 - numbers
            yield (conv_id, -1, None, None, gaps, *faults.values(), illegal, *parse.result())

    return _in_batches(turns())


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows after their conversation's edits."""

    def turns() -> Iterator[tuple]:
        for conv_id, own in _rows(batches):
            report = next(own)
            yield tuple(report.values())
            stack, place = (0,), 0
            for edit in report["audit"]:
                row = {"role": "", "text": ""} if edit == "I" else next(own)
                if edit == "D":
                    continue
                role = row["role"] if edit == "K" else ROLES[_wanted(stack)]
                stack = _shift(stack, role[0])
                yield (conv_id, place, role, row["text"], *NO_REPORT)
                place += 1

    return _in_batches(turns())


def repair_digests(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_turns``: its report and a digest of its repaired text.

    The digest is of ``role:text`` for each row, joined by line breaks.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, own in _rows(batches):
            report, digest = next(own), hashlib.sha256()
            for row in own:
                digest.update(f"{chr(10) if row['place'] else ''}{row['role']}:{row['text']}".encode())
            report |= {"repaired_sha256": digest.hexdigest()}
            found.append({name: value for name, value in report.items() if name not in ("place", "role", "text")})
        if found:
            yield pa.RecordBatch.from_pylist(found)

    return repaired.mapInArrow(convert, f"conv_id long, {REPORT}, repaired_sha256 string")
