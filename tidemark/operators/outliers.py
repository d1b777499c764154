"""Records unlike all others, found with an isolation forest.

A record is measured by its numbers, the lengths of its texts and arrays, and its dates, at any
depth. Each tree of the forest cuts a small sample of records at random values until every one
stands alone. What lies far from the rest is alone after few cuts, so the average number of cuts
gives a score between 0 and 1. Most company records come out near 0.42, and one in 200 reaches 0.5.

The forest is learned from a bounded sample (``TREES * SAMPLE`` records, however many there are).
Every record is then scored where it lies: nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.schema import is_numeric, is_string, walk

TREES = 128
SAMPLE = 256  # records a tree is grown from
DEPTH = 8  # log2 of SAMPLE: what is not alone by then is ordinary
LARGEST = 1e300
SCORED = "score double, measure int"


def measures(schema: T.StructType) -> dict[str, str]:
    """SQL for every measure of a record, by name. In arrays the largest number and the longest text count."""
    found = {}
    for kind, node in walk(schema):
        path, level, held = node.path, node.level if kind == "field" else node.elements, node.dtype
        if kind == "array":
            if node.holder.depth == 0:
                found[f"size({path})"] = f"array_size({node.holder.sql})"
            path, held = f"{path}[]", held.elementType
        if is_numeric(held):
            found[path] = level.maximum()
        elif is_string(held):
            found[f"length({path})"] = level.max_length()
        elif isinstance(held, (T.DateType, T.TimestampType)) and level.depth == 0:
            found[path] = f"unix_date(CAST({level.sql} AS DATE))"
    return found


@dataclass(frozen=True)
class Forest:
    """Trees as arrays of nodes; the children of node i are 2i + 1 and 2i + 2."""

    names: list[str]  # what is measured
    sample: int  # records each tree was grown from
    split: np.ndarray  # measure that a node cuts, -1 for a leaf
    cut: np.ndarray  # largest value on the left
    fuller: np.ndarray  # whether more records are on the right; one without the measure goes with them
    steps: np.ndarray  # cuts needed to stand alone, for leaves

    def scores(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's score, and the measure that set it apart the soonest."""
        each = np.arange(len(rows))
        total, votes = np.zeros(len(rows)), np.zeros((len(rows), len(self.names)))
        for split, cut, fuller, steps in zip(self.split, self.cut, self.fuller, self.steps, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                value = rows[each, split[node]]
                right = np.where(np.isnan(value), fuller[node], value > cut[node])
                node = np.where(split[node] < 0, node, 2 * node + 1 + right)
            total += steps[node]
            last = split[(node - 1) // 2]  # -1 for all records where a tree is a single leaf
            votes[each, last] += np.where(np.isnan(rows[each, last]), 0, 0.5 ** steps[node])
        return 0.5 ** (total / len(self.split) / _usual_steps(self.sample)), votes.argmax(axis=1)


def _usual_steps(count: int) -> float:
    """Average number of random cuts after which one of ``count`` different records is alone."""
    if count < 3:
        return float(count - 1)
    return 2 * (np.log(count - 1) + np.euler_gamma) - 2 * (count - 1) / count


def _filled(rows: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """The rows with values of others in place of missing ones, so that having a rare measure isn't outlying."""
    rows = np.clip(rows, -LARGEST, LARGEST)
    for values in rows.T:
        missing = np.isnan(values)
        values[missing] = 0 if missing.all() else draw.choice(values[~missing], missing.sum())
    return rows


def _grow(rows: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, ...]:
    nodes = 2 ** (DEPTH + 1) - 1
    split, cut, fuller, steps = np.full(nodes, -1), np.zeros(nodes), np.zeros(nodes, bool), np.zeros(nodes)
    pending = [(0, 0, rows)]
    while pending:
        node, depth, held = pending.pop()
        low, high = held.min(axis=0), held.max(axis=0)
        differing = np.flatnonzero(low < high)
        if depth == DEPTH or not len(differing):
            steps[node] = depth + _usual_steps(len(held))
            continue
        split[node] = chosen = draw.choice(differing)
        # never the highest value, so that both sides hold records
        cut[node] = min(draw.uniform(low[chosen], high[chosen]), np.nextafter(high[chosen], low[chosen]))
        right = held[:, chosen] > cut[node]
        fuller[node] = 2 * right.sum() > len(held)
        pending += [(2 * node + 1, depth + 1, held[~right]), (2 * node + 2, depth + 1, held[right])]
    return split, cut, fuller, steps


def _matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _measured(names: dict[str, str]) -> Column:
    return F.expr("array(" + ", ".join(f"coalesce(CAST({sql} AS DOUBLE), double('NaN'))" for sql in names.values()) + ")")


def learn(df: DataFrame, seed: int = 7) -> Forest | None:
    """A forest from a random sample of ``df``; None for a table whose records don't differ."""
    names, rows = measures(df.schema), df.count()
    if not names or not rows:
        return None
    share = min(1.0, TREES * SAMPLE / rows)
    sample = df.select(_measured(names).alias("m")).where(F.rand(seed) < share).toArrow()
    held = _matrix(sample.column("m").combine_chunks(), len(names))
    draw = np.random.default_rng(seed)
    held = _filled(held, draw)
    if not len(held) or (held == held[0]).all():
        return None
    size = min(SAMPLE, len(held))
    trees = [_grow(held[draw.choice(len(held), size, replace=False)], draw) for _ in range(TREES)]
    return Forest(list(names), size, *(np.stack(part) for part in zip(*trees, strict=True)))


def outlying_records(df: DataFrame, keep: list[str], least: float = 0.5) -> DataFrame:
    """The records that score ``least`` or more: the columns ``keep``, ``score, measure, value``.

    The columns ``keep`` name a record and are not measured.
    ``measure`` tells what sets the record apart the soonest, such as ``length(NAME)``, and
    ``value`` is the record's own (NULL if it has none). A missing value is never outlying by itself.
    Repeated rows count and come out as often as they occur; equal records get equal scores.
    An empty table, or one whose records don't differ, has none.
    """
    measured = df.drop(*keep)
    forest = learn(measured)
    kept = df.select(*keep)
    if forest is None:
        return kept.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in
                                  (("score", "double"), ("measure", "string"), ("value", "double"))]).limit(0)

    @F.arrow_udf(SCORED)
    def scored(rows: pa.Array) -> pa.Array:
        score, measure = forest.scores(_matrix(rows, len(forest.names)))
        return pa.StructArray.from_arrays([pa.array(score), pa.array(measure, pa.int32())], ["score", "measure"])

    names = F.array(*[F.lit(name) for name in forest.names])
    value = F.get("__measured", F.col("__scored.measure"))
    return (df.select(*keep, _measured(measures(measured.schema)).alias("__measured")).withColumn("__scored", scored("__measured"))
            .where(F.col("__scored.score") >= least)
            .select(*keep, "__scored.score", F.get(names, F.col("__scored.measure")).alias("measure"),
                    F.when(~F.isnan(value), value).alias("value")))
