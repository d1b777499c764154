"""Outlying records against plain walks through the trees, on records made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tidemark.operators import outliers

SCHEMA = "id long, n double, s struct<t: string>, many array<int>, day date, flag boolean"


def records(spark, count: int):
    """Ordinary records with ids from 0, two of them repeated, and one that is odd in each way from id 1000 on."""
    draw = random.Random(count)
    rows = [(i, draw.choice([None, math.nan, draw.gauss(0, 1)]), draw.choice([None, (None,), ("x" * draw.randrange(5, 9),)]),
             draw.choice([None, [], [draw.randrange(10_000), None]]), dt.date(2025, 1, draw.randrange(1, 29)), None) for i in range(count)]
    usual = (0.0, ("x" * 6,), [5000], dt.date(2025, 1, 15), True)
    odd = [(1e308, None, None, None), (None, ("x" * 5000,), None, None), (None, None, [1, 10_000_000], None),
           (None, None, None, dt.date(1025, 1, 1))]
    for i, changes in enumerate(odd):
        rows.append((1000 + i, *[new if new is not None else old for new, old in zip(changes, usual, strict=False)], None))
    return spark.createDataFrame(rows + rows[:2], SCHEMA)


def plain_steps(forest, tree: int, row: list[float]) -> float:
    node = 0
    while (measure := forest.split[tree][node]) >= 0:
        value = row[measure]
        right = forest.fuller[tree][node] if math.isnan(value) else value > forest.cut[tree][node]
        node = 2 * node + (2 if right else 1)
    return forest.steps[tree][node]


def test_odd_records_are_among_the_highest_and_tell_why(spark):
    df = records(spark, 900)
    found = outliers.outlying_records(df, ["id"], 0.0).orderBy("score", ascending=False).collect()
    assert len(found) == df.count()
    top = {r.id: (r.measure, r.value) for r in found[:9] if r.id >= 1000}  # the first hundredth
    assert top == {1000: ("n", 1e308), 1001: ("length(s.t)", 5000), 1002: ("many[]", 10_000_000),
                   1003: ("day", (dt.date(1025, 1, 1) - dt.date(1970, 1, 1)).days)}
    for repeated in (0, 1):
        assert len({r.score for r in found if r.id == repeated}) == 1
    least = found[10].score
    assert outliers.outlying_records(df, ["id"], least).count() >= 11


def test_scores_equal_a_plain_walk(spark):
    df = records(spark, 300).drop("id")
    forest = outliers.learn(df)
    rows = outliers._matrix(df.select(outliers._measured(outliers.measures(df.schema)).alias("m")).toArrow()
                            .column("m").combine_chunks(), len(forest.names))
    scores, _ = forest.scores(rows)
    for row, score in zip(rows.tolist(), scores, strict=True):
        mean = sum(plain_steps(forest, tree, row) for tree in range(outliers.TREES)) / outliers.TREES
        assert score == pytest.approx(2 ** (-mean / outliers._usual_steps(forest.sample)))


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a")] * 3])
def test_tables_without_differences_have_no_outlying_records(spark, rows):
    df = spark.createDataFrame(rows, "n int, t string")
    assert outliers.outlying_records(df, ["t"], 0.0).collect() == []
    assert outliers.outlying_records(df, ["n", "t"], 0.0).collect() == []
