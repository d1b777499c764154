"""Drift between days against exact distributions, on numbers made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from bisect import bisect_right
from collections import defaultdict

import pytest

from tidemark.plans import drift


def model(rows: list[tuple]) -> dict[tuple, tuple]:
    """(source, path, day) to (count, previous day, drift) from rows (source, time, top, in struct, array)."""
    held = defaultdict(list)
    for source, time, top, inner, several in rows:
        for path, values in (("top", [top]), ("s.x", [inner]), ("many", several or [])):
            held[source, path, time.date()] += [math.inf if v != v else v for v in values if v is not None]
    found, last = {}, {}
    for key in sorted(key for key, values in held.items() if values):
        now, before = sorted(held[key]), last.get(key[:2])
        apart = before and max(abs(bisect_right(now, x) / len(now) - bisect_right(before[1], x) / len(before[1]))
                               for x in {*now, *before[1]})
        found[key] = (len(now), before and before[0], apart)
        last[key[:2]] = key[2], now
    return found


@pytest.mark.parametrize("size", [3, 4000])
def test_drift_is_close_to_the_exact_one(spark, workdir, size):
    draw = random.Random(size)
    rows = []
    for day in range(4):
        for source in ("a", "b", "c")[: 3 - day % 2]:
            for _ in range(size):
                value = draw.choice([None, math.nan, float(day), draw.gauss(day / 3, 1)])
                rows.append((source, dt.datetime(2025, 1, 1 + day, draw.randrange(24)), draw.choice([None, 1, 2, day]), value,
                             draw.choice([None, [], [value, draw.expovariate(1 + day)]])))
    schema = "source string, time timestamp, top int, s struct<x: double>, many array<double>, text string"
    table = spark.createDataFrame([(s, t, a, (b,), c, "x") for s, t, a, b, c in rows], schema)
    # written in parts, one of them twice
    for part in (0, 1, 1):
        drift.write_day_sketches(table.where(f"coalesce(top, 0) % 2 = {part}"), f"{workdir}/s", "source", "time", str(part))
    got = {(r.source, r.column_path, r.day): (r.value_count, r.prev_day, r.drift)
           for r in drift.value_drift(spark, f"{workdir}/s").collect()}
    want = model(rows)
    assert got.keys() == want.keys()
    for key, (count, before, apart) in want.items():
        assert got[key][:2] == (count, before)
        assert got[key][2] is None if apart is None else abs(got[key][2] - apart) <= 0.02, key


def test_no_records_have_no_drift(spark, workdir):
    drift.write_day_sketches(spark.createDataFrame([], "source string, time timestamp, n int"), f"{workdir}/e", "source", "time")
    assert drift.value_drift(spark, f"{workdir}/e").count() == 0
