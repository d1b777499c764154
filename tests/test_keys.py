"""Keys and references between tables against brute force, on small random tables."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tidemark.operators import keys


def random_table(spark, draw: random.Random, rows: int, width: int):
    nan = float("nan")
    values = [None, 0, 1, 2, 3]
    data = [[draw.choice(values) for _ in range(width)] + [draw.choice([None, nan, 1.5, 2.5])] for _ in range(rows)]
    data += [list(row) for row in data[:2]]
    names = [f"c {i}" for i in range(width)] + ["d"]
    return data, names, spark.createDataFrame(data, ", ".join(f"`{n}` {'double' if n == 'd' else 'int'}" for n in names))


def brute_keys(data: list[list], names: list[str]) -> set[tuple]:
    rows = {tuple("nan" if value != value else value for value in row) for row in data}
    found: list[tuple[int, ...]] = []
    for size in range(1, len(names) + 1):
        for columns in combinations(range(len(names)), size):
            if not any(set(key) <= set(columns) for key in found) and len({tuple(r[i] for i in columns) for r in rows}) == len(rows):
                found.append(columns)
    return {("t", ",".join(names[i] for i in key), len(key), any(r[i] is None for r in rows for i in key))
            for key in found if rows}


@pytest.mark.parametrize("seed", range(4))
def test_candidate_keys_equal_brute_force(spark, seed, monkeypatch):
    data, names, table = random_table(spark, random.Random(seed), [25, 8, 60, 1][seed], 4)
    monkeypatch.setattr(keys, "SAMPLE_ROWS", 10)
    assert set(map(tuple, keys.candidate_keys(table, "t").collect())) == brute_keys(data, names)


def test_an_empty_table_has_no_keys(spark):
    assert keys.candidate_keys(spark.createDataFrame([], "a int, b string"), "t").count() == 0


def test_smallest_keys_hit_every_difference():
    draw = random.Random(5)
    for _ in range(200):
        same = {draw.randrange(63) for _ in range(draw.randint(0, 6))}
        right = [key for key in range(1, 64) if all(key & ~s for s in same)]
        assert keys.smallest_keys(6, same) == {k for k in right if not any(o != k and o & k == o for o in right)}


def test_rows_dealt_out_once_settle_every_key_with_the_same_columns(spark):
    data, names, table = random_table(spark, random.Random(8), 60, 4)
    table = table.toDF(*[f"c{i}" for i in range(5)])
    rows = {tuple("nan" if value != value else value for value in row) for row in data}
    right = [key for key in range(1, 32) if len({tuple(r[i] for i in range(5) if key >> i & 1) for r in rows}) == len(rows)]
    for within in range(1, 32):
        found = keys._agreements_in_table(table, within, set(), 3)
        own = {key for key in right if key & within == within}
        assert keys.smallest_keys(5, found, within) == {k for k in own if not any(o != k and o & k == o for o in own)}


def test_foreign_keys_equal_brute_force(spark):
    draw = random.Random(6)
    long = "x" * 100
    kinds = {"i": ("int", [1, 2, 3, None]), "b": ("bigint", [1, 2, 3, 4, 5]), "s": ("string", ["a", "A", "é", long, None]),
             "t": ("string", ["a", "A", "é", long, long + "y", "1"]), "f": ("double", [1.0]), "n": ("string", [None])}
    data, tables = {}, {}
    for name in ("one", "two", "three"):
        rows = [[draw.choice(values) for _, values in kinds.values()] for _ in range(draw.randint(4, 12))]
        data |= {(name, c): [row[i] for row in rows if row[i] is not None] for i, c in enumerate(kinds)}
        tables[name] = spark.createDataFrame(rows, ", ".join(f"{c} {kind}" for c, (kind, _) in kinds.items()))
    want = set()
    for (table, c), own in data.items():
        for (ref_table, ref), other in data.items():
            alike = {c, ref} <= {"i", "b"} or {c, ref} <= {"s", "t", "n"}
            if table != ref_table and alike and own and set(own) <= set(other):
                want.add((table, c, ref_table, ref, len(set(own)), len(set(other)), len(set(other)) == len(other)))
    got = keys.foreign_keys(tables).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want
    assert keys.foreign_keys({name: table.limit(0) for name, table in tables.items()}).count() == 0
