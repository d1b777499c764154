"""Company names and repairs against brute force, on records made up for the test."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tidemark.functions.components import linked_groups
from tidemark.operators import companies


def groups_of(nodes, links) -> dict:
    """The smallest member of each node's group."""
    group = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_reach_through_chains(spark):
    draw = random.Random(1)
    links = [(k, k + 1) for k in range(40)] + [(draw.randrange(100, 160), draw.randrange(100, 160)) for _ in range(40)]
    links += [(200, k) for k in range(201, 260)] + [(300, 300)]
    table = spark.createDataFrame([*links, links[0], (None, 5)], "a int, b int")
    got = {r["node"]: r["group"] for r in linked_groups(table).collect()}
    assert got == groups_of({node for link in links for node in link}, links)
    assert linked_groups(table.limit(0)).count() == 0


def plain(name: str) -> str | None:
    bare = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")
    words = re.findall(r"[^\W_]+", bare)
    return f" {' '.join(words)} " if words else None


def test_name_groups_equal_brute_force(spark):
    draw = random.Random(2)
    words = ["Société", "SOCIETE", "Générale", "generale", "du", "Nord", "nord-est", "Œuvre", "Ab", "x", "Transports Martin"]
    names = ["".join(draw.choice([" ", "  ", "-", " ", ", "]) + draw.choice(words) for _ in range(draw.randint(1, 5)))
             for _ in range(150)]
    long = " ".join(draw.choice(words) for _ in range(200))
    names += [long, long + "s", long.upper(), "...", "", " ", "É", "e", None, None]
    records = [(name, draw.choice([None, "1", "2", "3"])) for name in names for _ in range(draw.randint(1, 3))]
    table = spark.createDataFrame(records, "name string, siren string")

    rows = Counter(name for name, _ in records if name is not None and plain(name))
    pieces = {name: {plain(name)[i : i + 3] for i in range(len(plain(name)) - 2)} for name in rows}
    links = [(a, b) for a, b in combinations(rows, 2)
             if len(pieces[a] & pieces[b]) * 5 >= len(pieces[a] | pieces[b]) * 4]
    members = defaultdict(set)
    for name, group in groups_of(rows, links).items():
        members[group].add(name)
    want = set()
    for group in members.values():
        if len(group) > 1:
            best = min(group, key=lambda name: (-rows[name], name))
            units = {unit for name, unit in records if name in group and unit}
            want |= {(name, rows[name], best, len(units)) for name in group}
    got = companies.name_groups(table, "name", "siren").select("name", "rows", "group_name", "units").collect()
    assert len(want) > 50 and len(got) == len(want) and set(map(tuple, got)) == want
    assert companies.name_groups(table.limit(0), "name", "siren").count() == 0


def test_similar_sets_have_a_mark_in_common_and_others_hardly_ever():
    draw = np.random.default_rng(4)
    common = draw.integers(1 << 62, size=8)  # pieces that all names have
    for size in (1, 4, 5, 9, 20, 33, 47, 150):
        sets = []
        for _ in range(60):
            own = np.append(common[: size // 3], draw.integers(1 << 62, size=size))[:size]
            shared = -(-size * 4 // 5)
            sets += [own, own[-shared:], np.append(own, draw.integers(1 << 62, size=size // 4))]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        holders = defaultdict(set)
        for turn in range(3):
            for name, mark in zip(*companies._marks(np.concatenate(sets), owner, sizes, turn, 3), strict=True):
                holders[int(mark)].add(int(name))
        met = {pair for names in holders.values() for pair in combinations(sorted(names), 2)}
        assert all({(k, k + 1), (k, k + 2)} <= met for k in range(0, len(sets), 3))
        if size >= 9:
            assert sum(a // 3 != b // 3 for a, b in met) < len(sets) * len(sets) / 20


def test_repairs_follow_the_majority(spark, workdir):
    draw = random.Random(3)
    records = [(i, draw.choice([None, *"abcdefgh"]), draw.choice([None, *"pqrstuvwxyz", "a"]),
                draw.choice([None, "N", "n", "é"]), draw.choice([None, None, "1", "2"])) for i in range(60)]
    records += records[:5]
    schema = "_id int, siren string, siret string, name string, code string"
    nodes = [[(k, row[k]) for k in (1, 2) if row[k]] for row in records]
    group = groups_of({n for own in nodes for n in own}, [(own[0], own[-1]) for own in nodes if own])
    votes = defaultdict(Counter)
    for row, own in zip(records, nodes, strict=True):
        for column in (3, 4):
            if own and row[column] is not None:
                votes[group[own[0]], column][row[column]] += 1
    want = []
    for row, own in zip(records, nodes, strict=True):
        for column, name in ((3, "name"), (4, "code")):
            if own and (found := votes.get((group[own[0]], column))):
                value, count = min(found.items(), key=lambda item: (-item[1], item[0]))
                if row[column] != value:
                    want.append((row[0], name, row[column], value, count))
    table = spark.createDataFrame(records, schema)
    got = companies.majority_repairs(table, ["siren", "siret"], ["name", "code"], f"{workdir}/once", ["_id"])
    assert want and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    repaired = spark.read.parquet(f"{workdir}/once").select(table.columns)
    assert repaired.select("_id", "siren", "siret").exceptAll(table.select("_id", "siren", "siret")).isEmpty()
    assert companies.majority_repairs(repaired, ["siren", "siret"], ["name", "code"], f"{workdir}/twice", ["_id"]).count() == 0
    assert companies.majority_repairs(table.limit(0), ["siren", "siret"], ["name"], f"{workdir}/none", ["_id"]).count() == 0
