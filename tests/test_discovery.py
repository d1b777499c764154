"""Column dependencies, suggested rules and unread text against plain-Python models."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tests.compare import as_bag, diff
from tests.conftest import data_root
from tests.landing_model import units
from tests.test_landing import objects
from tidemark import jobs
from tidemark.operators import discovery
from tidemark.operators import rules as R
from tidemark.sources.unread import unread_part


def check_dependencies(df, rows: list[tuple]) -> None:
    want = []
    for (i, a), (j, b) in permutations(enumerate(df.columns), 2):
        groups = defaultdict(Counter)
        for row in rows:
            if row[i] is not None:
                groups[row[i]][row[j]] += 1
        total = sum(sum(g.values()) for g in groups.values())
        lost = sum(sum(g.values()) - max(g.values()) for g in groups.values())
        want.append((a, b, total, len(groups), sum(len(g) > 1 for g in groups.values()), lost, 1 - lost / total))
    got = [tuple(r) for r in discovery.column_dependencies(df).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)


def test_dependencies_match_a_count_of_value_pairs(spark):
    rows = [("a", 1, 0.0), ("a", 1, -0.0), ("a", 2, 1.5), ("b", None, 1.5), (None, 2, None), ("b", None, 2.0)]
    check_dependencies(spark.createDataFrame(rows, "k string, n int, `x.y` double"), rows)


def test_dependencies_of_frequent_and_rare_values(spark, monkeypatch):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b", None]), draw.randrange(150), draw.choice([1, 1, 1, 1, None, draw.randrange(90)]), str(k // 2))
            for k in range(400)]
    monkeypatch.setattr(discovery, "PART_ROWS", 100)
    monkeypatch.setattr(discovery, "ROWS_AT_ONCE", 800)
    df = spark.createDataFrame(rows, "few string, many int, mixed long, pairs string")
    check_dependencies(df, rows)
    # rows are dealt out once for each column, not for each pair of columns
    dealt = []
    monkeypatch.setattr(discovery, "_by_rare_values", lambda *a, f=discovery._by_rare_values: dealt.append(a[1]) or f(*a))
    discovery.column_dependencies(df)
    assert dealt == [[0, 1], [2, 3]]


def test_dependencies_of_an_empty_table(spark):
    got = discovery.column_dependencies(spark.createDataFrame([], "a string, b date, c boolean")).collect()
    assert [tuple(r) for r in got] == [("a", "b", 0, 0, 0, 0, None), ("b", "a", 0, 0, 0, 0, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggested_rules_give_the_counts_they_promise(spark, folder):
    df = jobs.records(spark, f"{data_root()}/{folder}")
    check_suggestions(df)


def test_suggested_rules_escape_signs(spark):
    # made-up values: signs that patterns use, white space, accents, empty texts and a column of NULLs
    rows = [("[a]{2} .é\n", "", None)] * 39 + [("x", "", None)]
    assert check_suggestions(spark.createDataFrame(rows, "`A(B` string, B string, C string")) == {"A(B": 39, "B": 40}


def check_suggestions(df) -> dict[str, int]:
    found = discovery.suggest_rules(df).collect()
    rows = [(i, i, None, r.FIELD, None, r.TYPE, r.MATCH, r.FORMAT_TYPE) for i, r in enumerate(found)]
    file = df.sparkSession.createDataFrame(
        rows, "rule_pos int, ID long, NAME string, FIELD string, SOURCE string, TYPE string, MATCH string, "
              "FORMAT_TYPE string")
    rules = R.load_rules(file)
    assert found and all(rule.valid for rule in rules)
    got = [(r.column_name, r.total_count, r.valid_count) for r in R.rule_content_validity(df, rules).collect()]
    assert sorted(got) == sorted((r.column_name, r.total_count, r.valid_count) for r in found)
    return {name: valid for name, _, valid in got}


def test_unread_part():
    assert unread_part('{"a": 1} \n') is None
    after = '{"a": 1}[{}, 2, {}] 7 x {}'
    assert unread_part(f"\ufeff [] {after} ") == (3, len(after))
    assert unread_part('{"a": 1},{"a": 2}') == (0, 9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unread_text_matches_model(spark, folder):
    path = f"{data_root()}/{folder}"
    want = [(s, p, line, len(records), *part) for s, p, line, text, records, reason in units(objects(path))
            if reason is None and (part := unread_part(text))]
    got = [tuple(r) for r in jobs.unread_text_report(spark, path).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)
