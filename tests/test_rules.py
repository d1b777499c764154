"""Rule validation, name checks and value checks against a brute-force evaluation.

The brute force reads the tables with pyarrow and applies Python's ``re``
row by row; the jobs translate the same patterns for Spark's regex engine
and evaluate them inside one aggregate.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import as_bag, diff
from tests.conftest import data_root
from tidemark import jobs
from tidemark.functions.naming import flat_name
from tidemark.operators import rules as R

FOLDERS = ["sf0.01", "odd"]


def rule_rows(folder):
    return pq.read_table(f"{folder}/quality_rules.parquet").to_pylist()


def record_table(folder):
    t = pq.read_table(f"{folder}/company_records.parquet")
    names = [flat_name(c) for c in t.column_names]
    return t.rename_columns(names)


def problem(r):
    if r["TYPE"] not in ("FORMAT", "CONTENT"):
        return "unknown type"
    if r["FIELD"] is None:
        return "missing field"
    if r["TYPE"] == "CONTENT" and r["MATCH"] is None:
        return "missing match"
    pats = [r["FIELD"]] + ([r["MATCH"]] if r["TYPE"] == "CONTENT" else [])
    for p in pats:
        if "(?P" in p:
            return "bad pattern"
        try:
            re.compile(p)
        except re.error:
            return "bad pattern"
    return None


def valid_rules(folder):
    out = []
    for r in sorted(rule_rows(folder), key=lambda r: r["rule_pos"]):
        r = dict(r, FORMAT_TYPE=r["FORMAT_TYPE"] or "STRING")
        if problem(r) is None:
            out.append(r)
    return out


def is_real_iso_date(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        d = dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return False
    return d.year >= 1


def value_ok(rule, value, is_string_col, is_date_col):
    if value is None:
        return False
    if rule["FORMAT_TYPE"] == "STRING":
        return is_string_col and re.match(rule["MATCH"], value) is not None
    if rule["FORMAT_TYPE"] == "DATE":
        if is_date_col:
            value = value.isoformat()
        elif not is_string_col:
            return False
        return re.match(rule["MATCH"], value) is not None and is_real_iso_date(value)
    return False


def content_checks(folder, scope=None):
    """(rule, column, per-row validity list) for every valid CONTENT rule and picked column."""
    t = record_table(folder)
    out = []
    for r in valid_rules(folder):
        if r["TYPE"] != "CONTENT":
            continue
        if scope is not None and r["SOURCE"] is not None and r["SOURCE"].lower() != scope.lower():
            continue
        for name in t.column_names:
            if re.match(r["FIELD"], name) is None:
                continue
            typ = str(t.schema.field(name).type)
            is_str, is_date = typ in ("string", "large_string"), typ.startswith("date32")
            values = t.column(name).to_pylist()
            out.append((r, name, is_str, [value_ok(r, v, is_str, is_date) for v in values], values))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_rules_table_reasons(spark, folder):
    path = f"{data_root()}/{folder}"
    got = {r["rule_pos"]: (r["valid"], r["problem"], r["format_type"])
           for r in jobs.rules_table(spark, path).collect()}
    for r in rule_rows(path):
        p = problem(r)
        assert got[r["rule_pos"]] == (p is None, p, r["FORMAT_TYPE"] or "STRING"), r


@pytest.mark.parametrize("folder", FOLDERS)
def test_name_format(spark, folder):
    path = f"{data_root()}/{folder}"
    names = record_table(path).column_names
    want = []
    for r in valid_rules(path):
        if r["TYPE"] != "FORMAT":
            continue
        for n in names:
            if re.match(r["FIELD"], n) is None:
                continue
            ft = r["FORMAT_TYPE"]
            ok = ft == "STRING" or (ft == "DATE" and re.match(r"(date|datetime)(\W|$)", n, re.I) is not None)
            msg = f"Matches '{ft}' format" if ok else f"Does not match '{ft}' format"
            want.append((r["rule_pos"], n, ok, msg))
    got = [(r.rule_pos, r.column_name, r.passed, r.message)
           for r in jobs.rule_name_format(spark, path).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_content_and_date_validity(spark, folder):
    path = f"{data_root()}/{folder}"
    want = {}
    for r, name, _, ok, _ in content_checks(path):
        n, v = len(ok), sum(ok)
        want[(r["rule_pos"], name)] = (n, v, v / n, v == n)
    got = {}
    for job in (jobs.rule_content_validity, jobs.rule_date_validity):
        for row in job(spark, path).collect():
            got[(row.rule_pos, row.column_name)] = (row.total_count, row.valid_count,
                                                    row.validity_rate, row.passed)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_rule_set_and_verdicts(spark, folder):
    path = f"{data_root()}/{folder}"
    results = jobs.rule_set(spark, path).collect()
    per_rule = Counter(r.rule_pos for r in results)
    failed = Counter(r.rule_pos for r in results if not r.passed)
    verdicts = {r.rule_pos: (r.columns_checked, r.columns_failed, r.verdict)
                for r in jobs.rule_verdict(spark, path).collect()}
    for r in rule_rows(path):
        pos = r["rule_pos"]
        if problem(r) is not None:
            assert verdicts[pos] == (0, 0, "Rejected")
            assert per_rule[pos] == 0
            continue
        expected = ("Skipped" if per_rule[pos] == 0 else "Passed" if failed[pos] == 0 else "Failed")
        assert verdicts[pos] == (per_rule[pos], failed[pos], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_failing_values_top_20(spark, folder):
    path = f"{data_root()}/{folder}"
    want = []
    for r, name, is_str, ok, values in content_checks(path):
        if not is_str:
            continue
        bad = Counter(v for v, good in zip(values, ok) if not good)
        ranked = sorted(bad.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))[:20]
        want += [(r["rule_pos"], name, i + 1, v, c) for i, (v, c) in enumerate(ranked)]
    got = [tuple(r) for r in jobs.rule_failing_values(spark, path).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_lists_failed_checks(spark, folder):
    path = f"{data_root()}/{folder}"
    t = record_table(path)
    checks = content_checks(path)
    ids, sources, files = (t.column(c).to_pylist() for c in ("_ID", "_SOURCE", "_FILE"))
    want = []
    for i in range(t.num_rows):
        failed = sorted((r["rule_pos"], name) for r, name, _, ok, _ in checks if not ok[i])
        if failed:
            want.append((ids[i], sources[i], files[i], tuple(f"{p}:{n}" for p, n in failed)))
    got = [(r._ID, r._SOURCE, r._FILE, tuple(r.failed))
           for r in jobs.invalid_record_quarantine(spark, path).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)


def test_every_record_is_written_to_one_side(spark, workdir):
    rules = R.load_rules(spark.createDataFrame(
        [(0, 1, None, "A", None, "CONTENT", "[0-9]+$", None)],
        "rule_pos int, ID long, NAME string, FIELD string, SOURCE string, TYPE string, MATCH string, FORMAT_TYPE string"))
    df = spark.createDataFrame([("1",), ("x",), (None,), ("1",)], "A string")
    written = R.write_quarantine(df, rules, f"{workdir}/q")
    assert as_bag(written.collect()) == as_bag(
        [("1", [], True), ("x", ["0:A"], False), (None, ["0:A"], False), ("1", [], True)])
    for side, rows in (("true", 2), ("false", 2)):
        assert spark.read.parquet(f"{workdir}/q/valid={side}").count() == rows
    assert R.write_quarantine(df.limit(0), rules, f"{workdir}/empty").collect() == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_validity_by_source_uses_scoped_rules(spark, folder):
    path = f"{data_root()}/{folder}"
    sources = sorted(set(record_table(path).column("_SOURCE").to_pylist()))
    srcs = record_table(path).column("_SOURCE").to_pylist()
    want = []
    for s in sources:
        rows = [i for i, x in enumerate(srcs) if x == s]
        for r, name, _, ok, _ in content_checks(path, scope=s):
            n, v = len(rows), sum(ok[i] for i in rows)
            want.append((s, r["rule_pos"], name, n, v, v / n, v == n))
    got = [tuple(r) for r in jobs.rule_validity_by_source(spark, path).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)


def test_scope_ignores_case_only(spark):
    # Made-up rule file for the test.
    rules = spark.createDataFrame(
        [(0, 1, "a", "X", "S03", "CONTENT", "a", None), (1, 2, "b", "X", "s03 ", "CONTENT", "a", None),
         (2, 3, "c", "X", "S3", "CONTENT", "a", None), (3, 4, "d", "X", None, "CONTENT", "a", None)],
        "rule_pos int, ID bigint, NAME string, FIELD string, SOURCE string, TYPE string, MATCH string, "
        "FORMAT_TYPE string")
    kept = [r.rule_pos for r in R.rule_source_scope(rules, "s03").collect()]
    assert sorted(kept) == [0, 3]
    assert len(R.rule_source_scope(rules, None).collect()) == 4


def test_pattern_dialect_matches_python(spark):
    # Made-up values for the test: line breaks, non-ASCII digits and letters.
    values = ["2023-01-01", "2023-01-01\n", "2023-01-01\n\n", "٢٠٢٣-٠١-٠١", "x2023-01-01", "Été_1", None]
    patterns = [r"^(\d{4}-\d{2}-\d{2})$", r"\d{4}-\d{2}-\d{2}\Z", r"\w+_\d", r"[0-9]{4}"]
    df = spark.createDataFrame([(v,) for v in values], "V string")
    rule_file = spark.createDataFrame(
        [(i, i, f"p{i}", "V", None, "CONTENT", p, None) for i, p in enumerate(patterns)],
        "rule_pos int, ID bigint, NAME string, FIELD string, SOURCE string, TYPE string, MATCH string, "
        "FORMAT_TYPE string")
    got = {r.rule_pos: r.valid_count
           for r in R.rule_content_validity(df, R.load_rules(rule_file)).collect()}
    want = {i: sum(1 for v in values if v is not None and re.match(p, v)) for i, p in enumerate(patterns)}
    assert got == want


def test_empty_table_gives_no_content_rows(spark):
    df = spark.createDataFrame([], "V string")
    rule_file = spark.createDataFrame(
        [(0, 1, "n", "V", None, "CONTENT", "a", None)],
        "rule_pos int, ID bigint, NAME string, FIELD string, SOURCE string, TYPE string, MATCH string, "
        "FORMAT_TYPE string")
    assert R.rule_content_validity(df, R.load_rules(rule_file)).count() == 0


def test_patterns_that_differ_in_java_run_or_are_rejected(spark):
    """Values and patterns made up for this test."""
    import re

    from tidemark.functions.patterns import compiles, pattern_problem, to_java

    values = ["{ab}", "[a", "aa", "aaa", "a&&b", "]", "x{", "aaaa", "a"]
    table = spark.createDataFrame([(v,) for v in values], "v string")
    for pattern in (r"^{.*}$", r"[[]a", r"a{,3}$", r"a{2}$", r"a{2,}$", r"[]x]", r"[a&&b]+$", r"x{", r"[^]a]"):
        assert pattern_problem(pattern) is None and compiles(spark, pattern)
        got = {r.v for r in table.where(table.v.rlike(to_java(pattern))).collect()}
        assert got == {v for v in values if re.match(pattern, v)}, pattern
    assert not compiles(spark, r"(a)?(?(1)b|c)")
