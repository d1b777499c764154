"""Row and column shaping on small made-up rows, and staged Parquet."""

from __future__ import annotations

import os

from tidemark import jobs
from tidemark.operators import shape
from tidemark.operators.stats import duplicate_record_report

ROWS = [(1, (("x", None), 5)), (2, (None, 6)), (3, None)]
SCHEMA = "id int, a struct<b: struct<c: string, d: int>, e: int>"


def test_flatten_null_rows_and_preview(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    flat = shape.flatten_structs(table)
    assert len(flat.columns) == 4
    assert sorted(map(tuple, flat.collect()), key=str) == [(1, "x", None, 5), (2, None, None, 6), (3, None, None, None)]
    assert sorted(r.id for r in shape.null_rows(table, "a.b.c").collect()) == [2, 3]
    assert [r.id for r in shape.preview(table, 2, order=["id"]).collect()] == [1, 2]


def test_rows_that_differ_in_microseconds_are_no_copies(spark):
    table = spark.sql("""select 's' source, 1 id, timestamp'2025-01-01 00:00:00.000001' t
                         union all select 's', 1, timestamp'2025-01-01 00:00:00.000002'""")
    assert duplicate_record_report(table, "source", "id").first().distinct_rows == 2


def test_new_reports_add_up(spark, sf001, odd):
    units = jobs.quarantine_by_reason(spark, odd).groupBy().sum("units").first()[0] or 0
    assert units == jobs.corrupt_quarantine(spark, odd).count()
    by_day = jobs.rule_results_by_day(spark, sf001).groupBy().sum("total_count", "valid_count").first()
    by_source = jobs.rule_validity_by_source(spark, sf001).groupBy().sum("total_count", "valid_count").first()
    assert tuple(by_day) == tuple(by_source)
