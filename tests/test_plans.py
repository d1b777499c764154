"""Plan shape: a whole profile or rule set is one scan, evaluated inside the JVM."""

from __future__ import annotations

import re

from pyspark.sql.types import _parse_datatype_string

from tidemark import jobs


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_is_one_scan_without_python(spark, sf001):
    plan = executed_plan(jobs.quality_report(spark, sf001))
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1, plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rule_values_are_one_scan_without_python(spark, sf001):
    plan = executed_plan(jobs.rule_content_validity(spark, sf001))
    assert plan.count("Scan parquet") == 1, plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def read_columns(spark, df) -> set[str]:
    """Top-level columns the Parquet scan of ``df`` reads."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    return set(_parse_datatype_string(schema).fieldNames())


def test_scans_read_only_needed_columns(spark, sf001):
    assert read_columns(spark, jobs.numeric_stats(spark, sf001)) == {"_id", "capital_eur"}
    strings = read_columns(spark, jobs.string_max_length(spark, sf001))
    assert "dirigeants" not in strings and "siege" not in strings and "siren" in strings
    assert read_columns(spark, jobs.struct_profile(spark, sf001)) == {"siege", "complements"}


def test_top_values_limit_rows_before_the_shuffle(spark, sf001):
    df = jobs.top_values_per_column(spark, sf001)
    df._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()
