"""Staging, quality runs, resumable staging, incremental and streaming profiles."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import as_bag, diff
from tests.landing_model import units
from tidemark import jobs
from tidemark.operators import profile
from tidemark.operators import rules as R
from tidemark.operators.normalize import normalize_columns
from tidemark.plans import incremental, resume, staging


def landing(spark, folder):
    return spark.read.parquet(f"{folder}/landing_files.parquet")


def model_counts(folder):
    recs, bad = Counter(), Counter()
    for s, _, _, _, r, reason in units(pq.read_table(f"{folder}/landing_files.parquet").to_pylist()):
        if reason:
            bad[s] += 1
        else:
            recs[s] += len(r)
    return recs, bad


def files_under(path):
    return [f for _, _, fs in os.walk(path) for f in fs]


def test_landing_stage_writes_once(spark, sf001, workdir):
    lf = landing(spark, sf001)
    recs, bad = model_counts(sf001)
    source = "s01"
    row = staging.landing_stage(lf, source, "r1", workdir).first()
    assert (row.record_count, row.corrupt_count) == (recs[source], bad[source])
    folder = staging.staging_folder(workdir, source, "r1")
    staged = spark.read.parquet(folder)
    assert staged.count() == recs[source]
    assert "_CORRUPT_RECORD" not in staged.columns and "_SOURCE" in staged.columns
    assert "_SUCCESS" not in files_under(folder)
    assert staging.output(spark, workdir, "quarantine").count() == bad[source]
    log = staging.output(spark, workdir, "run_log").where(F.col("run_id") == "r1")
    assert log.count() == row.folders and log.where(F.col("source") != source).count() == 0
    with pytest.raises(ValueError):
        staging.landing_stage(lf, source, "r1", workdir)
    assert staging.output(spark, workdir, "run_log").count() == log.count()


def test_metadata_update_is_idempotent(spark, sf001, workdir):
    lf = landing(spark, sf001)
    first = staging.metadata_update(lf, "s03", "m1", workdir).collect()
    again = staging.metadata_update(lf, "s03", "m1", workdir).collect()
    assert len(first) == len(again) > 0
    assert staging.output(spark, workdir, "run_log").count() == len(first)


def test_quality_run_all_equals_separate_runs(spark, sf001, workdir):
    lf = landing(spark, sf001)
    rules = spark.read.parquet(f"{sf001}/quality_rules.parquet")
    together = {r.source: tuple(r)[2:] for r in
                staging.quality_run_all_sources(lf, rules, "all", f"{workdir}/a").collect()}
    assert set(together) == set(staging.landing_sources(lf))
    for s in ("s01", "s03"):
        alone = tuple(staging.quality_run(lf, rules, s, "one", f"{workdir}/b").first())[2:]
        assert together[s] == alone
        report = staging.output(spark, f"{workdir}/a", "quality_report").where(F.col("source") == s)
        staged = spark.read.parquet(staging.staging_folder(f"{workdir}/a", s, "all"))
        want = [tuple(r) for r in profile.quality_report(staged).collect()]
        got = [tuple(r) for r in report.drop("source", "run_id").collect()]
        assert as_bag(got) == as_bag(want), diff(got, want)
        verdicts = staging.output(spark, f"{workdir}/a", "rule_verdicts").where(F.col("source") == s)
        scoped = R.scope(R.load_rules(rules), s)
        assert sorted(r.rule_pos for r in verdicts.collect()) == sorted(r.rule_pos for r in scoped)


def test_landing_profile_equals_report_of_staged_records(spark, sf001, workdir):
    lf = landing(spark, sf001)
    got = [tuple(r) for r in jobs.landing_profile(spark, sf001).collect()]
    busiest = "s01"
    staging.landing_stage(lf, busiest, "p1", workdir)
    staged = spark.read.parquet(staging.staging_folder(workdir, busiest, "p1"))
    want = [tuple(r) for r in profile.quality_report(staged).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)


def test_resume_equals_uninterrupted_run(spark, sf001, workdir):
    lf = landing(spark, sf001)
    whole = resume.landing_stage_resume(lf, f"{workdir}/whole", days=100)
    stopped = f"{workdir}/stopped"
    for _ in range(3):
        resume.landing_stage_resume(lf, stopped, days=60, max_batches=1)
    # A batch cut short while its ledger was written: half its rows exist, its commit record doesn't.
    resume.landing_stage_resume(lf, f"{workdir}/other", days=60, max_batches=4)
    for name in ("staged", "ledger"):
        rows = spark.read.parquet(f"{workdir}/other/{name}/batch=3")
        rows.drop("attempt").where(F.rand(1) < 0.5).write.parquet(f"{stopped}/{name}/batch=3/attempt=a0")
    final = resume.landing_stage_resume(lf, stopped, days=60)
    got, want = [tuple(r) for r in final.collect()], [tuple(r) for r in whole.collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)
    assert len({r[1] for r in got}) == len(got)
    a = resume.staged_records(spark, f"{workdir}/whole").drop("batch").withColumn(
        "IDENTIFIANTS", F.to_json("IDENTIFIANTS"))
    b = resume.staged_records(spark, stopped).drop("batch").withColumn(
        "IDENTIFIANTS", F.to_json("IDENTIFIANTS"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    recs, _ = model_counts(sf001)
    assert a.count() == sum(recs.values())


def test_incremental_merge_is_order_free(spark, sf001, workdir):
    recs = jobs.records(spark, sf001)
    want = [tuple(r) for r in profile.quality_report(recs).collect()]
    got = [tuple(r) for r in incremental.incremental_profile_merge(recs, f"{workdir}/a", "_LANDED_AT").collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)
    days = incremental.day_list(recs, "_LANDED_AT")
    groups = [days[1:][i::3] for i in range(3)]
    landed = F.to_date("_LANDED_AT")
    for g in reversed(groups):
        incremental.write_day_states(recs.where(landed.isin(g)), f"{workdir}/b", "_LANDED_AT")
    for _ in range(2):  # a day added twice counts once
        incremental.add_day(recs, days[0], f"{workdir}/b", "_LANDED_AT")
    again = [tuple(r) for r in incremental.running_report(spark, f"{workdir}/b", recs.schema).collect()]
    assert as_bag(again) == as_bag(want), diff(again, want)


def test_streaming_daily_counts_keep_every_row(spark, sf001, workdir):
    got = [tuple(r) for r in jobs.streaming_daily_update_counts(spark, sf001).collect()]
    t = spark.read.parquet(f"{sf001}/company_records.parquet").where("date_mise_a_jour IS NOT NULL")
    lag = F.unix_micros("_landed_at") - F.unix_micros("date_mise_a_jour")
    want = [tuple(r) for r in t.groupBy(F.col("_source").alias("source"),
                                        F.to_date("date_mise_a_jour").alias("update_day"))
            .agg(F.count(F.lit(1)), F.count_if(lag > 2 * 86_400_000_000)).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)
    dropped = jobs.streaming_daily_counts_watermark(spark, sf001).agg(F.sum("updates")).first()[0]
    assert 0 < dropped < t.count()


def test_a_day_written_in_parts_adds_up(spark, sf001, workdir):
    recs = jobs.records(spark, sf001)
    odd_ids = recs["_ID"] % 2 == 1
    for part in (recs.where(odd_ids), recs.where(~odd_ids | recs["_ID"].isNull())):
        incremental.write_day_states(part, f"{workdir}/parts", "_LANDED_AT")
    got = incremental.running_report(spark, f"{workdir}/parts", recs.schema).select("column_path", "row_count").collect()
    want = jobs.quality_report(spark, sf001).select("column_path", "row_count").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_equal_records_written_one_by_one_all_count(spark, workdir):
    rows = spark.range(3).selectExpr("'x' AS NAME", "id % 2 AS N", "timestamp'2025-01-01 10:00:00' AS T")
    for k in range(3):
        incremental.write_day_states(rows.where(F.col("N") == k % 2).limit(1), f"{workdir}/single", "T")
    got = incremental.running_report(spark, f"{workdir}/single", rows.schema).collect()
    assert sorted(map(str, got)) == sorted(map(str, profile.quality_report(rows).collect()))


def test_scans_are_pruned_by_source_and_landing_time(spark, small, capsys):
    lf = landing(spark, small)
    staging.in_sources(lf, ["s01"]).select("body").explain()
    assert "EqualTo(source,s01)" in capsys.readouterr().out.split("PushedFilters:")[1]
    oldest = lf.agg(F.min(F.unix_micros("landed_at"))).first()[0]
    lf.where(resume.landed_within(oldest, 30)).select("body").explain("formatted")
    pushed = capsys.readouterr().out.split("PushedFilters:")[1]
    assert "GreaterThanOrEqual(landed_at" in pushed and "LessThan(landed_at" in pushed


def test_staged_files_stay_few(spark, sf001, workdir):
    staging.quality_run_all_sources(landing(spark, sf001), spark.read.parquet(f"{sf001}/quality_rules.parquet"),
                                    "few", workdir)
    for source in staging.landing_sources(landing(spark, sf001)):
        parts = [f for f in files_under(staging.staging_folder(workdir, source, "few")) if f.endswith(".parquet")]
        assert 1 <= len(parts) <= 4


def test_folder_run_finds_each_sources_schema(spark, workdir):
    # made up for the test: one source laid out without days, one with mixed types and corrupt text, one without records
    landing_zone = Path(workdir) / "landing"
    texts = {
        "s1/test.json": '[{"a b": 1, "date": "2024-01-02", "in": {"x": [1, 2.0]}}, {"a b": 2.5, "gone": null}]',
        "s2/2025-01-01/lot/a.jsonl": '{"id": 1}\n{"id": "A-17"}\n{"id": {"k": 2}}\n\n{"id": \n[1]\n"text"\n',
        "s2/2025-01-01/lot/metadata.json": '{"source": "S2", "declared_count": 4}',
        "s3/empty.json": "[]",
        "s3/bad.json": "not json",
    }
    for name, text in texts.items():
        (landing_zone / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_zone / name).write_text(text)
    rule_file = Path(workdir) / "rules.json"
    rule_file.write_text('{"rules": [{"ID": 1, "FIELD": "ID", "TYPE": "CONTENT", "MATCH": "."}, {"ID": 2},'
                         ' {"ID": 3, "FIELD": "DATE", "TYPE": "FORMAT", "FORMAT_TYPE": "DATE", "SOURCE": "S1"}]}')
    got = staging.quality_run_folder(spark, str(landing_zone), str(rule_file), "r1", f"{workdir}/out").collect()
    assert [tuple(r) for r in got] == [
        # source, run, records, corrupt, columns, leaves; rules passed, failed, skipped, rejected
        ("s1", "r1", 2, 0, 4, 4, 1, 0, 1, 1),
        ("s2", "r1", 3, 3, 1, 1, 1, 0, 0, 1),
        ("s3", "r1", 0, 1, 0, 0, 0, 0, 1, 1),
    ]
    staged = spark.read.parquet(staging.staging_folder(f"{workdir}/out", "s2", "r1"))
    assert sorted(r.ID for r in staged.collect()) == ["1", "A-17", '{"k":2}']
    # the report of a source equals that of Spark's own reading of its files
    own = normalize_columns(spark.read.option("multiLine", True).json(f"{landing_zone}/s1/test.json"))
    report = staging.output(spark, f"{workdir}/out", "quality_report").where("source = 's1'")
    want = {r.column_path: (r.type_label, r.null_count, r.mean_value) for r in profile.quality_report(own).collect()}
    assert {r.column_path: (r.type_label, r.null_count, r.mean_value) for r in report.collect()} == want
    with pytest.raises(ValueError, match="already used"):
        staging.quality_run_folder(spark, str(landing_zone), str(rule_file), "r1", f"{workdir}/out")


def test_streaming_jobs_read_the_table_itself(spark, small):
    got = [tuple(r) for r in jobs.streaming_quality_report(spark, small).collect()]
    want = [tuple(r) for r in jobs.quality_report(spark, small).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)
    got = [tuple(r) for r in jobs.streaming_rule_validity(spark, small).collect()]
    want = [(r.rule_pos, r.column_name, r.total_count, r.valid_count, r.validity_rate, r.passed)
            for job in (jobs.rule_content_validity, jobs.rule_date_validity) for r in job(spark, small).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)
