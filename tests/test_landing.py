"""The landing-zone scan, sidecars and inventory against a plain-Python model."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.compare import as_bag, diff
from tests.conftest import data_root
from tests.landing_model import first_copies, units
from tidemark import jobs
from tidemark.sources import inference
from tidemark.sources import landing as L

FOLDERS = ["sf0.01", "odd"]

LANDING_SCHEMA = "file_id bigint, source string, path string, landed_at timestamp, size_bytes bigint, body string"


def objects(folder):
    return pq.read_table(f"{folder}/landing_files.parquet").to_pylist()


def folder_of(path):
    return path.rsplit("/", 1)[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_corrupt_units_match_model(spark, folder):
    path = f"{data_root()}/{folder}"
    want = [(s, p, line, reason, text) for s, p, line, text, _, reason in units(objects(path)) if reason]
    got = [tuple(r) for r in jobs.corrupt_quarantine(spark, path)
           .select("source", "path", "line", "reason", "text").collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_count_matches_model(spark, folder):
    path = f"{data_root()}/{folder}"
    want = sum(len(recs) for *_, recs, reason in units(objects(path)) if reason is None)
    scanned = L.landing_scan(spark.read.parquet(f"{path}/landing_files.parquet"))
    assert scanned.where(scanned[L.CORRUPT].isNull()).count() == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_sidecar_reconcile_matches_model(spark, folder):
    path = f"{data_root()}/{folder}"
    objs = objects(path)
    recs, bad = Counter(), Counter()
    folders = set()
    for o in objs:
        folders.add(folder_of(o["path"]))
    for s, p, _, _, r, reason in units(objs):
        if reason:
            bad[folder_of(p)] += 1
        else:
            recs[folder_of(p)] += len(r)
    side = {}
    for o in first_copies([o for o in objs if o["path"].endswith("/metadata.json")]):
        try:
            m = json.loads(o["body"].lstrip("﻿"))
        except ValueError:
            m = {}
        m = m if isinstance(m, dict) else {}
        dc = m.get("declared_count")
        side[folder_of(o["path"])] = (int(dc) if isinstance(dc, int) and not isinstance(dc, bool) else None,
                                      m.get("source"))
    want = []
    for f in folders:
        dc, ss = side.get(f, (None, None))
        src = f.split("/")[1]
        want.append((f, src, recs[f], bad[f], dc, ss,
                     None if ss is None else ss.lower() == src.lower(),
                     None if dc is None else dc == recs[f]))
    got = [tuple(r) for r in jobs.sidecar_count_reconcile(spark, path).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_inventory_matches_model(spark, folder):
    path = f"{data_root()}/{folder}"
    objs = objects(path)
    corrupt_paths = {p for _, p, _, _, _, reason in units(objs) if reason}
    by_path = defaultdict(list)
    for o in objs:
        by_path[(o["source"], o["path"])].append(o)
    acc = defaultdict(lambda: [0, 0, 0, 0, 0, 0, 0])
    for (src, p), copies in by_path.items():
        a = acc[(src, dt.date.fromisoformat(p.split("/")[2]))]
        side = p.endswith("/metadata.json")
        a[0] += len(copies)
        a[1] += sum(c["size_bytes"] for c in copies)
        a[2] += (not side) and p.endswith(".json")
        a[3] += (not side) and p.endswith(".jsonl")
        a[4] += side
        a[5] += len(copies) > 1
        a[6] += (not side) and p in corrupt_paths
    want = [(s, d, *v) for (s, d), v in acc.items()]
    got = [tuple(r) for r in jobs.landing_file_inventory(spark, path).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)


def landing_frame(spark, rows):
    t0 = dt.datetime(2025, 3, 1, 8, 0)
    return spark.createDataFrame(
        [(i, p.split("/")[1], p, t0 + dt.timedelta(hours=h), len(b.encode()), b)
         for i, (p, h, b) in enumerate(rows)], LANDING_SCHEMA)


def test_dirty_units(spark):
    # Made-up landing objects for the test, each with one kind of damage.
    rec = '{"_id": 1, "siren": "123", "tags": ["a", null]}'
    rows = [
        ("landing/s01/2025-03-01/a/ok.json", 0, f"[{rec}, {rec}]"),
        ("landing/s01/2025-03-01/a/bom.json", 0, "﻿" + f"[{rec}]"),
        ("landing/s01/2025-03-01/a/cut.json", 0, f'[{rec}, {{"_id": 2, "sir'),
        ("landing/s01/2025-03-01/a/lines.jsonl", 0, f"{rec}\r\n\n{{bad\n" + '{"_id": "A-17"}\n'),
        ("landing/s01/2025-03-01/a/empty.json", 0, "[]"),
        ("landing/s01/2025-03-01/a/scalar.json", 0, "42"),
        ("landing/s01/2025-03-01/a/nan.json", 0, '[{"_id": 3, "siege": {"latitude": NaN}}] trailing'),
        ("landing/s01/2025-03-01/a/ok.json", 5, "not json at all"),
        ("landing/s01/2025-03-01/a/metadata.json", 0, '{"source": "S01", "declared_count": 6}'),
    ]
    lf = landing_frame(spark, rows)
    got = Counter((r.path.rsplit("/", 1)[1], r.line, r.reason)
                  for r in L.corrupt_quarantine(L.units(lf)).collect())
    assert got == Counter({("cut.json", None, "malformed"): 1, ("lines.jsonl", 3, "malformed"): 1,
                           ("lines.jsonl", 4, "type_mismatch"): 1, ("scalar.json", None, "type_mismatch"): 1})
    good = L.landing_scan(lf).where(f"{L.CORRUPT} IS NULL")
    assert good.count() == 5
    ids = Counter(r._id for r in good.collect())
    assert ids == Counter({1: 4, 3: 1})
    recon = {r.folder: (r.record_count, r.corrupt_count, r.declared_count, r.count_matches, r.source_matches)
             for r in L.sidecar_count_reconcile(lf).collect()}
    assert recon == {"landing/s01/2025-03-01/a": (5, 4, 6, False, True)}


def test_units_lose_one_line_end_and_keep_their_line_number(spark):
    # made-up texts that aren't JSON, so that each unit is returned with its text
    rows = [("landing/s/d/a/x.jsonl", 0, "a\r\n\nb\r\r\n\rc\r"), ("landing/s/d/a/y.jsonl", 0, "a\n\r\n \u2028\nb"),
            ("landing/s/d/a/z.json", 0, "a\r\n\r\n"), ("landing/s/d/a/w.json", 0, "\ufeff\ufeffa\n\r"), ("landing/s/d/a/v.json", 0, "\r\n")]
    got = {(r.path[-7:], r.line, r.text) for r in L.units(landing_frame(spark, rows)).collect()}
    assert got == {("x.jsonl", 1, "a"), ("x.jsonl", 3, "b\r"), ("x.jsonl", 4, "\rc"), ("y.jsonl", 1, "a"), ("y.jsonl", 4, "b"),
                   ("/z.json", None, "a\r\n"), ("/w.json", None, "\ufeff\ufeffa\n")}


def test_inferred_types_follow_the_json_reader(spark, workdir):
    # Made-up records for the test, one kind of type conflict per key.
    records = [
        '{"a": 1, "b": 1, "c": "x", "d": null, "e": [], "f": {"z": 1, "y": "t"}, "g": true, "h": {}}',
        '{"a": 2, "b": 2.5, "c": 3, "d": null, "e": [], "f": {"z": 2.5}, "g": false}',
        '{"a": 3, "b": NaN, "c": [1], "f": null, "i": "2024-01-01"}',
    ]
    lf = landing_frame(spark, [("landing/s01/2025-03-01/a/x.jsonl", 0, "\n".join(records))])
    got = {r.column: r.inferred_type for r in inference.infer_json_schema(lf).collect()}
    path = f"{workdir}/records"
    spark.createDataFrame([(x,) for x in records], "value string").write.text(path)
    expected = {f.name: f.dataType.simpleString() for f in spark.read.json(path).schema.fields}
    assert got == expected


def test_records_with_repeated_keys_count_in_inference(spark):
    # made-up records: each kind of unit holds a key that only a record with a repeated key has
    rows = [("landing/s01/2025-03-01/a/x.jsonl", 0, '{"k": 1, "k": 2, "line": "x"}\n{"k": 3}'),
            ("landing/s01/2025-03-01/a/y.json", 0, '[{"k": 1}, {"k": 1, "k": 2, "sub": {"n": true, "n": false}}]')]
    setting = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    got = {r.column: r.inferred_type for r in inference.infer_json_schema(landing_frame(spark, rows)).collect()}
    assert got == {"k": "bigint", "line": "string", "sub": "struct<n:boolean>"}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == setting


def test_schema_drift_between_folders(spark):
    # Made-up batch folders for the test: a key added, one removed, one retyped.
    rows = [
        ("landing/s01/2025-03-01/a/x.json", 0, '[{"a": 1, "b": "x", "c": 1}]'),
        ("landing/s01/2025-03-02/a/x.json", 0, '[{"a": 1.5, "b": "y", "d": true}]'),
        ("landing/s02/2025-03-01/a/x.json", 0, '[{"a": 1}]'),
    ]
    got = {(r.folder, r.prev_folder, r.column, r.change, r.old_type, r.new_type)
           for r in inference.schema_drift_by_batch(landing_frame(spark, rows)).collect()}
    f2, f1 = "landing/s01/2025-03-02/a", "landing/s01/2025-03-01/a"
    assert got == {(f2, f1, "a", "retyped", "bigint", "double"), (f2, f1, "c", "removed", "bigint", None),
                   (f2, f1, "d", "added", None, "boolean")}


def test_schema_drift_of_odd_folders(spark):
    # made-up folders: one whose records have no keys, one without records, one shared by two sources, one of no source
    day = dt.datetime(2025, 1, 1)
    texts = [("s", "f1/x", '[{"a": 1}]'), ("s", "f2/x", "[{}]"), ("s", "f3/x", "[]"), ("s", "f4/x", '[{"a": 1}]'),
             ("t", "f4/y", '[{"a": "x"}]'), ("t", "f5/x", '[{"a": "x"}]'), (None, "g1/x", '{"a": 1}'), (None, "g2/x", '{"a": 1}')]
    rows = [(i, s, f"{path}.json", day, 1, text) for i, (s, path, text) in enumerate(texts)]
    got = [tuple(r) for r in inference.schema_drift_by_batch(spark.createDataFrame(rows, LANDING_SCHEMA)).collect()]
    assert Counter(got) == Counter([("s", "f2", "f1", "a", "removed", "bigint", None), ("s", "f4", "f2", "a", "added", None, "string"),
                                    (None, "g2", "g1", "a", "added", None, "bigint"),
                                    (None, "g2", "g1", "a", "removed", "bigint", None)])


def test_schema_drift_parses_each_text_once(spark, small):
    plan = inference.schema_drift_by_batch(spark.read.parquet(f"{small}/landing_files.parquet"))._jdf.queryExecution()
    assert "parseJson" not in plan.optimizedPlan().toString()


@pytest.mark.parametrize("folder", FOLDERS)
def test_metadata_scan_reads_each_sidecar_once(spark, folder):
    path = f"{data_root()}/{folder}"
    sidecars = first_copies([o for o in objects(path) if o["path"].endswith("/metadata.json")])
    rows = jobs.metadata_scan(spark, path).collect()
    assert sorted(r.folder for r in rows) == sorted(folder_of(o["path"]) for o in sidecars)
    by_folder = {r.folder: r for r in rows}
    for o in sidecars:
        try:
            m = json.loads(o["body"].lstrip("﻿"))
        except ValueError:
            continue
        r = by_folder[folder_of(o["path"])]
        assert r.source == m.get("source") and r.producer == m.get("producer")
        assert r.declared_count == m.get("declared_count")


def test_inferred_schema_matches_the_json_reader_per_source(spark, sf001):
    # Each good unit's records, one JSON line each, read back by Spark's JSON reader per source.
    by_source = defaultdict(list)
    for s, _, _, text, _, reason in units(objects(sf001)):
        if reason == "malformed":
            continue
        body = text.lstrip("﻿")
        value, _ = json.JSONDecoder().raw_decode(body.lstrip(" \t\r\n"))
        for rec in value if isinstance(value, list) else [value]:
            by_source[s].append(json.dumps(rec, ensure_ascii=False))
    got = defaultdict(dict)
    for r in jobs.infer_json_schema(spark, sf001).collect():
        got[r.source][r.column] = r.inferred_type
    for s, lines in by_source.items():
        reader = spark.read.json(spark.sparkContext.parallelize(lines))
        expected = {f.name: f.dataType.simpleString() for f in reader.schema.fields
                    if f.name != "_corrupt_record"}
        assert got[s] == expected, s


def test_whole_fractions_stay_fractions(spark):
    # made-up objects: whole and broken numbers, alone and together, in arrays, lines and single objects
    texts = {"a": '[{"n": 1}, {"n": 2.0}]', "b": '[{"n": 1500.0}]', "c": '{"n": 1500.0}', "d": '{"n": {"m": [1, 2.0]}}',
             "e": '[{"n": NaN}, {"n": 3}]', "f": '[{"n": 3}]'}
    rows = [(i, s, f"landing/{s}/2025-01-01/lot/x.json", dt.datetime(2025, 1, 1), 1, text)
            for i, (s, text) in enumerate(texts.items())]
    rows.append((99, "g", "landing/g/2025-01-01/lot/x.jsonl", dt.datetime(2025, 1, 1), 1, '{"n": 1}\n{"n": 2.0}'))
    got = {r.source: r.inferred_type for r in inference.infer_json_schema(spark.createDataFrame(rows, LANDING_SCHEMA)).collect()}
    assert got == dict.fromkeys("abceg", "double") | {"d": "struct<m:array<double>>", "f": "bigint"}


def test_texts_are_not_moved_to_drop_later_copies(spark, small, capsys):
    L.units(spark.read.parquet(f"{small}/landing_files.parquet")).explain("formatted")
    plan = capsys.readouterr().out
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan and "RoundRobin" not in plan
