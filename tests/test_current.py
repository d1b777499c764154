"""The curated table of establishments against a plain model, in one load and in several."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.landing_model import units
from tidemark.plans import current


def model(objects: list[dict]) -> tuple[dict, int]:
    """SIRET to (update time, id, records), and the number of records without a SIRET."""
    found, without = {}, 0
    for *_, records, reason in units(objects):
        for record in records if reason is None else ():
            siret = re.sub(r"\s+", "", record.get("siret") or "")
            if not siret:
                without += 1
                continue
            time = record.get("date_mise_a_jour")
            version = (dt.datetime.fromisoformat(time).replace(tzinfo=None) if time else dt.datetime.min,
                       -1 if record.get("_id") is None else record["_id"])
            before = found.get(siret, (version, 0))
            found[siret] = max(version, before[0]), before[1] + 1
    return {siret: (*version, count) for siret, (version, count) in found.items()}, without


def whole(landing, root) -> set:
    """The table with every latest record whole, as text."""
    rows = current.current_establishments(landing, root)
    return {tuple(r) for r in rows.select("SIRET", "records", F.to_json("latest")).collect()}


def versions(landing, root) -> dict:
    rows = current.current_establishments(landing, root).select("SIRET", "latest.DATE_MISE_A_JOUR", "latest._ID", "records")
    return {r[0]: (r[1] or dt.datetime.min, -1 if r[2] is None else r[2], r[3]) for r in rows.collect()}


def stored_objects(spark, *texts):
    """Landing objects made up for the test, one a day: (path, records)."""
    rows = []
    for day, (path, records) in enumerate(texts):
        body = json.dumps(records)
        rows.append((day, "s1", f"landing/s1/d/l/{path}", dt.datetime(2025, 1, 1 + day), len(body), body))
    return spark.createDataFrame(rows, "file_id long, source string, path string, landed_at timestamp, size_bytes long, body string")


def test_an_empty_landing_zone_has_no_establishments(spark, workdir):
    landing = stored_objects(spark, ("a.json", [])).limit(0)
    current.load(landing, workdir)
    assert current.current_establishments(landing, workdir).collect() == []


@pytest.mark.parametrize("batches", [1, 6, 7, 8, 100])
def test_runs_cover_every_batch_once(batches):
    ends = current.runs(batches)
    assert len(ends) <= batches.bit_length()
    covered = [batch for end in ends for batch in range((end & (end - 1)) + 1, end + 1)]
    assert sorted(covered) == list(range(1, batches + 1))
