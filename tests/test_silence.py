"""Alerts for silent sources against a plain model."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tests.conftest import data_root
from tidemark import jobs

WEEK = dt.timedelta(days=7)


def silences(landings: set[tuple]) -> set[tuple]:
    """(source, last landing, alert) from all landings (source, time)."""
    times = defaultdict(list)
    for source, time in sorted(landings):
        times[source].append(time)
    end = max((time for _, time in landings), default=None)
    return {(source, time, time + WEEK) for source, own in times.items()
            for time, following in zip(own, [*own[1:], end], strict=True) if following > time + WEEK}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_of_the_records_equal_the_model(spark, folder):
    path = f"{data_root()}/{folder}"
    landings = spark.read.parquet(f"{path}/company_records.parquet").select("_source", "_landed_at").distinct().collect()
    got = jobs.source_silence_alerts(spark, path).collect()
    assert sorted(map(tuple, got)) == sorted(silences(set(map(tuple, landings))))
