"""Profiles maintained day by day.

Each landing day's partial profile (the mergeable state of
``tidemark.operators.profile``) is appended to a state log. Adding a day, or more
rows of a day, aggregates only those rows. The running profile folds all states with
sums, mins and maxes, so it equals the report of the whole table whatever the order
of days or the way they were split.

Every state carries the name of the part that it came from. A part written again, as by
a repeated run, counts once; parts of other names add up, even where their rows are equal.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import utc_date
from tidemark.functions.schema import column
from tidemark.operators import profile

PART = "_part"


def write_day_states(df: DataFrame, state_dir: str, time_col: str, part: str | None = None) -> None:
    """Append the partial profile of every day in ``df``, the rows of one named part.

    Without a name the rows are a part of their own.
    """
    measures = profile.report_measures(df.schema)
    name = F.lit(part or uuid.uuid4().hex).alias(PART)
    states = df.groupBy(utc_date(column(time_col)).alias("day")).agg(*profile.state_aggregates(measures))
    states.select("*", name).write.mode("append").parquet(state_dir)


def running_report(spark, state_dir: str, schema: T.StructType) -> DataFrame:
    """The quality report of all parts written so far, from their states alone."""
    measures = profile.report_measures(schema)
    states = spark.read.parquet(state_dir).dropDuplicates(["day", PART]).drop(PART)
    merged = profile.merge_states(states, measures)
    return profile.reshape(merged, measures, profile.REPORT_COLUMNS)


def incremental_profile_merge(df: DataFrame, state_dir: str, time_col: str) -> DataFrame:
    """Profile every landing day of ``df`` into ``state_dir`` and fold the days."""
    write_day_states(df, state_dir, time_col)
    return running_report(df.sparkSession, state_dir, df.schema)


def day_list(df: DataFrame, time_col: str) -> list:
    return [r[0] for r in df.select(utc_date(column(time_col)).alias("d")).distinct().orderBy("d").collect()]


def add_day(df: DataFrame, day, state_dir: str, time_col: str) -> None:
    """Profile one more whole day into the state log (no other day is read); adding it again changes nothing."""
    write_day_states(df.where(utc_date(column(time_col)) == F.lit(day)), state_dir, time_col, f"day-{day}")
