"""Exact top-k rows per group.

``row_number() <= k`` over a window lets Spark plan a ``WindowGroupLimit``
on each map task before the shuffle, so at most ``k`` rows per group leave
any task and a hot group never gathers all of its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), with ``rank`` 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
