"""Incremental staging that can stop anywhere and restart.

Each batch takes the objects that landed within ``days`` of the oldest one not staged yet.
That is a range of ``landed_at``, which the scan of the landing table prunes by, so an
object's text is read in one batch only. A batch writes its records (``staged``), corrupt
units (``quarantine``) and one row per path (``ledger``) to new folders, and counts once
its commit record is written (``tidemark.sources.files.write_batch``). A restart redoes
just the batch that was interrupted.

A path in the ledger is never staged again: an object stored again under it is skipped, and
objects landed since the last run are picked up by the next one. One process at a time may
stage into a root folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.staging import good_records, parsed_units
from tidemark.sources import landing as L
from tidemark.sources.files import read_batches, write_batch

# given a batch's number and good records, further tables to write with it, by name
FurtherTables = Callable[[int, DataFrame], dict[str, DataFrame]]

LEDGER_SCHEMA = (T.StructType().add("source", "string").add("path", "string")
                 .add("records", "long").add("corrupt", "long"))


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per staged path, with its good records and corrupt units."""
    return read_batches(spark, root.rstrip("/"), "ledger", LEDGER_SCHEMA)


def landed_within(oldest: int, days: int) -> Column:
    """Landed in the ``days`` from ``oldest`` (microseconds since 1970) on."""
    end = oldest + days * 86_400_000_000
    return ((F.col("landed_at") >= F.timestamp_micros(F.lit(oldest)))
            & (F.col("landed_at") < F.timestamp_micros(F.lit(end))))


def stage_next_batch(landing: DataFrame, root: str, days: int = 30, schema: T.StructType | None = None,
                     further: FurtherTables | None = None) -> bool:
    """Stage the next batch of unstaged objects; False when nothing is pending.

    The tables that ``further`` makes count together with the batch, or not at all.
    """
    spark = landing.sparkSession
    staged = ledger(spark, root)
    objects = landing.where(~L.is_sidecar(F.col("path")))
    pending = objects.select("path", "landed_at").join(staged, "path", "left_anti")
    oldest = pending.agg(F.min(F.unix_micros("landed_at"))).first()[0]
    if oldest is None:
        return False
    last = staged.agg(F.max(F.col("batch").cast("int"))).first()[0]
    batch = 0 if last is None else last + 1
    landed = landed_within(oldest, days)
    chosen = objects.where(landed).join(staged.select("path"), "path", "left_anti")
    unit_rows = parsed_units(chosen, schema)
    per_path = unit_rows.groupBy("path").agg(
        F.sum(F.coalesce(F.array_size("records"), F.lit(0))).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("corrupt"))
    paths = objects.where(landed).select("source", "path").distinct().join(staged.select("path"), "path", "left_anti")
    records = good_records(unit_rows, schema)
    write_batch({
        "staged": records,
        "quarantine": L.corrupt_quarantine(unit_rows),
        "ledger": paths.join(per_path, "path", "left").select(
            "source", "path", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "corrupt")]),
        **(further(batch, records) if further else {}),
    }, root.rstrip("/"), batch)
    return True


def landing_stage_resume(landing: DataFrame, root: str, days: int = 30, max_batches: int | None = None,
                         schema: T.StructType | None = None, further: FurtherTables | None = None) -> DataFrame:
    """Stage pending objects batch by batch (up to ``max_batches``) and return the ledger.

    The result has one row per staged path: source, path, records, corrupt.
    """
    done = 0
    while (max_batches is None or done < max_batches) and stage_next_batch(landing, root, days, schema, further):
        done += 1
    return ledger(landing.sparkSession, root).drop("batch")


def staged_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record staged so far, with its batch number."""
    return read_batches(spark, root.rstrip("/"), "staged")
