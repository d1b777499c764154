"""The latest version of every establishment, kept up to date load by load.

An establishment is a SIRET without the white space some producers write in it. Each batch of
incremental staging also writes one row per establishment: how many records it has and its latest
record, whole. Records without a SIRET go to a table of their own. All of it counts together with
the batch, so a load can stop anywhere, and a path that is stored again changes nothing.

Such a run of rows takes up earlier runs the way a binary counter carries: the run of the 8th
batch covers batches 1 to 8, that of the 9th only itself, that of the 10th the 9th and itself. After n
batches the whole table thus lies in at most log2(n) + 1 runs, and a load rewrites a record that often
at most, however large the table has become. The latest record is the largest one under a total
order, so neither the order nor the size of the loads matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.resume import landing_stage_resume, ledger
from tidemark.plans.staging import good_records
from tidemark.sources.files import read_batches
from tidemark.sources.landing import units

CURRENT = "current"
UNIDENTIFIED = "unidentified"


def establishment(siret: Column) -> Column:
    """The SIRET without white space, NULL where nothing is left of it."""
    return F.nullif(F.regexp_replace(siret, r"(?U)\s+", ""), F.lit(""))


def _version(record: str) -> Column:
    """What the latest of an establishment's records is largest in; NULL is lowest.

    After the update time and the record id, the rest only settles ties the same way in every load.
    """
    return F.struct(*[F.col(f"{record}.{name}") for name in ("DATE_MISE_A_JOUR", "_ID", "_LANDED_AT", "_FILE")],
                    F.xxhash64(F.to_json(record)))


def _counted(records: DataFrame) -> DataFrame:
    """Every record that has a SIRET as a row of ``SIRET, records, latest``."""
    return records.select(establishment(F.col("SIRET")).alias("SIRET"), F.lit(1).cast("long").alias("records"),
                          F.struct("*").alias("latest")).where("SIRET is not null")


def _latest(rows: DataFrame) -> DataFrame:
    """One row per establishment from rows of ``SIRET, records, latest``."""
    return rows.groupBy("SIRET").agg(F.sum("records").alias("records"),
                                     F.max_by("latest", _version("latest")).alias("latest"))


def runs(batches: int) -> list[int]:
    """The batches, counted from 1, whose runs make up the table after the first ``batches``."""
    found = []
    while batches:
        found.append(batches)
        batches &= batches - 1
    return found


def _read(spark: SparkSession, root: str, batches: list[int]) -> DataFrame:
    names = [str(batch - 1) for batch in batches]
    return read_batches(spark, root.rstrip("/"), CURRENT).where(F.col("batch").isin(names)).drop("batch")


def load(landing: DataFrame, root: str, days: int = 30, max_batches: int | None = None) -> None:
    """Take up all objects that landed since the last load, or the next ``max_batches`` batches of them.

    Only their texts are read. Corrupt units go to the quarantine with their paths.
    """

    def versions(batch: int, records: DataFrame) -> dict[str, DataFrame]:
        rows = _counted(records)
        taken_up = [run for run in runs(batch) if run not in runs(batch + 1)]
        if taken_up:
            rows = rows.unionByName(_read(landing.sparkSession, root, taken_up))
        return {CURRENT: _latest(rows), UNIDENTIFIED: records.where(establishment(F.col("SIRET")).isNull())}

    landing_stage_resume(landing, root, days, max_batches, further=versions)


def current_establishments(landing: DataFrame, root: str) -> DataFrame:
    """``SIRET, records, latest`` of every establishment loaded so far; ``latest`` is its latest record."""
    spark = landing.sparkSession
    last = ledger(spark, root).agg(F.max(F.col("batch").cast("int"))).first()[0]
    if last is None:
        return _latest(_counted(good_records(units(landing.limit(0)))))
    return _latest(_read(spark, root, runs(last + 1)))
