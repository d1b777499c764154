"""Small helpers shared by the corpus operators: staged tables, samples, Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import fresh_folder

HASHES = 1 << 63


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """The table written once under the shared checkpoint folder and read back.

    This cuts lineage: an executor lost later costs a read, not a recomputation.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_batches(df: DataFrame, columns: list[str],
                convert: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType) -> DataFrame:
    """Apply ``convert`` to Arrow batches holding only the named columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := convert(batch)) is not None:
                yield out

    return df.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(run, schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def hash_chosen(key: Column, salt: str, wanted: int, count: int) -> Column:
    """Whether a row is among about ``wanted`` of ``count`` rows, by a hash of its key; always, if they are fewer.

    The share has 63 bits, so the sample keeps its size whatever the size of the table.
    """
    limit = HASHES - 1 if count <= wanted else HASHES * wanted // count
    return F.xxhash64(key, F.lit(salt)).bitwiseAND(F.lit(HASHES - 1)) <= F.lit(limit)


def bounded_sample(df: DataFrame, doc_id: str, stratum: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each value of ``stratum``, chosen by a hash of the id.

    Only the counts per stratum reach the driver, so ``stratum`` must be a label
    column with few values. A stratum of fewer rows is taken whole.
    """
    counts = {r[0]: r[1] for r in df.groupBy(stratum).count().collect() if r[0] is not None}
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen = chosen | ((F.col(stratum) == F.lit(value)) & hash_chosen(F.col(doc_id), "sample", per_stratum, count))
    return df.where(chosen)
