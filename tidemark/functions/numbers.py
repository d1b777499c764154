"""Values as 64-bit numbers, which are cheaper to move and compare than the values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.schema import column

NO_VALUE = -0x5D3A_91C7_2E64_B80F  # stands for NULL


def as_numbers(df: DataFrame) -> list[Column]:
    """The columns as numbers, equal for equal values: whole numbers as they are, others by a hash."""
    return [F.coalesce(column(f.name).cast("long") if isinstance(f.dataType, T.IntegralType) else
                       F.when(column(f.name).isNotNull(), F.xxhash64(column(f.name))), F.lit(NO_VALUE)).alias(f.name)
            for f in df.schema.fields]
