"""Row and column shaping: flattening structs, exploding arrays, picking columns.

All of these are narrow projections or generators: they run inside the scan's
stage, with no shuffle, and Catalyst prunes every column they do not keep
down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.patterns import picks
from tidemark.functions.schema import column, is_nested, walk


def flatten_structs(df: DataFrame) -> DataFrame:
    """Every scalar leaf reached through structs only, as a column named by its path.

    A NULL struct anywhere on the way gives a NULL leaf.  Arrays and maps are
    kept whole under their top-level name.
    """
    cols = []
    for kind, node in walk(df.schema):
        if kind != "field" or not node.struct_only:
            continue
        if isinstance(node.dtype, T.StructType):
            continue
        cols.append(node.level.expr.alias(node.path))
    return df.select(*cols)


def explode_array(df: DataFrame, array_col: str, keep: list[str]) -> DataFrame:
    """One row per element of ``array_col``, with its 0-based position.

    NULL and empty arrays give no row; a NULL element gives a row whose
    element fields are all NULL.  ``keep`` columns are repeated on every
    element row.  Struct elements are spread into their fields.
    """
    dt = df.schema[array_col].dataType
    if not isinstance(dt, T.ArrayType):
        raise ValueError(f"{array_col!r} is not an array column")
    exploded = df.select(*[column(k) for k in keep],
                         F.posexplode(column(array_col)).alias("pos", "__el"))
    if isinstance(dt.elementType, T.StructType):
        values = [F.col("__el").getField(f.name).alias(f.name) for f in dt.elementType.fields]
    else:
        values = [F.col("__el").alias("element")]
    return exploded.select(*[column(k) for k in keep], F.col("pos").cast("int").alias("pos"), *values)


def select_by_pattern(df: DataFrame, pattern: str) -> DataFrame:
    """Top-level columns whose name matches ``pattern`` from its first character.

    Matching is case-sensitive with Unicode-aware classes (Python ``re``
    semantics, evaluated on the schema while planning).  Columns keep their
    input order; nested names are never matched.
    """
    return df.select(*[column(c) for c in df.columns if picks(pattern, c)])


def null_rows(df: DataFrame, path: str) -> DataFrame:
    """Rows where a top-level column, struct path or array is NULL.

    ``path`` is a display path of a node reached through structs only, as
    ``schema_catalog`` writes it (``SIEGE.commune``).
    """
    for kind, node in walk(df.schema):
        if kind == "field" and node.struct_only and node.path == path:
            return df.where(node.level.expr.isNull())
    raise ValueError(f"no struct-path column {path!r}")


def preview(df: DataFrame, k: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows; repeatable when ``order`` names a total order."""
    if order:
        return df.orderBy(*[column(c) for c in order]).limit(k)
    return df.limit(k)
