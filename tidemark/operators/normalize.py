"""Renaming columns, and tables that describe a schema.

Renames are positional (``toDF`` and ``cast``), so a name holding ``.``,
a backtick or a digit-only name is never parsed as a path or a literal.
``column_name_map`` and ``schema_catalog`` describe the schema itself; they
are built from schema metadata while planning and read no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.naming import check_no_collisions, find_collisions, flat_name, nested_name
from tidemark.functions.schema import column, type_label


def normalize_columns(df: DataFrame) -> DataFrame:
    """Upper-case top-level names, turning space, '-', '@' and '.' into '_'.

    Values, column order and nested names are unchanged.  Raises
    ``ValueError`` when two columns would get the same name.
    """
    check_no_collisions(df.columns, flat_name)
    return df.toDF(*[flat_name(c) for c in df.columns])


def _renamed_type(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        names = [f.name for f in dt.fields]
        check_no_collisions(names, nested_name)
        return T.StructType([
            T.StructField(nested_name(f.name), _renamed_type(f.dataType), f.nullable, f.metadata)
            for f in dt.fields
        ])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_renamed_type(dt.elementType), dt.containsNull)
    if isinstance(dt, T.MapType):
        return T.MapType(_renamed_type(dt.keyType), _renamed_type(dt.valueType), dt.valueContainsNull)
    return dt


def normalize_nested(df: DataFrame) -> DataFrame:
    """Upper-case names at every depth, turning each non-word character into '_'.

    Recurses through structs, arrays and map values (map keys are data and are
    left alone); nullability and field metadata are kept.  Nested renames use
    a positional ``cast``, which keeps NULL structs NULL.
    """
    check_no_collisions(df.columns, nested_name)
    cols = []
    for f in df.schema.fields:
        new_type = _renamed_type(f.dataType)
        c = column(f.name)
        if new_type != f.dataType:
            c = c.cast(new_type)
        cols.append(c.alias(nested_name(f.name), metadata=f.metadata))
    return df.select(*cols)


def column_name_map(df: DataFrame) -> DataFrame:
    """Per top-level column: original name, both normalized forms, and flags."""
    names = df.columns
    clashing = {o for group in find_collisions(names, flat_name).values() for o in group}
    rows = [
        (i + 1, n, flat_name(n), nested_name(n), flat_name(n) != n, n in clashing)
        for i, n in enumerate(names)
    ]
    schema = ("ordinal int, original_name string, normalized string, normalized_nested string, "
              "changed boolean, collides boolean")
    return df.sparkSession.createDataFrame(rows, schema)


CATALOG_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_path", T.StringType()),
    T.StructField("normalized_path", T.StringType()),
    T.StructField("type_label", T.StringType()),
    T.StructField("spark_type", T.StringType()),
    T.StructField("nullable", T.BooleanType()),
    T.StructField("is_top_level", T.BooleanType()),
    T.StructField("is_leaf", T.BooleanType()),
])


def _holds_struct(dt: T.DataType) -> bool:
    while isinstance(dt, T.ArrayType):
        dt = dt.elementType
    return isinstance(dt, T.StructType)


def catalog_rows(schema: T.StructType, dataset: str) -> list[tuple]:
    rows: list[tuple] = []

    def visit(dt: T.DataType, path: str, norm: str, nullable: bool, top: bool):
        rows.append((dataset, len(rows) + 1, path, norm, type_label(dt), dt.simpleString(),
                     nullable, top, not _holds_struct(dt)))
        inner, suffix = dt, ""
        while isinstance(inner, T.ArrayType):
            inner, suffix = inner.elementType, suffix + "[]"
        if isinstance(inner, T.StructType):
            for f in inner.fields:
                visit(f.dataType, f"{path}{suffix}.{f.name}", f"{norm}{suffix}.{f.name}",
                      f.nullable, False)

    for f in schema.fields:
        visit(f.dataType, f.name, flat_name(f.name), f.nullable, True)
    return rows


def schema_catalog(df: DataFrame, dataset: str) -> DataFrame:
    """Every field node of ``df``'s schema as a row, depth-first in schema order."""
    return df.sparkSession.createDataFrame(catalog_rows(df.schema, dataset), CATALOG_SCHEMA)
