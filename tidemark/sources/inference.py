"""Schema inference over raw landing JSON as one grouped aggregate.

Each record is parsed to a VARIANT, split into its top-level keys with
``variant_explode``, and ``schema_of_variant_agg`` merges the value schemas
of every (group, key) with a partial aggregate, so inference for any number
of sources or batch folders is a single job.  The merged variant schema is
then written in the JSON reader's inference vocabulary:

* integers ``bigint`` (``decimal(p,0)`` beyond 64 bits), any fraction or
  NaN ``double``, text ``string``, ``boolean``;
* objects ``struct<...>`` with fields sorted by name, ``array<...>``;
* conflicting kinds, only NULLs, or only empty arrays' elements ``string``;
  objects that never hold a key are dropped.

JSON's NaN and infinities are not valid in strict parsing, so bare
occurrences are read as an ordinary double first.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import stored
from tidemark.sources import landing as L

# a fraction where a value stands; with an exponent it stays a double, also if it is whole
_FRACTION = "([:\\[,][ \\t\\r\\n]*-?[0-9]+\\.[0-9]+)(?=[ \\t\\r\\n]*[,\\]}])"
_NON_FINITE = "([:\\[,][ \\t\\r\\n]*)(?:NaN|-?Infinity)([ \\t\\r\\n]*[,\\]}])"


def _finite(text: Column) -> Column:
    once = F.regexp_replace(text, _NON_FINITE, "$10.5$2")
    held = text.contains("NaN") | text.contains("Infinity")
    return F.when(held, F.regexp_replace(once, _NON_FINITE, "$10.5$2")).otherwise(text)


@contextmanager
def _repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Variants parsed in plans built inside keep an object's last value of a repeated key."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def record_variants(unit_rows: DataFrame, *keep: str) -> DataFrame:
    """One VARIANT per JSON object of every unit that is valid JSON (type misfits included)."""
    with _repeated_keys(unit_rows.sparkSession):
        return _record_variants(unit_rows, *keep)


def _record_variants(unit_rows: DataFrame, *keep: str) -> DataFrame:
    u = unit_rows.where(F.coalesce(F.col("reason"), F.lit("")) != "malformed").select(
        *keep, _finite(L.without_mark(F.col("text"))).alias("text"))
    text = F.col("text")
    first = F.regexp_extract(text, "^[ \\t\\r\\n]*(.)", 1)
    elements = F.when(first == "[", F.from_json(text, "array<string>")).otherwise(
        F.array(F.when(F.try_parse_json(text).isNotNull(), text).otherwise(F.split(text, "\n").getItem(0))))
    return (u.select(*keep, F.explode(elements).alias("e"))
            .where(F.col("e").rlike("^[ \\t\\r\\n]*\\{"))
            # only now, as splitting an array writes its numbers anew
            .select(*keep, F.try_parse_json(F.regexp_replace("e", _FRACTION, "$1e0")).alias("v"))
            .where(F.col("v").isNotNull()))


def spark_type_text(variant_schema: Column) -> Column:
    """A merged variant schema written as the JSON reader would infer it."""
    s = variant_schema
    for pattern, repl in (
        ("DECIMAL\\((\\d+),0\\)", "decimal($1,0)"),
        ("DECIMAL\\(\\d+,\\d+\\)", "double"),
        ("\\b(?:DOUBLE|FLOAT)\\b(?!`?:)", "double"),
        ("\\b(?:VOID|VARIANT)\\b(?!`?:)", "string"),
        ("\\bOBJECT<", "struct<"),
        ("\\bARRAY<", "array<"),
        ("\\bBIGINT\\b(?!`?:)", "bigint"),
        ("\\bSTRING\\b(?!`?:)", "string"),
        ("\\bBOOLEAN\\b(?!`?:)", "boolean"),
        (": ", ":"),
        (", ", ","),
    ):
        s = F.regexp_replace(s, pattern, repl)

    def without_empty(text: Column, _: Column) -> Column:
        text = F.regexp_replace(text, "array<struct<>>", "struct<>")
        return F.regexp_replace(F.regexp_replace(text, "[^,<>:]+:struct<>,?", ""), ",>", ">")

    # dropping an object can empty the one around it, so there are as many passes as levels
    levels = 2 * F.regexp_count(s, F.lit("struct<|array<")) + 1
    return F.aggregate(F.sequence(F.lit(1), levels), s, without_empty)


def key_types(records: DataFrame, group: str, *also: Column) -> DataFrame:
    """(group, column, inferred_type) for every top-level key seen in the group's records, objects without keys too.

    Records without any key count for a NULL column. ``also`` are more aggregates over a key's records.
    """
    entries = F.col("v").try_cast("map<string,variant>")
    keys = records.select(*[c for c in records.columns if c != "v"], F.explode_outer(entries).alias("column", "value"))
    merged = keys.groupBy(group, "column").agg(F.schema_of_variant_agg("value").alias("inferred_type"), *also)
    return merged.withColumn("inferred_type", spark_type_text(F.col("inferred_type")))


def infer_top_level(types: DataFrame, group: str) -> DataFrame:
    """(group, column, inferred_type) for every top-level key of ``key_types`` that has a type."""
    typed = F.col("column").isNotNull() & (F.col("inferred_type") != "struct<>")
    return types.where(typed).select(group, "column", "inferred_type")


def infer_json_schema(landing: DataFrame) -> DataFrame:
    """Inferred top-level schema of every source's records."""
    recs = record_variants(L.units(landing), "source")
    return infer_top_level(key_types(recs, "source"), "source")


def inferred_schemas(unit_rows: DataFrame) -> dict[str, T.StructType]:
    """The record schema of every source that has records, its columns in order of name."""
    types = key_types(record_variants(unit_rows, "source"), "source")
    found = infer_top_level(types, "source").orderBy("source", "column").collect()
    schemas: dict[str, T.StructType] = {}
    for source, name, kind in found:
        schemas.setdefault(source, T.StructType()).add(name, T.DataType.fromDDL(kind))
    return schemas


def schema_drift_by_batch(landing: DataFrame) -> DataFrame:
    """Top-level keys added, removed or retyped between consecutive folders of a source.

    Folders are ordered by path within their source; folders without a
    record are skipped.  The folder list per source is small (one row per
    folder), so ordering it with a window is cheap.  Folders and their keys
    are needed several times, so they are stored, and texts are parsed once.
    """
    unit_rows = L.units(landing).withColumn("folder", L.folder_of(F.col("path")))
    recs = record_variants(unit_rows, "source", "folder")
    types = stored(key_types(recs, "folder", F.collect_set(F.struct("source")).alias("sources")), "folder-types")
    # never broadcast: type texts compress so well that their files look far too small
    per_folder = infer_top_level(types, "folder").hint("merge")
    w = Window.partitionBy("source").orderBy("folder")
    pairs = (types.select(F.inline("sources"), "folder").distinct()
             .select("source", "folder", F.lag("folder").over(w).alias("prev_folder"))
             .where(F.col("prev_folder").isNotNull()))
    return _drift(pairs, per_folder)


def _drift(pairs: DataFrame, per_folder: DataFrame) -> DataFrame:
    cur = pairs.join(per_folder.select("folder", "column", F.col("inferred_type").alias("new_type")), "folder")
    prev = pairs.join(per_folder.select(F.col("folder").alias("prev_folder"), "column",
                                        F.col("inferred_type").alias("old_type")), "prev_folder")
    j = cur.join(prev, ["source", "folder", "prev_folder", "column"], "full_outer")
    change = (F.when(F.col("old_type").isNull(), "added")
              .when(F.col("new_type").isNull(), "removed")
              .when(F.col("old_type") != F.col("new_type"), "retyped"))
    return (j.select("source", "folder", "prev_folder", "column", change.alias("change"),
                     "old_type", "new_type")
            .where(F.col("change").isNotNull()))
