"""Reading the landing zone: objects, units, records, sidecars.

The landing zone is a table of stored objects (``source, path, landed_at,
size_bytes, body``), laid out as ``landing/<source>/<day>/<lot>/<name>``.
Names end ``.json`` (usually one array of records), ``.jsonl`` (one record
per line) or are ``metadata.json`` sidecars, which never hold records.

Parsing follows Spark's permissive JSON reader, expressed on the ``body``
column so that every object is parsed where it is stored:

* an object stored again under the same path counts once (its first copy);
* a *unit* is one line of a ``.jsonl`` object, or a whole other data object;
  blank units hold nothing; a leading byte-order mark is ignored;
* a unit's first JSON value is read: an array gives one record per element,
  an object gives one record, trailing text is ignored;
* a unit is corrupt when that first value is not valid JSON (``malformed``)
  or when it does not fit the record schema, e.g. text where a number,
  object or array belongs (``type_mismatch``).  A corrupt unit gives no
  record, only one row carrying its text in ``_corrupt_record``.

Everything is a row-wise projection of the landing table except the
de-duplication of re-stored paths, which shuffles only object metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import stored
from tidemark.sources.register import PROVENANCE, SIDECAR_DDL, record_schema

SIDECAR = "/metadata.json"
CORRUPT = "_corrupt_record"
MOST_BROADCAST = 4_000_000  # ids, some 40 bytes each in a task's memory

_WS = "[ \\t\\r\\n]"
# A JSON scalar at the start of a text (Python's json module also reads NaN
# and the infinities).
_JSON_SCALAR = (
    "^" + _WS + '*(?:"(?:[^"\\\\\\x00-\\x1f]|\\\\(?:["\\\\/bfnrt]|u[0-9a-fA-F]{4}))*"'
    "|-?(?:0|[1-9][0-9]*)(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    "|true|false|null|NaN|-?Infinity)"
)


def is_sidecar(path: Column) -> Column:
    return path.endswith(SIDECAR)


def path_segment(path: Column, i: int) -> Column:
    """The ``i``-th '/'-separated segment of a path (1-based)."""
    return F.split_part(path, F.lit("/"), F.lit(i))


def folder_of(path: Column) -> Column:
    """The object's folder: its path without the file name."""
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def first_copies(landing: DataFrame) -> DataFrame:
    """Landing objects with every re-stored path kept once, at its first landing.

    The ids of later copies are found from the object metadata (path, landed_at, file_id)
    and stored. Up to ``MOST_BROADCAST`` of them are sent to every task, so the objects'
    texts stay where they are read; only beyond that are objects and ids joined by a shuffle.
    """
    ranked = (landing.select("path", "landed_at", "file_id")
              .groupBy("path")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct("landed_at", "file_id")).alias("first"))
              .where(F.col("copies") > 1))
    later = stored(landing.select("path", "file_id").join(ranked, "path")
                   .where(F.col("file_id") != F.col("first.file_id"))
                   .select("file_id"), "later-copies")
    if later.count() <= MOST_BROADCAST:
        later = F.broadcast(later)
    return landing.join(later, "file_id", "left_anti").select(landing.columns)


def data_objects(landing: DataFrame, source: str | None = None) -> DataFrame:
    objs = landing.where(~is_sidecar(F.col("path")))
    if source is not None:
        objs = objs.where(F.col("source") == F.lit(source))
    return first_copies(objs)


def without_mark(text: Column) -> Column:
    """The text without a leading byte-order mark."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def _record_with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def units(landing: DataFrame, schema: T.StructType | None = None,
          source: str | None = None) -> DataFrame:
    """One row per non-blank unit of every data object.

    Columns: ``source, path, line, landed_at, text, records, reason`` where
    ``records`` holds the unit's parsed records (NULL when corrupt) and
    ``reason`` is NULL, 'malformed' or 'type_mismatch'.
    """
    schema = schema or record_schema()
    checked = _record_with_corrupt(schema)
    objs = data_objects(landing, source).select("source", "path", "landed_at", "body")
    jsonl = F.col("path").endswith(".jsonl")
    # A text loses its line end here, once: what a later column does, every condition on that column repeats.
    texts = F.when(jsonl, F.split("body", "\r?\n|\r\\z")).otherwise(
        F.array(F.regexp_replace("body", "(?:\r\n|\r|\n)\\z", "")))
    exploded = objs.select("source", "path", "landed_at", jsonl.alias("jsonl"), F.posexplode(texts).alias("pos", "text"))
    base = exploded.select(
        "source", "path",
        F.when(F.col("jsonl"), (F.col("pos") + 1).cast("int")).alias("line"),
        "landed_at", "text", without_mark(F.col("text")).alias("u"),
    ).where(~F.col("u").rlike("^" + _WS + "*$"))

    first = F.regexp_extract(F.col("u"), "^" + _WS + "*(.)", 1)
    # Array units: values from a typed parse, fit checked record by record.
    raw = F.from_json(F.col("u"), T.ArrayType(T.StringType()))
    typed_array = F.from_json(F.col("u"), T.ArrayType(schema))
    array_misfit = F.exists(
        raw, lambda r: F.from_json(r, checked, {"columnNameOfCorruptRecord": CORRUPT})
        .getField(CORRUPT).isNotNull())
    # Object units: one record, with Spark's own corrupt-record flag.
    obj = F.from_json(F.col("u"), checked, {"columnNameOfCorruptRecord": CORRUPT})
    obj_valid_json = F.from_json(F.col("u"), T.MapType(T.StringType(), T.StringType())).isNotNull()
    scalar_ok = F.col("u").rlike(_JSON_SCALAR)

    reason = (
        F.when(first == "[", F.when(raw.isNull(), "malformed")
               .when(array_misfit | F.exists(raw, lambda r: r.isNull()), "type_mismatch"))
        .when(first == "{", F.when(~obj_valid_json, "malformed")
              .when(obj.getField(CORRUPT).isNotNull(), "type_mismatch"))
        .when(scalar_ok, "type_mismatch")
        .otherwise("malformed")
    )
    record_fields = [f.name for f in schema.fields]
    one = F.struct(*[obj.getField(n).alias(n) for n in record_fields])
    records = (F.when(reason.isNotNull(), F.lit(None))
               .when(first == "[", typed_array)
               .otherwise(F.array(one)))
    return base.select("source", "path", "line", "landed_at", "text",
                       records.alias("records"), reason.alias("reason"))


def typed_records(text: Column, schema: T.StructType) -> Column:
    """The records of a good unit's text as an array of ``schema``."""
    u = without_mark(text)
    return (F.when(F.regexp_extract(u, "^" + _WS + "*(.)", 1) == "[", F.from_json(u, T.ArrayType(schema)))
            .otherwise(F.array(F.from_json(u, schema))))


def quarantine_by_reason(unit_rows: DataFrame) -> DataFrame:
    """Corrupt units and the objects holding them, per source, landing day and reason."""
    day = path_segment(F.col("path"), 3).try_cast("date")
    return (unit_rows.where(F.col("reason").isNotNull()).groupBy("source", day.alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("units"), F.countDistinct("path").alias("files")))


def scan_units(unit_rows: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Records of parsed units, as a permissive JSON read returns them.

    One row per good record (``_corrupt_record`` NULL) and one per corrupt
    unit (record fields NULL, ``_corrupt_record`` its text), with provenance
    ``_source``, ``_file`` and ``_landed_at``.  Both kinds come out of one
    generator over the units, so the landing objects are read and parsed
    once.
    """
    schema = schema or record_schema()
    names = [f.name for f in schema.fields]
    prov = [F.col("source").alias(PROVENANCE[0]), F.col("path").alias(PROVENANCE[1]),
            F.col("landed_at").alias(PROVENANCE[2])]
    corrupt = F.col("reason").isNotNull()
    rows = F.when(corrupt, F.array(F.lit(None).cast(T.StructType(schema.fields)))).otherwise(F.col("records"))
    return (unit_rows.select(*prov, F.when(corrupt, F.col("text")).alias(CORRUPT), F.explode(rows).alias("r"))
            .select(*[F.col("r").getField(n).alias(n) for n in names], *PROVENANCE, CORRUPT))


def landing_scan(landing: DataFrame, source: str | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Every record of one source's (or every source's) landing objects."""
    return scan_units(units(landing, schema, source), schema)


def corrupt_quarantine(unit_rows: DataFrame) -> DataFrame:
    """Corrupt units with their location and reason, for return to producers."""
    return (unit_rows.where(F.col("reason").isNotNull())
            .select("source", "path", "line", "reason", "text"))


# --------------------------------------------------------------------------
# Sidecars
# --------------------------------------------------------------------------


def metadata_scan(landing: DataFrame) -> DataFrame:
    """Every batch folder's sidecar as one typed row (all NULL when unreadable)."""
    side = first_copies(landing.where(is_sidecar(F.col("path"))))
    parsed = F.from_json(F.regexp_replace("body", "^﻿", ""), SIDECAR_DDL)
    p = side.select("path", parsed.alias("m"))
    return p.select(
        F.expr(f"substring(path, 1, length(path) - {len(SIDECAR)})").alias("folder"),
        path_segment(F.col("path"), 2).alias("folder_source"),
        F.col("m.source").alias("source"),
        F.col("m.batch").alias("batch"),
        F.col("m.producer").alias("producer"),
        F.col("m.schema_version").alias("schema_version"),
        F.col("m.declared_count").try_cast("bigint").alias("declared_count"),
        F.try_to_timestamp(F.col("m.delivered_at")).alias("delivered_at"),
        F.col("m.contact").alias("contact"),
        F.col("m.notes").alias("notes"),
    )


def folder_counts(unit_rows: DataFrame) -> DataFrame:
    """Good records and corrupt units per batch folder."""
    return (unit_rows.groupBy(folder_of(F.col("path")).alias("folder"))
            .agg(F.first("source").alias("source"),
                 F.sum(F.coalesce(F.array_size("records"), F.lit(0))).cast("bigint").alias("record_count"),
                 F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("corrupt_count")))


def sidecar_count_reconcile(landing: DataFrame, source: str | None = None,
                            unit_rows: DataFrame | None = None) -> DataFrame:
    """Each batch folder's sidecar claims beside what its data objects hold.

    Folders are those holding data objects or a sidecar (of ``source`` only
    when given); ``unit_rows`` reuses units already parsed for that scope.
    """
    if source is not None:
        landing = landing.where(F.col("source") == F.lit(source))
    counts = folder_counts(unit_rows if unit_rows is not None else units(landing))
    side = metadata_scan(landing).select("folder", "folder_source", "declared_count",
                                         F.col("source").alias("sidecar_source"))
    folders = (landing.select(folder_of(F.col("path")).alias("folder"),
                              path_segment(F.col("path"), 2).alias("folder_source"))
               .distinct())
    j = folders.join(counts.drop("source"), "folder", "left").join(side.drop("folder_source"), "folder", "left")
    rc = F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint")
    return j.select(
        "folder", F.col("folder_source").alias("source"), rc.alias("record_count"),
        F.coalesce(F.col("corrupt_count"), F.lit(0)).cast("bigint").alias("corrupt_count"),
        "declared_count", "sidecar_source",
        F.when(F.col("sidecar_source").isNotNull(),
               F.lower(F.col("sidecar_source")) == F.lower(F.col("folder_source"))).alias("source_matches"),
        (F.col("declared_count") == rc).alias("count_matches"),
    )


def landing_file_inventory(landing: DataFrame) -> DataFrame:
    """Objects, bytes, formats, sidecars, re-stored and corrupt objects per source and day."""
    corrupt_paths = (units(landing).where(F.col("reason").isNotNull())
                     .select("path").distinct().withColumn("corrupt", F.lit(True)))
    per_path = (landing.groupBy("source", "path")
                .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes")))
    p = per_path.join(corrupt_paths, "path", "left")
    path = F.col("path")
    side = is_sidecar(path)
    data = ~side
    return (p.groupBy("source", path_segment(path, 3).try_cast("date").alias("day"))
            .agg(F.sum("objects").cast("bigint").alias("objects"),
                 F.sum("bytes").cast("bigint").alias("bytes"),
                 F.count_if(data & path.endswith(".json")).cast("bigint").alias("json_files"),
                 F.count_if(data & path.endswith(".jsonl")).cast("bigint").alias("jsonl_files"),
                 F.count_if(side).cast("bigint").alias("sidecars"),
                 F.count_if(F.col("objects") > 1).cast("bigint").alias("restored"),
                 F.count_if(data & F.coalesce(F.col("corrupt"), F.lit(False))).cast("bigint")
                 .alias("corrupt_files")))
