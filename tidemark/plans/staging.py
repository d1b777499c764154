"""End-to-end runs over the landing zone: stage, profile, validate, log.

Output layout under a root folder (any Hadoop URI)::

    staging/<source>/<run_id>/    good records, Parquet, no success marker
    quarantine/                   corrupt units with path, line and reason
    run_log/                      one row per batch folder and run
    quality_report/  rule_results/  rule_verdicts/

All but the staged records are tables over all sources and runs, read with ``output``.

A run takes any set of sources. Their landing objects are parsed once into a written
table, so a lost executor costs no second parse, and every output is written straight to
its place from there. Reports are grouped aggregates keyed by source, so a source holding
a third of the records is combined map-side like any other. A run id is used once: a run
whose staging folder or log rows exist fails before writing anything. Rule failures never
block staging.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import profile
from tidemark.operators import rules as R
from tidemark.operators.normalize import normalize_columns
from tidemark.session import fresh_folder
from tidemark.sources import landing as L
from tidemark.sources.files import file_objects, path_exists, read_batches, stage_parquet, write_batch
from tidemark.sources.inference import inferred_schemas
from tidemark.sources.register import PROVENANCE

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("corrupt_count", T.LongType()),
    T.StructField("declared_count", T.LongType()),
    T.StructField("matches", T.BooleanType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

STAGE_RESULT = ("source string, run_id string, record_count bigint, corrupt_count bigint, "
                "files_read bigint, folders bigint")
QUALITY_RESULT = ("source string, run_id string, record_count bigint, corrupt_count bigint, "
                  "leaves bigint, rules_passed bigint, rules_failed bigint, rules_skipped bigint, "
                  "rules_rejected bigint")

WRITES_AT_ONCE = 8
STAGED_PROVENANCE = {name.upper() for name in PROVENANCE}
ANY_RECORD = T.StructType().add("_", "string")  # tells objects from other values, whatever they hold


def staging_folder(root: str, source: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/staging/{source}/{run_id}"


def output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables above over all sources and runs; only the run log can be read before any run."""
    schema = RUN_LOG_SCHEMA if name == "run_log" else None
    return read_batches(spark, root.rstrip("/"), name, schema).drop("batch")


def _check_unused(spark: SparkSession, root: str, sources: list[str], run_id: str) -> None:
    """Fail when the run id already staged or logged any of ``sources``."""
    logged = output(spark, root, "run_log").where((F.col("run_id") == run_id) & F.col("source").isin(sources))
    if any(path_exists(spark, staging_folder(root, s, run_id)) for s in sources) or not logged.isEmpty():
        raise ValueError(f"run id {run_id!r} was already used")


def landing_sources(landing: DataFrame) -> list[str]:
    """Source folders present in the landing zone."""
    return [r[0] for r in landing.select("source").distinct().orderBy("source").collect()]


def in_sources(landing: DataFrame, sources: list[str]) -> DataFrame:
    """The objects of ``sources``; the scan skips all others."""
    return landing.where(F.col("source").isin(sources))


def _log_rows(scope: DataFrame, unit_rows: DataFrame, run_id: str, app_id: str) -> DataFrame:
    rec = L.sidecar_count_reconcile(scope, None, unit_rows)
    return rec.select(
        "source", "folder", F.lit(run_id).alias("run_id"),
        "record_count", "corrupt_count", "declared_count",
        F.col("count_matches").alias("matches"),
        F.lit(app_id).alias("app_id"),
        F.current_timestamp().alias("processed_at"),
    )


def metadata_update(landing: DataFrame, source: str, run_id: str, root: str) -> DataFrame:
    """Append one run-log row per batch folder of ``source``; idempotent per run id.

    Landing objects, sidecars included, are never rewritten.  Returns the
    log rows of this source and run.
    """
    spark = landing.sparkSession

    def mine() -> DataFrame:
        return output(spark, root, "run_log").where((F.col("source") == source) & (F.col("run_id") == run_id))

    if mine().isEmpty():
        scope = in_sources(landing, [source])
        rows = _log_rows(scope, L.units(scope), run_id, spark.sparkContext.applicationId)
        write_batch({"run_log": rows}, root.rstrip("/"))
    return mine()


def parsed_units(landing: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """The landing objects' units, parsed once and written by source; hot sources get more files."""
    spark = landing.sparkSession
    folder = fresh_folder(spark, "units")
    units = L.units(landing, schema)
    units.hint("rebalance", "source").write.partitionBy("source").parquet(folder)
    return spark.read.schema(units.schema).parquet(folder).select(units.columns)


def good_records(unit_rows: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """The normalized records of all units that are not corrupt."""
    return normalize_columns(L.scan_units(unit_rows.where(F.col("reason").isNull()), schema).drop(L.CORRUPT))


def _stage_each(records: dict[str, DataFrame], run_id: str, root: str) -> None:
    """Write every source's records to its own folder, some at a time: most sources are too small for all cores."""
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        for _ in pool.map(lambda source: stage_parquet(records[source], staging_folder(root, source, run_id)), records):
            pass


def stage_sources(landing: DataFrame, sources: list[str], run_id: str, root: str,
                  schema: T.StructType | None = None) -> DataFrame:
    """Stage, quarantine and log every source of ``sources`` with one parse; one row per source.

    ``schema`` describes the landed records, company records by default.
    Columns: source, run_id, record_count, corrupt_count, files_read, folders.
    """
    spark = landing.sparkSession
    _check_unused(spark, root, sources, run_id)
    scope = in_sources(landing, sources)
    unit_rows = parsed_units(scope, schema)
    _stage_each({s: good_records(unit_rows.where(F.col("source") == s), schema) for s in sources}, run_id, root)
    return _logged(scope, unit_rows, sources, run_id, root)


def _logged(scope: DataFrame, unit_rows: DataFrame, sources: list[str], run_id: str, root: str) -> DataFrame:
    """Write the quarantine and the run log of staged sources, and return the run's row for each source."""
    spark = scope.sparkSession
    write_batch({
        "quarantine": L.corrupt_quarantine(unit_rows).withColumn("run_id", F.lit(run_id)),
        "run_log": _log_rows(scope, unit_rows, run_id, spark.sparkContext.applicationId),
    }, root.rstrip("/"))
    logged = (output(spark, root, "run_log").where((F.col("run_id") == run_id) & F.col("source").isin(sources))
              .groupBy("source").agg(F.sum("record_count").alias("record_count"),
                                     F.sum("corrupt_count").alias("corrupt_count"),
                                     F.count(F.lit(1)).alias("folders")))
    # Distinct data paths (keeping only first copies does not change their number).
    files = (scope.where(~L.is_sidecar(F.col("path"))).groupBy("source")
             .agg(F.count_distinct("path").alias("files_read")))
    wanted = spark.createDataFrame([(s,) for s in sources], "source string")
    rows = (wanted.join(logged, "source", "left").join(files, "source", "left")
            .select("source", F.lit(run_id).alias("run_id"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("record_count", "corrupt_count", "files_read", "folders")])
            .orderBy("source").collect())
    return spark.createDataFrame(rows, STAGE_RESULT)


def landing_stage(landing: DataFrame, source: str, run_id: str, root: str,
                  schema: T.StructType | None = None) -> DataFrame:
    """Stage one source: parse, quarantine corrupt units, normalize, write Parquet, log."""
    return stage_sources(landing, [source], run_id, root, schema)


def _reports(spark: SparkSession, rules: list[R.Rule], groups: list[tuple[list[str], T.StructType | None]],
             run_id: str, root: str, min_rate: float) -> DataFrame:
    """Quality report, scoped rule results and verdicts of every staged source.

    A group names sources that were staged with the same columns, and those of the columns
    to report on (all when None). Without columns nothing was staged, and every valid rule
    is skipped. Returns per source the leaf count and the verdict counts.
    """
    run = F.lit(run_id).alias("run_id")
    reports, results, leaves = [], [], []
    for sources, schema in groups:
        if schema is not None and not schema.fields:
            leaves += [(s, 0) for s in sources]
            continue
        staged = spark.read.parquet(*[staging_folder(root, s, run_id) for s in sources])
        schema = schema or staged.schema
        measures = profile.report_measures(schema)
        leaves += [(s, len(measures)) for s in sources]
        reports.append(_source_reports(staged, measures, sources))
        results.append(_source_results(staged, schema, rules, sources, min_rate))

    sources = [s for s, _ in leaves]
    meta = spark.createDataFrame(
        [(s, r.rule_pos, r.rule_name, r.field_pattern, r.valid) for s in sources for r in R.scope(rules, s)],
        "source string, rule_pos int, rule_name string, field_pattern string, valid boolean")

    def written(name: str) -> DataFrame:
        return output(spark, root, name).where((F.col("run_id") == run_id) & F.col("source").isin(sources))

    if reports:
        write_batch({"quality_report": reduce(DataFrame.unionByName, reports).select("*", run),
                     "rule_results": reduce(DataFrame.unionByName, results).select("*", run)}, root.rstrip("/"))
        checked = written("rule_results")
    else:
        checked = spark.createDataFrame([], "source string, rule_pos int, passed boolean")
    write_batch({"rule_verdicts": R.verdicts(checked, meta, ["source"]).select("*", run)}, root.rstrip("/"))
    counts = written("rule_verdicts").groupBy("source").agg(*[
        F.count_if(F.col("verdict") == v).cast("bigint").alias(c)
        for c, v in (("rules_passed", "Passed"), ("rules_failed", "Failed"),
                     ("rules_skipped", "Skipped"), ("rules_rejected", "Rejected"))])
    return (spark.createDataFrame(leaves, "source string, leaves bigint").join(counts, "source", "left")
            .select("source", "leaves", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                          ("rules_passed", "rules_failed", "rules_skipped", "rules_rejected")]))


def _source_reports(staged: DataFrame, measures: list, sources: list[str]) -> DataFrame:
    """One grouped profile; a source without records gets the empty-table report."""
    wanted = staged.sparkSession.createDataFrame([(s,) for s in sources], "source string")
    state = profile.profile_state(staged, measures, [F.col("_SOURCE").alias("source")])
    return profile.reshape(wanted.join(state, "source", "left"), measures, profile.REPORT_COLUMNS, ["source"])


def _source_results(staged: DataFrame, schema: T.StructType, rules: list[R.Rule], sources: list[str],
                    min_rate: float) -> DataFrame:
    """Name checks need only the schema; value checks are one grouped aggregate."""
    name_rows = staged.sparkSession.createDataFrame(
        [row + (s,) for s in sources for row in R.name_check_rows(R.scope(rules, s), schema)],
        T.StructType(R.RESULT_SCHEMA.fields + [T.StructField("source", T.StringType())]))
    values = R.check_counts(staged, R.content_checks(rules, schema), keys=[F.col("_SOURCE").alias("source")],
                            min_rate=min_rate)
    rs = F.col("rule_source")
    values = values.where(rs.isNull() | (F.lower(rs) == F.lower(F.col("source"))))
    return name_rows.unionByName(values.select("source", *R.RESULT_COLUMNS))


def quality_runs(landing: DataFrame, rule_file: DataFrame, sources: list[str], run_id: str,
                 root: str, min_rate: float = 1.0, schema: T.StructType | None = None) -> DataFrame:
    """Stage ``sources`` and write each one's report, scoped rule results and verdicts.

    Rules are validated before any data is read.  The staged records are
    profiled from the written stage, so each report describes exactly what
    was staged.  One result row per source.
    """
    spark = landing.sparkSession
    rules = R.load_rules(rule_file)
    staged = stage_sources(landing, sources, run_id, root, schema)
    q = _reports(spark, rules, [(sources, None)], run_id, root, min_rate)
    rows = (staged.join(q, "source")
            .select("source", "run_id", "record_count", "corrupt_count", "leaves", "rules_passed",
                    "rules_failed", "rules_skipped", "rules_rejected")
            .orderBy("source").collect())
    return spark.createDataFrame(rows, QUALITY_RESULT)


def quality_run(landing: DataFrame, rule_file: DataFrame, source: str, run_id: str, root: str,
                min_rate: float = 1.0, schema: T.StructType | None = None) -> DataFrame:
    """The quality run of one landing source."""
    return quality_runs(landing, rule_file, [source], run_id, root, min_rate, schema)


def quality_run_all_sources(landing: DataFrame, rule_file: DataFrame, run_id: str, root: str,
                            min_rate: float = 1.0, schema: T.StructType | None = None) -> DataFrame:
    """The quality run of every source folder of the landing zone, parsing it once."""
    return quality_runs(landing, rule_file, landing_sources(landing), run_id, root, min_rate, schema)


def quality_run_folder(spark: SparkSession, folder: str, rule_file: str, run_id: str, root: str,
                       min_rate: float = 1.0) -> DataFrame:
    """The quality run of a folder of raw files whose schema nobody gives.

    ``folder`` holds a folder of JSON files for each source (see ``file_objects``), and
    ``rule_file`` is a JSON rule file. Column types are inferred for each source from all of
    its records, so records of differing types are good ones; only text that isn't an object
    or an array of objects is corrupt. Sources with equal columns are reported on together.
    Reports leave out where a record came from (_SOURCE, _FILE, _LANDED_AT), which is staged.

    One row per source, as from ``quality_run``, with its number of columns. A source without
    records has no columns, and nothing is staged for it.
    """
    rules = R.load_rules(R.read_rule_file(spark, rule_file))
    objects = file_objects(spark, folder)
    sources = landing_sources(objects)
    _check_unused(spark, root, sources, run_id)
    unit_rows = parsed_units(objects, ANY_RECORD)
    schemas = dict.fromkeys(sources, T.StructType()) | inferred_schemas(unit_rows)

    def good(source: str) -> DataFrame:
        own = unit_rows.where(F.col("source") == source)
        return good_records(own.withColumn("records", L.typed_records(F.col("text"), schemas[source])), schemas[source])

    records = {s: good(s) for s in sources if schemas[s].fields}
    _stage_each(records, run_id, root)
    staged = _logged(objects, unit_rows, sources, run_id, root)

    groups: dict[str, tuple[list[str], T.StructType]] = {}
    for source in sources:
        columns = [f for f in records[source].schema if f.name not in STAGED_PROVENANCE] if source in records else []
        groups.setdefault(schemas[source].json(), ([], T.StructType(columns)))[0].append(source)
    counts = spark.createDataFrame([(s, len(schemas[s].fields)) for s in sources], "source string, column_count bigint")
    names = [f.name for f in T.StructType.fromDDL(QUALITY_RESULT)]
    q = _reports(spark, rules, list(groups.values()), run_id, root, min_rate)
    rows = staged.join(counts, "source").join(q, "source").select(*names[:4], "column_count", *names[4:]).orderBy("source")
    return spark.createDataFrame(rows.collect(), rows.schema)
