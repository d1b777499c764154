"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.  Jobs that stage
data, keep logs or run streams write under the session's checkpoint folder
(see ``tidemark.session``) and return a DataFrame read back from what they
wrote.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_date
from tidemark.operators import companies, discovery, keys, outliers, profile, shape, stats
from tidemark.operators import rules as R
from tidemark.operators.normalize import column_name_map as _column_name_map
from tidemark.operators.normalize import normalize_columns
from tidemark.operators.normalize import normalize_nested as _normalize_nested
from tidemark.operators.normalize import schema_catalog as _schema_catalog
from tidemark.plans import current, drift, incremental, resume, staging
from tidemark.session import fresh_folder, table
from tidemark.sources.files import stage_parquet
from tidemark.sources import inference, landing, unread
from tidemark.streaming import quality as squality
from tidemark.streaming import replay, silence

RECORDS = "company_records"
LANDING = "landing_files"
RULES = "quality_rules"


def _dealt_out(df: DataFrame, *key: str) -> DataFrame:
    """The table on all cores, for jobs whose work on a row takes far longer than moving it.

    Only a small table is moved: one that is read in fewer tasks than there are cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, *key)


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Company records with top-level names normalized."""
    return normalize_columns(table(spark, folder, RECORDS))


def normalized_records(spark: SparkSession, folder: str) -> DataFrame:
    """Company records renamed by the top-level normalizer; values and nested names unchanged."""
    return records(spark, folder)


# -- profiles ---------------------------------------------------------------


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full quality report of the company records: one row per reported leaf, in schema order."""
    return profile.quality_report(records(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the table and elements at every array level: the denominators of all NULL ratios."""
    return profile.row_count(records(spark, folder))


def null_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count and share of every top-level scalar column."""
    return profile.null_ratio(records(spark, folder))


def string_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Longest value, in characters, of every top-level string column."""
    return profile.string_max_length(records(spark, folder))


def numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Range (as double and as exact text) and mean of every top-level numeric column."""
    return profile.numeric_stats(records(spark, folder))


def struct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL share and type of every scalar leaf reached through structs only."""
    return profile.struct_profile(records(spark, folder))


def array_null_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of NULL arrays for every array node, over the items of its enclosing level."""
    return profile.array_null_ratio(records(spark, folder))


def array_string_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Element counts and longest element of every array of strings."""
    return profile.array_string_profile(records(spark, folder))


def array_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Range and per-element mean over every number held in top-level numeric arrays."""
    return profile.array_numeric_profile(records(spark, folder))


def array_struct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL share of every field of structs held in arrays, over the elements."""
    return profile.array_struct_profile(records(spark, folder))


def nested_array_profile(spark: SparkSession, folder: str) -> DataFrame:
    """For arrays of arrays: NULL share of the innermost arrays and the range of their numbers."""
    return profile.nested_array_profile(records(spark, folder))


# -- schema -----------------------------------------------------------------


def schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the records' nested schema as a row: path, normalized path, labels."""
    return _schema_catalog(table(spark, folder, RECORDS), RECORDS)


def column_name_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each top-level name beside both normalized forms, flagging renames and collisions."""
    return _column_name_map(table(spark, folder, RECORDS))


# -- statistics ---------------------------------------------------------------


def profile_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """The full quality report for every landing source, in one grouped aggregate."""
    recs = records(spark, folder)
    return profile.grouped_quality_report(recs, F.col("_SOURCE"), "source")


def profile_by_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily completeness trend: NULL share of each top-level scalar per UTC landing day."""
    return stats.profile_by_day(records(spark, folder), "_LANDED_AT")


def null_ratio_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing day's NULL share per source and column beside the source's previous day."""
    return stats.null_ratio_drift(records(spark, folder), "_SOURCE", "_LANDED_AT")


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values (HyperLogLog++) and exact NULLs of every top-level scalar."""
    return stats.approx_distinct_profile(records(spark, folder))


def approx_quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of every top-level numeric column."""
    return stats.approx_quantile_profile(records(spark, folder))


def sampled_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULL shares of top-level scalars estimated from a 5% Bernoulli row sample."""
    return stats.sampled_quality_report(records(spark, folder), fraction=0.05, seed=17)


def top_values_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent values of every top-level string column."""
    return stats.top_values_per_column(records(spark, folder), k=10)


def duplicate_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: exact repeats, repeated record ids and ids whose rows differ."""
    return stats.duplicate_record_report(table(spark, folder, RECORDS), "_source", "_id")


def date_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Written shapes of the DATE* text columns and how many are real calendar dates."""
    return stats.date_shape_profile(records(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and landing day: records landed over two days after their update, or before it."""
    return stats.late_arrival_report(table(spark, folder, RECORDS), lateness_days=2)


def landing_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Landing delay per source: range, mean and exact nearest-rank median and 95th percentile."""
    return stats.landing_lag_profile(table(spark, folder, RECORDS))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: rows, files, landing days, landing span, last update and legal units."""
    return stats.source_freshness(table(spark, folder, RECORDS))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """How well each column determines each other one, and how many records break that."""
    return discovery.column_dependencies(_dealt_out(table(spark, folder, RECORDS), "_file", "_id"))


def foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose values all occur in a column of another table: how undocumented tables refer to each other."""
    names = ["customer", "supplier", "part", "orders", "lineitem", "nation", "region", "events", RECORDS, LANDING]
    return keys.foreign_keys({name: table(spark, folder, name) for name in names})


def candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest column sets that identify a row, for every table without a declared key."""
    names = ["customer", "supplier", "part", "orders", "lineitem", "nation", "region", LANDING]
    found = [keys.candidate_keys(table(spark, folder, name), name) for name in names]
    return reduce(DataFrame.unionAll, found)


def company_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Company names that are written in several ways, with the most frequent one proposed for each group."""
    return companies.name_groups(table(spark, folder, RECORDS), "nom_raison_sociale", "siren")


def outlying_records(spark: SparkSession, folder: str) -> DataFrame:
    """Company records unlike all others in their numbers, dates and sizes, with what sets each apart."""
    return outliers.outlying_records(records(spark, folder), ["_ID", "_SOURCE", "_FILE"])


def dependency_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the repaired records, and returns what differs from the value that most of a company's records give."""
    repaired = fresh_folder(spark, "repaired_records")
    return companies.majority_repairs(
        table(spark, folder, RECORDS), ["siren", "siret"],
        ["nom_raison_sociale", "activite_principale", "categorie_juridique", "date_creation"], repaired, ["_id", "_file"])


# -- shape ---------------------------------------------------------------------


def explode_array(spark: SparkSession, folder: str) -> DataFrame:
    """One row per officer of every record (NULL and empty lists give none)."""
    return shape.explode_array(table(spark, folder, RECORDS), "dirigeants", ["_id", "_file"])


def select_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """The normalized top-level columns whose names start with DATE or ANNEE."""
    return shape.select_by_pattern(records(spark, folder), "DATE|ANNEE")


# -- rules ---------------------------------------------------------------------


def _rules(spark: SparkSession, folder: str) -> list[R.Rule]:
    """The validated rule file."""
    return R.load_rules(table(spark, folder, RULES))


def rules_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rule file as an ordered table, format type defaulted, malformed rules rejected with a reason."""
    return R.rules_table(table(spark, folder, RULES))


def rule_source_scope(spark: SparkSession, folder: str) -> DataFrame:
    """The rules meant for source s03 (ignoring case) plus rules naming no source."""
    return R.rule_source_scope(table(spark, folder, RULES), "s03")


def rule_name_format(spark: SparkSession, folder: str) -> DataFrame:
    """FORMAT rules checked against the names of the columns they pick."""
    return R.rule_name_format(records(spark, folder), _rules(spark, folder))


def rule_content_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows whose value is text matching each non-DATE CONTENT rule."""
    return R.rule_content_validity(records(spark, folder), _rules(spark, folder))


def rule_date_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows whose value has each DATE rule's shape and is a real calendar date."""
    return R.rule_date_validity(records(spark, folder), _rules(spark, folder))


def rule_set(spark: SparkSession, folder: str) -> DataFrame:
    """The whole rule file run against the records: name and value checks together."""
    return R.rule_set(records(spark, folder), _rules(spark, folder))


def rule_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Passed, Failed, Skipped or Rejected per rule."""
    rules = _rules(spark, folder)
    return R.rule_verdict(R.rule_set(records(spark, folder), rules), rules)


def rule_validity_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Content-rule validity per landing source, each source checked with its own rules."""
    return R.validity_by_group(records(spark, folder), _rules(spark, folder), F.col("_SOURCE"), "source")


def rule_results_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Content-rule validity per landing source and UTC landing day, each source with its own rules."""
    return R.validity_by_group_and_day(records(spark, folder), _rules(spark, folder), F.col("_SOURCE"), "source",
                                       utc_date(F.col("_LANDED_AT")))


def suggest_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Ready content rules for the text columns whose values nearly all share one written shape."""
    return discovery.suggest_rules(records(spark, folder))


def rule_failing_values(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent failing values of each content rule and text column."""
    return R.rule_failing_values(records(spark, folder), _rules(spark, folder), k=20)


def invalid_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the clean set and the quarantine, and returns the quarantine."""
    checked = R.write_quarantine(records(spark, folder), _rules(spark, folder), fresh_folder(spark, "record_quarantine"))
    return checked.where("not valid").select("_ID", "_SOURCE", "_FILE", "failed")


# -- landing zone --------------------------------------------------------------


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    """The landing-zone objects."""
    return _dealt_out(table(spark, folder, LANDING), "file_id")


def corrupt_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every corrupt landing unit with its location and reason, for return to producers."""
    return landing.corrupt_quarantine(landing.units(_landing(spark, folder)))


def quarantine_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Corrupt landing units counted per source, landing day and reason."""
    return landing.quarantine_by_reason(landing.units(_landing(spark, folder)))


def unread_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landing units whose text goes on after the part that is read, with the records lost there."""
    return unread.unread_text_report(landing.units(_landing(spark, folder)))


def metadata_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch folder's metadata sidecar as one typed row."""
    return landing.metadata_scan(_landing(spark, folder))


def sidecar_count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch folder's sidecar claims beside what its data objects hold."""
    return landing.sidecar_count_reconcile(_landing(spark, folder))


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Objects, bytes, formats, sidecars, corrupt and re-stored objects per source and day."""
    return landing.landing_file_inventory(_landing(spark, folder))


def infer_json_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing source's top-level record schema inferred from its raw JSON."""
    return inference.infer_json_schema(_landing(spark, folder))


def schema_drift_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys added, removed or retyped between consecutive batch folders."""
    return inference.schema_drift_by_batch(_landing(spark, folder))


def landing_profile(spark: SparkSession, folder: str, source: str = "s01") -> DataFrame:
    """The quality report of one source, straight from its raw landing JSON."""
    lf = _landing(spark, folder)
    good = landing.landing_scan(lf, source).where(F.col(landing.CORRUPT).isNull()).drop(landing.CORRUPT)
    return profile.quality_report(normalize_columns(good))


def _run_id() -> str:
    """A fresh run id."""
    return "run-" + uuid.uuid4().hex[:12]


def metadata_update(spark: SparkSession, folder: str, source: str = "s01") -> DataFrame:
    """Run-log rows per batch folder of one source, appended once per run id."""
    lf = _landing(spark, folder)
    return staging.metadata_update(lf, source, _run_id(), fresh_folder(spark, "zone"))


def landing_stage(spark: SparkSession, folder: str, source: str = "s01") -> DataFrame:
    """Stage one source: quarantine corrupt units, normalize, write Parquet, log the run."""
    lf = _landing(spark, folder)
    return staging.landing_stage(lf, source, _run_id(), fresh_folder(spark, "zone"))


def quality_run(spark: SparkSession, folder: str, source: str = "s01") -> DataFrame:
    """End-to-end quality run of one source: stage, profile, check scoped rules, log."""
    lf = _landing(spark, folder)
    return staging.quality_run(lf, table(spark, folder, RULES), source, _run_id(),
                               fresh_folder(spark, "zone"))


def quality_run_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The quality run of every landing source with one parse and one run id."""
    return staging.quality_run_all_sources(_landing(spark, folder), table(spark, folder, RULES),
                                           _run_id(), fresh_folder(spark, "zone"))


def landing_stage_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental staging of all sources in landing order, resumable after any stop."""
    return resume.landing_stage_resume(_landing(spark, folder), fresh_folder(spark, "resume"),
                                       days=180)


def current_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every establishment in the landing zone, from a table that later loads keep current."""
    lf, root = _landing(spark, folder), fresh_folder(spark, "current")
    current.load(lf, root, days=180)
    return current.current_establishments(lf, root).select("SIRET", "latest._ID", "latest.DATE_MISE_A_JOUR", "records")


# -- incremental and streaming --------------------------------------------------


def incremental_profile_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Daily partial profiles folded into a running report equal to the full one."""
    return incremental.incremental_profile_merge(records(spark, folder), fresh_folder(spark, "day_states"),
                                                 "_LANDED_AT")


def _daily_counts(spark: SparkSession, folder: str, watermark_days: int) -> DataFrame:
    """Daily update counts of the records, streamed in landing order."""
    work = fresh_folder(spark, "stream_daily")
    return replay.replay(
        table(spark, folder, RECORDS), "_landed_at", 4, f"{work}/replay",
        lambda stream: squality.daily_update_counts(stream, f"{work}/out", f"{work}/chk", watermark_days))


def _streamed(spark: SparkSession, folder: str, purpose: str) -> tuple[DataFrame, str]:
    """The records' own files as a stream, in any order, and a work folder for the job."""
    schema = table(spark, folder, RECORDS).schema
    # as a pattern, the path may name a single file as well as a folder
    stream = spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{RECORDS}.{{parquet}}")
    return stream, fresh_folder(spark, purpose)


def streaming_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report kept current while the records stream in."""
    stream, work = _streamed(spark, folder, "stream_report")
    return squality.streaming_quality_report(normalize_columns(stream), f"{work}/out", f"{work}/chk")


def streaming_rule_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Content-rule validity kept current while the records stream in."""
    stream, work = _streamed(spark, folder, "stream_rules")
    return squality.streaming_rule_validity(normalize_columns(stream), _rules(spark, folder),
                                            f"{work}/out", f"{work}/chk")


def streaming_daily_update_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily update counts with a 150-day allowance, longer than any delay: nothing is dropped."""
    return _daily_counts(spark, folder, watermark_days=150)


def streaming_daily_counts_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Daily update counts with a two-day watermark: records later than that are dropped."""
    return _daily_counts(spark, folder, watermark_days=2)


def value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's numbers moved from one landing day to the next, from a kept sketch of each day."""
    state = fresh_folder(spark, "day_sketches")
    drift.write_day_sketches(records(spark, folder), state, "_SOURCE", "_LANDED_AT")
    return drift.value_drift(spark, state)


def source_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for every landing source that delivered nothing for over a week, streamed in landing order."""
    work = fresh_folder(spark, "stream_silence")
    return replay.replay(
        table(spark, folder, RECORDS).select("_source", "_landed_at"), "_landed_at", 4, f"{work}/replay",
        lambda stream: silence.silence_alerts(stream, f"{work}/out", f"{work}/chk"))


# -- scans, renames and previews --------------------------------------------------


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every landing source, with ``_corrupt_record`` for corrupt units."""
    return landing.landing_scan(_landing(spark, folder))


def normalize_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Company records renamed at every depth (upper case, non-word characters to '_')."""
    return _normalize_nested(table(spark, folder, RECORDS))


def flatten_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Company records with every struct leaf as its own column, named by its path."""
    return shape.flatten_structs(records(spark, folder))


def null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose head-office town is unknown (the town or the whole head office is NULL)."""
    return shape.null_rows(records(spark, folder), "SIEGE.commune")


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 records in landing order, values untruncated."""
    return shape.preview(records(spark, folder), 20, order=["_LANDED_AT", "_FILE", "_ID"])


def parquet_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized company records staged as Parquet (no success marker), read back."""
    out = fresh_folder(spark, "parquet_stage")
    stage_parquet(records(spark, folder), out)
    return spark.read.parquet(out)
