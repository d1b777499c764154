"""Declarative quality rules over column names and values.

A rule file is a small configuration table (one row per rule, in file order,
it does not grow with the data).  ``rules_table`` validates it before any data
is read.  Name checks (FORMAT rules) need only the schema.  Value checks
(CONTENT rules) become conditional counts inside **one** aggregate over the
data, so a whole rule set costs one scan, however many rules and columns it
has, and no value ever reaches the driver.

Result columns are shared by every rule operator::

    rule_pos, rule_id, rule_name, rule_type, column_name,
    total_count, valid_count, validity_rate, passed, message
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import date_text, real_date
from tidemark.functions.patterns import compiles, name_has_format, pattern_problem, picks, to_java
from tidemark.functions.schema import column, is_string
from tidemark.functions.topk import top_k

RULES_SCHEMA = T.StructType([
    T.StructField("rule_pos", T.IntegerType()),
    T.StructField("rule_id", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("rule_type", T.StringType()),
    T.StructField("field_pattern", T.StringType()),
    T.StructField("match_pattern", T.StringType()),
    T.StructField("format_type", T.StringType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("problem", T.StringType()),
])

RESULT_SCHEMA = T.StructType([
    T.StructField("rule_pos", T.IntegerType()),
    T.StructField("rule_id", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("rule_type", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("valid_count", T.LongType()),
    T.StructField("validity_rate", T.DoubleType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("message", T.StringType()),
])

RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]


@dataclass(frozen=True)
class Rule:
    rule_pos: int
    rule_id: int | None
    rule_name: str | None
    source: str | None
    rule_type: str | None
    field_pattern: str | None
    match_pattern: str | None
    format_type: str
    problem: str | None

    @property
    def valid(self) -> bool:
        return self.problem is None

    def row(self) -> tuple:
        return (self.rule_pos, self.rule_id, self.rule_name, self.source, self.rule_type,
                self.field_pattern, self.match_pattern, self.format_type, self.valid, self.problem)

    def in_scope(self, source: str | None) -> bool:
        return source is None or self.source is None or self.source.lower() == source.lower()


def _problem(rule_type, field, match) -> str | None:
    if rule_type not in ("FORMAT", "CONTENT"):
        return "unknown type"
    if field is None:
        return "missing field"
    if rule_type == "CONTENT" and match is None:
        return "missing match"
    if pattern_problem(field) or (rule_type == "CONTENT" and pattern_problem(match)):
        return "bad pattern"
    return None


def load_rules(rule_file: DataFrame) -> list[Rule]:
    """Validate a rule file (columns rule_pos, ID, NAME, FIELD, SOURCE, TYPE, MATCH, FORMAT_TYPE).

    The file is configuration and is read once. Value patterns must also compile in
    Spark's regex engine, so that none can stop a scan.
    """
    rows = (rule_file.select("rule_pos", "ID", "NAME", "FIELD", "SOURCE", "TYPE", "MATCH",
                             "FORMAT_TYPE").orderBy("rule_pos").collect())

    def problem(r) -> str | None:
        found = _problem(r["TYPE"], r["FIELD"], r["MATCH"])
        if found is None and r["TYPE"] == "CONTENT" and not compiles(rule_file.sparkSession, r["MATCH"]):
            return "bad pattern"
        return found

    return [
        Rule(r["rule_pos"], r["ID"], r["NAME"], r["SOURCE"], r["TYPE"], r["FIELD"], r["MATCH"],
             r["FORMAT_TYPE"] if r["FORMAT_TYPE"] is not None else "STRING",
             problem(r))
        for r in rows
    ]


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """A JSON rule file (an object with the list ``rules``) as the table that ``load_rules`` takes.

    A missing key reads as NULL; a file without the list has no rules.
    """
    rule = "ID bigint, NAME string, FIELD string, SOURCE string, TYPE string, MATCH string, FORMAT_TYPE string"
    document = spark.read.schema(f"rules array<struct<{rule}>>").option("multiLine", True).json(path)
    return document.select(F.posexplode("rules").alias("rule_pos", "rule")).select("rule_pos", "rule.*")


def rules_frame(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    return spark.createDataFrame([r.row() for r in rules], RULES_SCHEMA)


def rules_table(rule_file: DataFrame) -> DataFrame:
    """The rule file as an ordered table with format type defaulted and problems named."""
    return rules_frame(rule_file.sparkSession, load_rules(rule_file))


def scope(rules: list[Rule], source: str | None) -> list[Rule]:
    """Rules meant for ``source`` (case-insensitive) plus rules naming no source."""
    return [r for r in rules if r.in_scope(source)]


def rule_source_scope(rule_file: DataFrame, source: str | None) -> DataFrame:
    return rules_frame(rule_file.sparkSession, scope(load_rules(rule_file), source))


# --------------------------------------------------------------------------
# Checks
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    """One (CONTENT rule, picked column) pair."""

    rule: Rule
    column_name: str
    dtype: T.DataType

    @property
    def label(self) -> str:
        return f"{self.rule.rule_pos}:{self.column_name}"

    def valid_expr(self, fmt: str = "yyyy-MM-dd") -> Column:
        """Whether a row's value is valid under the rule (never NULL)."""
        c = column(self.column_name)
        ft = self.rule.format_type
        if ft == "STRING":
            if not is_string(self.dtype):
                return F.lit(False)
            return F.coalesce(c.rlike(to_java(self.rule.match_pattern)), F.lit(False))
        if ft == "DATE":
            text = date_text(c, self.dtype, fmt)
            if text is None:
                return F.lit(False)
            return F.coalesce(text.rlike(to_java(self.rule.match_pattern)) & real_date(text, fmt),
                              F.lit(False))
        return F.lit(False)


def picked_columns(rule: Rule, schema: T.StructType) -> list[T.StructField]:
    return [f for f in schema.fields if picks(rule.field_pattern, f.name)]


def content_checks(rules: list[Rule], schema: T.StructType, date_rules: bool | None = None) -> list[Check]:
    """Checks of the valid CONTENT rules; ``date_rules`` keeps only DATE (True) or non-DATE (False)."""
    out = []
    for r in rules:
        if not r.valid or r.rule_type != "CONTENT":
            continue
        if date_rules is not None and (r.format_type == "DATE") != date_rules:
            continue
        out.extend(Check(r, f.name, f.dataType) for f in picked_columns(r, schema))
    return out


def _result_struct(check: Check, total: Column, valid: Column, min_rate: float) -> Column:
    rate = F.when(total > 0, valid.cast("double") / total.cast("double"))
    r = check.rule
    return F.struct(
        F.lit(r.rule_pos).cast("int").alias("rule_pos"),
        F.lit(r.rule_id).cast("bigint").alias("rule_id"),
        F.lit(r.rule_name).cast("string").alias("rule_name"),
        F.lit(r.rule_type).cast("string").alias("rule_type"),
        F.lit(check.column_name).alias("column_name"),
        total.cast("bigint").alias("total_count"),
        valid.cast("bigint").alias("valid_count"),
        rate.alias("validity_rate"),
        (rate >= F.lit(min_rate)).alias("passed"),
        F.lit(None).cast("string").alias("message"),
        F.lit(r.source).cast("string").alias("rule_source"),
    )


_CHECK_STRUCT = T.StructType(RESULT_SCHEMA.fields + [T.StructField("rule_source", T.StringType())])


def check_aggregates(checks: list[Check], fmt: str = "yyyy-MM-dd") -> list[Column]:
    """Row count and one conditional count per check: mergeable sums."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(c.valid_expr(fmt)).alias(f"__v{i}") for i, c in enumerate(checks)]
    return aggs


def check_rows(state: DataFrame, checks: list[Check], min_rate: float = 1.0) -> DataFrame:
    """Result rows from an aggregated check state; groups without rows give none."""
    total = F.col("__total")
    rows = [_result_struct(c, total, F.col(f"__v{i}"), min_rate) for i, c in enumerate(checks)]
    results = F.array(*rows) if rows else F.array().cast(T.ArrayType(_CHECK_STRUCT))
    key_names = [k for k in state.columns if not k.startswith("__")]
    return state.where(total > 0).select(*[F.col(k) for k in key_names], F.inline(results))


def check_counts(df: DataFrame, checks: list[Check], keys: list[Column] | None = None,
                 min_rate: float = 1.0, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Counts of every check in one aggregate (per group when ``keys`` are given).

    A table (or group) without rows gives no result rows.
    """
    aggs = check_aggregates(checks, fmt)
    state = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return check_rows(state, checks, min_rate)


def name_check_rows(rules: list[Rule], schema: T.StructType) -> list[tuple]:
    """Result rows of the valid FORMAT rules, computed from the schema alone."""
    rows = []
    for r in rules:
        if not r.valid or r.rule_type != "FORMAT":
            continue
        for f in picked_columns(r, schema):
            ok = name_has_format(f.name, r.format_type)
            msg = f"Matches '{r.format_type}' format" if ok else f"Does not match '{r.format_type}' format"
            rows.append((r.rule_pos, r.rule_id, r.rule_name, r.rule_type, f.name, None, None, None, ok, msg))
    return rows


def name_checks(spark: SparkSession, rules: list[Rule], schema: T.StructType) -> DataFrame:
    """Results of the valid FORMAT rules: one row per rule and picked column, no data read."""
    return spark.createDataFrame(name_check_rows(rules, schema), RESULT_SCHEMA)


def rule_name_format(df: DataFrame, rules: list[Rule]) -> DataFrame:
    return name_checks(df.sparkSession, rules, df.schema)


def rule_content_validity(df: DataFrame, rules: list[Rule], min_rate: float = 1.0) -> DataFrame:
    """Validity of the non-DATE CONTENT rules: matching text over all rows."""
    return check_counts(df, content_checks(rules, df.schema, date_rules=False), min_rate=min_rate).select(*RESULT_COLUMNS)


def rule_date_validity(df: DataFrame, rules: list[Rule], min_rate: float = 1.0,
                       fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Validity of DATE CONTENT rules: right shape and an existing calendar date."""
    return check_counts(df, content_checks(rules, df.schema, date_rules=True), min_rate=min_rate,
                        fmt=fmt).select(*RESULT_COLUMNS)


def rule_set(df: DataFrame, rules: list[Rule], min_rate: float = 1.0) -> DataFrame:
    """Every valid rule, in file order: name checks and value checks (one scan)."""
    values = check_counts(df, content_checks(rules, df.schema), min_rate=min_rate).select(*RESULT_COLUMNS)
    return name_checks(df.sparkSession, rules, df.schema).unionByName(values)


def rule_meta(spark: SparkSession, rules: list[Rule], key: str | None = None) -> DataFrame:
    """Position, name, pattern and validity of each rule (a configuration-sized table)."""
    return spark.createDataFrame(
        [(r.rule_pos, r.rule_name, r.field_pattern, r.valid) for r in rules],
        "rule_pos int, rule_name string, field_pattern string, valid boolean")


def verdicts(results: DataFrame, meta: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Verdict per rule of ``meta`` (per group of ``keys``) from rule results.

    ``meta`` lists the rules judged, with the group keys when grouped; a rule
    without results is Skipped, an invalid one Rejected.
    """
    keys = keys or []
    per_rule = results.groupBy(*keys, "rule_pos").agg(
        F.count(F.lit(1)).alias("columns_checked"),
        F.count_if(~F.col("passed")).alias("columns_failed"))
    joined = meta.join(per_rule, [*keys, "rule_pos"], "left")
    checked = F.coalesce(F.col("columns_checked"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("columns_failed"), F.lit(0)).cast("bigint")
    verdict = (F.when(~F.col("valid"), "Rejected").when(checked == 0, "Skipped")
               .when(failed == 0, "Passed").otherwise("Failed"))
    return joined.select(*keys, "rule_pos", "rule_name", "field_pattern",
                         checked.alias("columns_checked"), failed.alias("columns_failed"),
                         verdict.alias("verdict"))


def rule_verdict(results: DataFrame, rules: list[Rule]) -> DataFrame:
    """Passed, Failed, Skipped (nothing checked) or Rejected (invalid rule) per rule."""
    return verdicts(results, rule_meta(results.sparkSession, rules))


def validity_by_group(df: DataFrame, rules: list[Rule], key: Column, key_name: str,
                      min_rate: float = 1.0) -> DataFrame:
    """Content-rule validity per group, each group checked only with the rules scoped to it.

    One grouped aggregate over every check; a check is kept for a group when
    its rule names no source or names the group's value ignoring case.
    """
    checks = content_checks(rules, df.schema)
    out = check_counts(df, checks, keys=[key.alias(key_name)], min_rate=min_rate)
    rs = F.col("rule_source")
    return (out.where(rs.isNull() | (F.lower(rs) == F.lower(F.col(key_name))))
            .select(key_name, "rule_pos", "column_name", "total_count", "valid_count",
                    "validity_rate", "passed"))


def validity_by_group_and_day(df: DataFrame, rules: list[Rule], key: Column, key_name: str, day: Column) -> DataFrame:
    """``validity_by_group`` for every day on which a group has rows."""
    out = check_counts(df, content_checks(rules, df.schema), keys=[key.alias(key_name), day.alias("day")])
    rs = F.col("rule_source")
    return (out.where(rs.isNull() | (F.lower(rs) == F.lower(F.col(key_name))))
            .select(key_name, "day", "rule_pos", "column_name", "total_count", "valid_count", "validity_rate"))


def rule_failing_values(df: DataFrame, rules: list[Rule], k: int = 20) -> DataFrame:
    """The ``k`` most frequent invalid values of each content check on a text column.

    Each row contributes one (check, value) pair per failed check; pairs are
    counted with a partial aggregate and ranked with a skew-safe top-k.
    """
    checks = [c for c in content_checks(rules, df.schema) if is_string(c.dtype)]
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "rule_pos int, column_name string, rank int, value string, count bigint")
    pairs = F.array(*[
        F.when(~c.valid_expr(), F.struct(F.lit(i).alias("check"), column(c.column_name).alias("value")))
        for i, c in enumerate(checks)
    ])
    failed = df.select(F.explode(F.array_compact(pairs)).alias("p")).select("p.check", "p.value")
    counts = failed.groupBy("check", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k(counts, ["check"], [F.col("count").desc(), F.col("value").asc_nulls_first()], k)
    meta = df.sparkSession.createDataFrame(
        [(i, c.rule.rule_pos, c.column_name) for i, c in enumerate(checks)],
        "check int, rule_pos int, column_name string")
    return (ranked.join(meta, "check")
            .select("rule_pos", "column_name", F.col("rank").cast("int"), "value",
                    F.col("count").cast("bigint")))


def failed_checks(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows with ``failed``: the content checks that a row fails.

    Checks are listed as '<rule_pos>:<column>' sorted by rule position, then column name.
    """
    checks = sorted(content_checks(rules, df.schema), key=lambda c: (c.rule.rule_pos, c.column_name))
    failed = F.array_compact(F.array(*[F.when(~c.valid_expr(), F.lit(c.label)) for c in checks])) \
        if checks else F.array().cast("array<string>")
    return df.withColumn("failed", failed)


def write_quarantine(df: DataFrame, rules: list[Rule], folder: str) -> DataFrame:
    """Write the rows with ``failed`` and ``valid``, checked once, and return them as written.

    Rows that pass every check lie in ``<folder>/valid=true``, the quarantine in ``<folder>/valid=false``.
    """
    checked = failed_checks(df, rules).withColumn("valid", F.size("failed") == 0)
    checked.write.partitionBy("valid").parquet(folder)
    return df.sparkSession.read.schema(checked.schema).parquet(folder)
