"""Column statistics beyond the quality report.

Every operator is a single aggregate (global or grouped) over the table, or
a partial aggregate followed by a small ranking, so map-side combining keeps
hot keys cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import real_date, seconds_between, utc_date
from tidemark.functions.ranks import nearest_rank_quantiles
from tidemark.functions.schema import column, is_nested, is_numeric, is_string
from tidemark.functions.topk import top_k
from tidemark.operators import profile


def _scalar_fields(df: DataFrame, keep=None) -> list[T.StructField]:
    return [f for f in df.schema.fields
            if not is_nested(f.dataType) and (keep is None or keep(f.dataType))]


def _stack(state: DataFrame, rows: list[Column], keys: list[str] | None = None) -> DataFrame:
    keys = keys or []
    return state.select(*[F.col(k) for k in keys], F.inline(F.array(*rows)))


def approx_distinct_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimate and exact NULL count of each top-level scalar.

    Maps are left out.  ``rsd`` is the estimator's relative standard deviation.
    """
    fields = _scalar_fields(df, lambda t: not isinstance(t, T.MapType))
    aggs = []
    for i, f in enumerate(fields):
        aggs += [F.approx_count_distinct(column(f.name), rsd).alias(f"d{i}"),
                 F.count_if(column(f.name).isNull()).alias(f"n{i}")]
    state = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_path"), F.col(f"d{i}").cast("bigint").alias("approx_distinct"),
                     F.col(f"n{i}").cast("bigint").alias("exact_nulls")) for i, f in enumerate(fields)]
    return _stack(state, rows)


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_quantile_profile(df: DataFrame, qs=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each top-level numeric column (rank error about n/accuracy)."""
    fields = _scalar_fields(df, is_numeric)
    aggs = []
    for i, f in enumerate(fields):
        c = column(f.name).cast("double")
        aggs += [F.percentile_approx(c, list(qs), accuracy).alias(f"p{i}"),
                 F.count(column(f.name)).alias(f"n{i}")]
    state = df.agg(*aggs)
    rows = [
        F.struct(F.lit(f.name).alias("column_path"), F.lit(q).cast("double").alias("q"),
                 F.col(f"n{i}").cast("bigint").alias("n"),
                 F.col(f"p{i}").getItem(j).cast("double").alias("value"))
        for i, f in enumerate(fields) for j, q in enumerate(qs)
    ]
    return _stack(state, rows)


def sampled_quality_report(df: DataFrame, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """NULL fractions of top-level scalar columns over a Bernoulli row sample."""
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    out = profile.null_ratio(sample)
    return out.select("column_path", F.col("row_count").alias("sample_rows"), "null_ratio")


def top_values_per_column(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values of each top-level string column.

    Each row contributes one (column, value) pair per string column; pairs are
    counted with a partial aggregate, then ranked by count with ties broken by
    value in code-point order.
    """
    fields = _scalar_fields(df, is_string)
    if not fields:
        return df.sparkSession.createDataFrame([], "column_path string, rank int, value string, count bigint")
    pairs = F.array(*[F.struct(F.lit(i).alias("c"), column(f.name).alias("value"))
                      for i, f in enumerate(fields)])
    flat = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    counts = flat.groupBy("c", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k(counts, ["c"], [F.col("count").desc(), F.col("value").asc()], k)
    names = F.element_at(F.array(*[F.lit(f.name) for f in fields]), F.col("c") + 1)
    return ranked.select(names.alias("column_path"), F.col("rank").cast("int"), "value",
                         F.col("count").cast("bigint"))


def duplicate_record_report(df: DataFrame, source_col: str, id_col: str) -> DataFrame:
    """Exact repeats and repeated or conflicting record ids per source.

    Rows are compared on all their columns (NULL equals NULL, NaN equals
    NaN, arrays and maps by content and order) through a 128-bit
    fingerprint: two chained 64-bit xxHash values of the row's JSON text.
    The JSON text writes every NULL in place (hashing the columns directly
    would skip NULLs and confuse ``(NULL, 'x')`` with ``('x', NULL)``).
    Only (source, id, fingerprint) is shuffled, never whole rows, and every
    level is a partial aggregate.
    """
    text = F.to_json(F.struct(*[column(c) for c in df.columns]), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    variants = (df.groupBy(column(source_col).alias("source"), column(id_col).alias("id"),
                           F.xxhash64(text).alias("fp1"), F.xxhash64(F.lit(1), text).alias("fp2"))
                .agg(F.count(F.lit(1)).alias("__n")))
    per_id = variants.groupBy("source", "id").agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("variants"))
    return per_id.groupBy("source").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("variants").cast("bigint").alias("distinct_rows"),
        (F.sum("rows") - F.sum("variants")).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("id").isNotNull() & (F.col("rows") > 1)).cast("bigint").alias("repeated_ids"),
        F.count_if(F.col("id").isNotNull() & (F.col("variants") > 1)).cast("bigint").alias("conflicting_ids"),
    )


DATE_SHAPES = ("null", "empty", "iso_date", "iso_datetime", "dmy_slash", "other")


def _date_shape(c: Column) -> tuple[Column, Column]:
    iso = c.rlike("\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z")
    iso_dt = c.rlike("\\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\\z")
    dmy = c.rlike("\\A[0-9]{2}/[0-9]{2}/[0-9]{4}\\z")
    shape = (F.when(c.isNull(), "null").when(c == "", "empty").when(iso, "iso_date")
             .when(iso_dt, "iso_datetime").when(dmy, "dmy_slash").otherwise("other"))
    real = (F.when(iso, real_date(c, "yyyy-MM-dd"))
            .when(iso_dt, real_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
            .when(dmy, real_date(c, "dd/MM/yyyy"))
            .otherwise(F.lit(False)))
    return shape, real


def date_shape_profile(df: DataFrame, prefix: str = "DATE") -> DataFrame:
    """Written shapes of date-like text columns and how many are real calendar dates."""
    fields = [f for f in _scalar_fields(df, is_string) if f.name.startswith(prefix)]
    aggs, rows = [], []
    for i, f in enumerate(fields):
        shape, real = _date_shape(column(f.name))
        for j, s in enumerate(DATE_SHAPES):
            aggs += [F.count_if(shape == s).alias(f"r{i}_{j}"),
                     F.count_if((shape == s) & real).alias(f"t{i}_{j}")]
            rows.append(F.struct(F.lit(f.name).alias("column_path"), F.lit(s).alias("shape"),
                                 F.col(f"r{i}_{j}").cast("bigint").alias("rows"),
                                 F.col(f"t{i}_{j}").cast("bigint").alias("real_dates")))
    if not fields:
        return df.sparkSession.createDataFrame([], "column_path string, shape string, rows bigint, real_dates bigint")
    return _stack(df.agg(*aggs), rows).where(F.col("rows") > 0)


# --------------------------------------------------------------------------
# Landing timeliness
# --------------------------------------------------------------------------


def late_arrival_report(df: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Per source and landing day: rows, late rows, rows landed before their update."""
    lag = seconds_between(F.col("_landed_at"), F.col("date_mise_a_jour"))
    return (df.groupBy(F.col("_source").alias("source"), utc_date(F.col("_landed_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lag > lateness_days * 86400.0).alias("late_rows"),
                 F.count_if(lag < 0).alias("future_rows"),
                 F.max(F.floor(lag)).cast("bigint").alias("max_lag_seconds")))


def landing_lag_profile(df: DataFrame) -> DataFrame:
    """Landing delay per source: range, mean, and exact nearest-rank median and p95."""
    lags = df.select(F.col("_source").alias("source"),
                     seconds_between(F.col("_landed_at"), F.col("date_mise_a_jour")).alias("lag")
                     ).where(F.col("lag").isNotNull())
    basic = lags.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"), F.avg("lag").alias("mean_lag"))
    qs = nearest_rank_quantiles(lags, "source", "lag", [0.5, 0.95])
    wide = qs.groupBy("source").agg(
        F.max(F.when(F.col("q") == 0.5, F.col("lag"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.95, F.col("lag"))).alias("p95"))
    return basic.join(wide, "source").select(
        "source", F.col("n").cast("bigint"), "min_lag", "max_lag", "mean_lag", "p50", "p95")


def source_freshness(df: DataFrame) -> DataFrame:
    """Per source: rows, files, landing days, first and last landing, last update, units."""
    return df.groupBy(F.col("_source").alias("source")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_file").alias("files"),
        F.count_distinct(utc_date(F.col("_landed_at"))).alias("days"),
        F.min("_landed_at").alias("first_landed"),
        F.max("_landed_at").alias("last_landed"),
        F.max("date_mise_a_jour").alias("last_update"),
        F.count_distinct("siren").alias("units"))


def null_ratio_drift(df: DataFrame, source_col: str, time_col: str) -> DataFrame:
    """Each landing day's NULL share per source and column, beside the source's previous day."""
    measures = profile.top_scalar_measures(df.schema)
    for m in measures:
        m.metric, m.values = None, None
    keys = [column(source_col).alias("source"), utc_date(column(time_col)).alias("day")]
    state = profile.profile_state(df, measures, keys)
    daily = profile.reshape(state, measures, ["column_path", "null_ratio"], ["source", "day"])
    w = Window.partitionBy("source", "column_path").orderBy("day")
    return daily.select(
        "source", "column_path", "day", "null_ratio",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("null_ratio").over(w).alias("prev_null_ratio"),
    ).withColumn("change", F.col("null_ratio") - F.col("prev_null_ratio"))


def profile_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """NULL fraction of each top-level scalar column per UTC landing day."""
    measures = profile.top_scalar_measures(df.schema)
    for m in measures:
        m.metric, m.values = None, None
    state = profile.profile_state(df, measures, [utc_date(column(time_col)).alias("day")])
    return profile.reshape(state, measures, ["column_path", "row_count", "null_count", "null_ratio"], ["day"])
