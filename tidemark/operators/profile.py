"""The profiler: null ratios, lengths and ranges of every leaf, in one scan.

A profile is a list of *measures*.  Each measure names a schema node (its
path, type label and array depth), the level whose items and NULLs it counts,
and optionally the values it takes statistics over.  All measures of a profile
become the aggregate expressions of **one** ``agg`` (or ``groupBy().agg``), so
a whole report costs a single scan with partial (map-side) aggregation, and
only one row per group ever leaves the executors.

The aggregates form a mergeable *state* per measure:

====  ===============================  =========
rc    items counted (the denominator)  sum
nc    NULL items                       sum
ml    longest string value             max
mn    smallest value, own type         min
mx    largest value, own type          max
vs    sum of values as double          sum
vc    non-NULL values                  sum
ec    elements of an array node        sum
en    NULL elements of an array node   sum
====  ===============================  =========

States of disjoint row sets merge with the same functions, which is what the
by-day, incremental and streaming profiles rely on.  ``finalize`` turns a
state into ratios and means (ratios are 0.0 when nothing was counted, means
NULL when there was no value).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.schema import (
    ArraySite,
    Level,
    Node,
    innermost,
    is_nested,
    is_numeric,
    is_string,
    type_label,
    walk,
)

_MERGE = {
    "rc": "sum", "nc": "sum", "ml": "max", "mn": "min", "mx": "max",
    "vs": "sum", "vc": "sum", "ec": "sum", "en": "sum",
}


@dataclass
class Measure:
    path: str
    label: str
    array_depth: int
    counted: Level  # items and NULLs counted
    values: Level | None = None  # values that statistics are taken over
    metric: str | None = None  # 'string', 'numeric' or None
    value_type: T.DataType | None = None
    element_counts: bool = False  # also count the elements of ``values``

    def fields(self) -> list[str]:
        out = ["rc", "nc"]
        if self.metric == "string":
            out.append("ml")
        elif self.metric == "numeric":
            out += ["mn", "mx", "vs", "vc"]
        if self.element_counts:
            out += ["ec", "en"]
        return out

    def contribution(self, name: str) -> str:
        """Per-row contribution to one state field, as SQL text."""
        v = self.values
        return {
            "rc": lambda: self.counted.item_count(),
            "nc": lambda: self.counted.null_count(),
            "ml": lambda: v.max_length(),
            "mn": lambda: v.minimum(),
            "mx": lambda: v.maximum(),
            "vs": lambda: v.value_sum(),
            "vc": lambda: v.value_count(),
            "ec": lambda: v.item_count(),
            "en": lambda: v.null_count(),
        }[name]()


def _metric_of(dt: T.DataType) -> str | None:
    if is_string(dt):
        return "string"
    if is_numeric(dt):
        return "numeric"
    return None


def _state_name(i: int, f: str) -> str:
    return f"m{i}_{f}"


# --------------------------------------------------------------------------
# Measure sets
# --------------------------------------------------------------------------


def report_measures(schema: T.StructType) -> list[Measure]:
    """Measures of the full quality report, depth-first in schema order.

    Reported: top-level scalars (with length or range statistics), struct
    leaves, fields of structs held in arrays, each array of scalars once
    (its NULL arrays over the enclosing level, statistics over its elements)
    and each array of arrays once, at its innermost arrays.  Structs, arrays
    of structs and outer arrays get no row.
    """
    out: list[Measure] = []
    for kind, item in walk(schema):
        if kind == "field":
            node: Node = item
            if is_nested(node.dtype):
                continue
            if node.top_level:
                metric = _metric_of(node.dtype)
                out.append(Measure(node.path, type_label(node.dtype), 0, node.level,
                                   node.level if metric else None, metric, node.dtype))
            else:
                out.append(Measure(node.path, type_label(node.dtype), node.level.depth, node.level))
        else:
            site: ArraySite = item
            et = site.dtype.elementType
            if is_nested(et):
                continue
            metric = _metric_of(et)
            out.append(Measure(site.path, type_label(et), site.elements.depth, site.holder,
                               site.elements if metric else None, metric, et))
    return out


def top_scalar_measures(schema: T.StructType, want=None) -> list[Measure]:
    """One measure per top-level column that is neither a struct nor an array."""
    out = []
    for f in schema.fields:
        if is_nested(f.dataType) or (want is not None and not want(f.dataType)):
            continue
        lvl = Level("`" + f.name.replace("`", "``") + "`", 0)
        metric = _metric_of(f.dataType)
        out.append(Measure(f.name, type_label(f.dataType), 0, lvl, lvl if metric else None,
                           metric, f.dataType))
    return out


# --------------------------------------------------------------------------
# State: aggregate, merge, finalize
# --------------------------------------------------------------------------


def state_aggregates(measures: list[Measure]) -> list[Column]:
    return [
        F.expr(f"{_MERGE[f]}({m.contribution(f)}) AS {_state_name(i, f)}")
        for i, m in enumerate(measures)
        for f in m.fields()
    ]


def profile_state(df: DataFrame, measures: list[Measure], keys: list[Column] | None = None) -> DataFrame:
    """One state row per group (or one row overall): a single scan of ``df``."""
    aggs = state_aggregates(measures)
    if keys:
        return df.groupBy(*keys).agg(*aggs)
    return df.agg(*aggs)


def merge_states(states: DataFrame, measures: list[Measure], keys: list[str] | None = None) -> DataFrame:
    """Fold state rows of disjoint row sets into one state per group."""
    aggs = [
        F.expr(f"{_MERGE[f]}({_state_name(i, f)}) AS {_state_name(i, f)}")
        for i, m in enumerate(measures)
        for f in m.fields()
    ]
    if keys:
        return states.groupBy(*keys).agg(*aggs)
    return states.agg(*aggs)


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _state_sql(i: int, m: Measure, f: str, zero: bool = False) -> str:
    if f in m.fields():
        name = _state_name(i, f)
        return f"coalesce({name}, 0L)" if zero else name
    return "0L" if zero else "NULL"


def finalize_sql(i: int, m: Measure) -> dict[str, str]:
    """Final metrics of measure ``i`` as SQL expressions over its state columns.

    The reshaping is written as SQL text so that a report of any width is
    planned from one parsed expression rather than thousands of small
    ``Column`` calls.
    """
    rc = _state_sql(i, m, "rc", zero=True)
    nc = _state_sql(i, m, "nc", zero=True)
    vc = _state_sql(i, m, "vc", zero=True)
    mn, mx, vs = _state_sql(i, m, "mn"), _state_sql(i, m, "mx"), _state_sql(i, m, "vs")
    return {
        "ordinal": str(i + 1),
        "column_path": sql_string(m.path),
        "type_label": sql_string(m.label),
        "array_depth": str(m.array_depth),
        "row_count": rc,
        "null_count": nc,
        "null_ratio": f"CASE WHEN {rc} > 0 THEN CAST({nc} AS DOUBLE) / CAST({rc} AS DOUBLE) ELSE 0.0D END",
        "max_length": _state_sql(i, m, "ml"),
        "min_value": mn,
        "max_value": mx,
        "mean_value": f"CASE WHEN {vc} > 0 THEN {vs} / CAST({vc} AS DOUBLE) END",
        "min_exact": mn,
        "max_exact": mx,
        "value_count": vc,
        "element_count": _state_sql(i, m, "ec", zero=True),
        "null_element_count": _state_sql(i, m, "en", zero=True),
    }


def reshape(state: DataFrame, measures: list[Measure], columns: list[str],
            keys: list[str] | None = None) -> DataFrame:
    """One output row per measure (per group), with the requested columns."""
    keys = keys or []
    if not measures:
        schema = T.StructType([state.schema[k] for k in keys] + [
            T.StructField(c, _FINAL_TYPES[c]) for c in columns])
        return state.sparkSession.createDataFrame([], schema)
    rows = []
    for i, m in enumerate(measures):
        fin = finalize_sql(i, m)
        parts = ", ".join(
            f"{sql_string(c)}, CAST({fin[c]} AS {_FINAL_TYPES[c].simpleString()})" for c in columns)
        rows.append(f"named_struct({parts})")
    key_cols = ["`" + k.replace("`", "``") + "`" for k in keys]
    return state.selectExpr(*key_cols, "inline(array(" + ", ".join(rows) + "))")


_FINAL_TYPES = {
    "ordinal": T.IntegerType(), "column_path": T.StringType(), "type_label": T.StringType(),
    "array_depth": T.IntegerType(), "row_count": T.LongType(), "null_count": T.LongType(),
    "null_ratio": T.DoubleType(), "max_length": T.LongType(), "min_value": T.DoubleType(),
    "max_value": T.DoubleType(), "mean_value": T.DoubleType(), "min_exact": T.StringType(),
    "max_exact": T.StringType(), "value_count": T.LongType(), "element_count": T.LongType(),
    "null_element_count": T.LongType(),
}

REPORT_COLUMNS = [
    "ordinal", "column_path", "type_label", "array_depth", "row_count", "null_count",
    "null_ratio", "max_length", "min_value", "max_value", "mean_value", "min_exact", "max_exact",
]


# --------------------------------------------------------------------------
# Operators
# --------------------------------------------------------------------------


def quality_report(df: DataFrame) -> DataFrame:
    """The full quality report of ``df``: one row per reported leaf, one scan."""
    measures = report_measures(df.schema)
    return reshape(profile_state(df, measures), measures, REPORT_COLUMNS)


def grouped_quality_report(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    """The quality report computed separately for every value of ``key``.

    One grouped aggregate: partial states are combined map-side, so a hot
    key (one source holding a third of the rows) costs no more than any
    other; only one small state row per group is shuffled.
    """
    measures = report_measures(df.schema)
    state = profile_state(df, measures, [key.alias(key_name)])
    return reshape(state, measures, REPORT_COLUMNS, [key_name])


def row_count(df: DataFrame) -> DataFrame:
    """Rows of the table ('' level) and elements at every array level."""
    measures = [Measure("", "", 0, Level("1", 0))]
    for kind, item in walk(df.schema):
        if kind == "array":
            measures.append(Measure(item.path + "[]", "", item.elements.depth, item.elements))
    out = reshape(profile_state(df, measures), measures, ["column_path", "row_count"])
    return out.withColumnRenamed("column_path", "level_path")


def null_ratio(df: DataFrame) -> DataFrame:
    """NULL count and fraction of every top-level scalar column."""
    measures = top_scalar_measures(df.schema)
    for m in measures:
        m.metric, m.values = None, None
    return reshape(profile_state(df, measures), measures,
                   ["column_path", "row_count", "null_count", "null_ratio"])


def string_max_length(df: DataFrame) -> DataFrame:
    """Longest value, in characters, of every top-level string column."""
    measures = top_scalar_measures(df.schema, is_string)
    return reshape(profile_state(df, measures), measures, ["column_path", "max_length"])


def numeric_stats(df: DataFrame) -> DataFrame:
    """Min, max (as double and exact text in the column's own type) and mean."""
    measures = top_scalar_measures(df.schema, is_numeric)
    return reshape(profile_state(df, measures), measures,
                   ["column_path", "min_value", "max_value", "mean_value", "min_exact", "max_exact"])


def struct_profile(df: DataFrame) -> DataFrame:
    """NULL fraction and type of every scalar leaf reached through structs only."""
    measures = [
        Measure(n.path, type_label(n.dtype), 0, n.level)
        for kind, n in walk(df.schema)
        if kind == "field" and n.struct_only and not n.top_level and not is_nested(n.dtype)
    ]
    return reshape(profile_state(df, measures), measures,
                   ["column_path", "type_label", "row_count", "null_count", "null_ratio"])


def array_null_ratio(df: DataFrame) -> DataFrame:
    """NULL arrays over the items of their enclosing level, for every array node."""
    measures = [
        Measure(s.path, type_label(s.dtype), s.holder.depth, s.holder)
        for kind, s in walk(df.schema) if kind == "array"
    ]
    return reshape(profile_state(df, measures), measures,
                   ["column_path", "row_count", "null_count", "null_ratio"])


def array_string_profile(df: DataFrame) -> DataFrame:
    """Element counts and longest element of every array of strings."""
    measures = [
        Measure(s.path, "String", s.elements.depth, s.holder, s.elements, "string",
                s.dtype.elementType, element_counts=True)
        for kind, s in walk(df.schema)
        if kind == "array" and is_string(s.dtype.elementType)
    ]
    out = reshape(profile_state(df, measures), measures,
                  ["column_path", "element_count", "null_element_count", "max_length"])
    return out


def array_numeric_profile(df: DataFrame) -> DataFrame:
    """Range and per-element mean of every number in top-level numeric arrays."""
    measures = []
    for kind, s in walk(df.schema):
        if kind != "array" or not s.top_level or not is_numeric(innermost(s.dtype)):
            continue
        values = s.elements
        dt = s.dtype.elementType
        while isinstance(dt, T.ArrayType):
            values, dt = values.elements(), dt.elementType
        measures.append(Measure(s.path, "Numeric", values.depth, s.holder, values, "numeric", dt))
    return reshape(profile_state(df, measures), measures,
                   ["column_path", "value_count", "min_value", "max_value", "mean_value"])


def array_struct_profile(df: DataFrame) -> DataFrame:
    """NULL fraction of every scalar field of structs held in arrays, over elements."""
    measures = [
        Measure(n.path, type_label(n.dtype), n.level.depth, n.level)
        for kind, n in walk(df.schema)
        if kind == "field" and n.level.depth > 0 and not is_nested(n.dtype)
    ]
    return reshape(profile_state(df, measures), measures,
                   ["column_path", "type_label", "row_count", "null_count", "null_ratio"])


def nested_array_profile(df: DataFrame) -> DataFrame:
    """For arrays of arrays: NULL fraction of the innermost arrays and their value range."""
    measures = []
    for kind, s in walk(df.schema):
        if kind != "array" or not s.inner or isinstance(s.dtype.elementType, T.ArrayType):
            continue
        et = s.dtype.elementType
        metric = _metric_of(et)
        measures.append(Measure(s.path, type_label(et), s.elements.depth, s.holder,
                                s.elements if metric else None, metric, et))
    return reshape(profile_state(df, measures), measures,
                   ["column_path", "row_count", "null_count", "null_ratio", "min_value",
                    "max_value", "mean_value", "max_length"])
