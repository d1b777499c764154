"""Facts about records that nobody wrote down: dependencies between columns, and rules.

Values that many rows share are counted before anything is shuffled, so a value that a third
of the rows share costs no more than any other.
"""

from __future__ import annotations

import itertools
import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.numbers import NO_VALUE, as_numbers
from tidemark.functions.schema import column, is_numeric, is_string
from tidemark.session import stored

DEPENDENCIES = ("determinant string, dependent string, rows bigint, groups bigint, broken_groups bigint, "
                "exception_rows bigint, strength double")
SUGGESTIONS = ("column_name string, shape string, FIELD string, TYPE string, MATCH string, FORMAT_TYPE string, "
               "total_count bigint, valid_count bigint, validity_rate double")

COUNTS = "i long, j long, x long, rows long, groups long, broken long, lost long, most long"
SAMPLE_ROWS = 20_000
FREQUENT_SHARE = 0.001
PART_ROWS = 200_000  # rows counted together in one task
ROWS_AT_ONCE = 20_000_000  # dealt out before the next columns have their turn, which bounds the disk

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CLASSES = {"9": "[0-9]", "A": "[A-Z]", "a": "[a-z]"}


def _is_compared(dtype: T.DataType) -> bool:
    return is_string(dtype) or is_numeric(dtype) or isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def _frequent_values(values: DataFrame, total: int) -> list[list[int]]:
    """For each column the values that many rows share, as far as a sample of the rows shows them."""
    drawn = values.sample(min(1.0, SAMPLE_ROWS / max(total, 1)), 1).toArrow()
    found = []
    for numbers in drawn.columns:
        value, rows = np.unique(numbers.to_numpy(), return_counts=True)
        found.append(value[(rows > 3 + FREQUENT_SHARE * len(drawn)) & (value != NO_VALUE)].tolist())
    return found


def _by_rare_values(values: DataFrame, places: list[int], frequent: list[list[int]], parts: int) -> DataFrame:
    """Counts of the rows that have a rare value in one of ``places``; the rows with that value meet in one task.

    Without ``x``: ``rows, groups, broken, lost`` of the rare values of column i, with column j as
    the dependent. With ``x``: the most rows that a frequent value x of column i shares with a rare one of column j.
    """
    dealt = values.select("*", F.inline(F.array_compact(F.array(*[
        F.when(~F.col(f"c{i}").isin([NO_VALUE, *frequent[i]]), F.struct(
            F.lit(i).alias("place"), F.pmod(F.xxhash64(F.lit("part"), f"c{i}"), F.lit(parts)).alias("part")))
        for i in places]))))
    often = [np.array(own, dtype=np.int64) for own in frequent]

    def counted(part: pa.Table) -> pa.Table:
        place = part["place"][0].as_py()
        _, group, sizes = np.unique(part[f"c{place}"].to_numpy(), return_inverse=True, return_counts=True)
        met = np.flatnonzero(sizes[group] > 1)  # a value on one row breaks nothing
        group = group[met]
        found = []
        for i in range(len(often)):
            if i == place:
                continue
            other = part[f"c{i}"].to_numpy()[met]
            order = np.lexsort((other, group))
            by_group, by_other = group[order], other[order]
            starts = np.flatnonzero(np.append(True, (by_group[1:] != by_group[:-1]) | (by_other[1:] != by_other[:-1]))[:len(met)])
            rows = np.diff(np.append(starts, len(met)))
            most = np.ones(len(sizes), dtype=np.int64)
            np.maximum.at(most, by_group[starts], rows)
            found.append((place, i, None, len(part), len(sizes), int((sizes > most).sum()), int((sizes - most).sum()), None))
            shared = np.isin(by_other[starts], often[i])
            value, at = np.unique(by_other[starts][shared], return_inverse=True)
            most = np.zeros(len(value), dtype=np.int64)
            np.maximum.at(most, at, rows[shared])
            found += [(i, place, x, None, None, None, None, n) for x, n in zip(value.tolist(), most.tolist(), strict=True)]
        names = ("i", "j", "x", "rows", "groups", "broken", "lost", "most")
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, zip(*found, strict=True), strict=True)})

    sums = [F.sum(name).alias(name) for name in ("rows", "groups", "broken", "lost")]
    return (dealt.groupBy("place", "part").applyInArrow(counted, COUNTS)
            .groupBy("i", "j", "x").agg(*sums, F.max("most").alias("most")))


def _frequent_pairs(values: DataFrame, frequent: list[list[int]]) -> DataFrame:
    """``i, x, j, y, n``: rows on which frequent values, or NULLs, of two columns meet; each column with itself too."""
    own = F.array_compact(F.array(*[
        F.when(F.col(f"c{i}").isin([NO_VALUE, *found]), F.struct(F.lit(i).cast("long").alias("i"), F.col(f"c{i}").alias("x")))
        for i, found in enumerate(frequent)]))
    return (values.select(own.alias("all")).select("all", F.posexplode("all").alias("at", "own"))
            .select("own.*", F.explode(F.slice("all", F.col("at") + 1, F.size("all"))).alias("other"))
            .groupBy("i", "x", F.col("other.i").alias("j"), F.col("other.x").alias("y")).agg(F.count(F.lit(1)).alias("n")))


def column_dependencies(df: DataFrame) -> DataFrame:
    """How well each top-level text, number or time column determines each other one.

    ``exception_rows`` is the fewest rows to take away so that every value of the
    determinant has a single dependent value. Rows whose determinant is NULL are left
    out; a NULL dependent is a value like any other.

    A group's exceptions are its rows without those of its most frequent dependent value. The
    rows of a rare value meet in one task, which counts all other columns. Frequent values are
    never brought together: theirs are counted where they meet rare values of the other
    column, and pairs of two frequent values are few.
    """
    names = [f.name for f in df.schema.fields if _is_compared(f.dataType)]
    values = df.select(*map(column, names)).toDF(*[f"c{i}" for i in range(len(names))])
    values = values.select(*as_numbers(values))
    pairs = df.sparkSession.createDataFrame(
        [(i, j, names[i], names[j]) for i, j in itertools.permutations(range(len(names)), 2)],
        "i long, j long, determinant string, dependent string")
    if len(names) < 2:
        return df.sparkSession.createDataFrame([], DEPENDENCIES)
    total = values.count()
    frequent = _frequent_values(values, total)
    at_once = max(1, ROWS_AT_ONCE // max(total, 1))
    rare = reduce(DataFrame.unionAll, [
        stored(_by_rare_values(values, list(places), frequent, total // PART_ROWS + 1), "rare-values")
        for places in itertools.batched(range(len(names)), at_once)])
    met = stored(_frequent_pairs(values, frequent), "frequent-values")

    apart = met.where("i != j")
    most = (apart.select("i", "j", "x", "n").unionAll(apart.select(F.col("j").alias("i"), F.col("i").alias("j"), "y", "n"))
            .unionAll(rare.where("x is not null").select("i", "j", "x", "most"))
            .groupBy("i", "j", "x").agg(F.max("n").alias("most")))
    groups = (met.where((F.col("i") == F.col("j")) & (F.col("x") != NO_VALUE)).select("i", "x", F.col("n").alias("rows"))
              .join(pairs.select("i", "j"), "i").join(most, ["i", "j", "x"], "left")
              .withColumn("lost", F.col("rows") - F.coalesce("most", F.lit(1))))
    of_frequent = groups.select("i", "j", "rows", F.lit(1).alias("groups"), (F.col("lost") > 0).cast("int").alias("broken"), "lost")
    found = (rare.where("x is null").select("i", "j", "rows", "groups", "broken", "lost").unionAll(of_frequent)
             .groupBy("i", "j").agg(F.sum("rows").alias("rows"), F.sum("groups").alias("groups"),
                                    F.sum("broken").alias("broken_groups"), F.sum("lost").alias("exception_rows")))
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
               for c in ("rows", "groups", "broken_groups", "exception_rows")]
    strength = F.when(F.col("rows") > 0, 1 - F.col("exception_rows") / F.col("rows"))
    return (pairs.join(found, ["i", "j"], "left").select("determinant", "dependent", *numbers)
            .withColumn("strength", strength))


def _shape(value: Column) -> Column:
    """The value with every ASCII digit as 9, capital as A and small letter as a."""
    return F.translate(value, "0123456789" + _UPPER + _UPPER.lower(), "9" * 10 + "A" * 26 + "a" * 26)


def _shape_pattern(shape: str) -> str:
    """A rule pattern that exactly the values of a shape satisfy."""
    parts = []
    for sign, run in itertools.groupby(shape):
        times = len(list(run))
        parts.append((_CLASSES.get(sign) or re.escape(sign)) + (f"{{{times}}}" if times > 1 else ""))
    return "".join(parts) + r"\Z"


def suggest_rules(df: DataFrame, min_share: float = 0.95) -> DataFrame:
    """A ready CONTENT rule for each top-level text column whose values share one written shape.

    The shape must cover at least ``min_share`` of the values that are not NULL; a column
    without any gives no rule. Only one row per column reaches the driver.
    """
    fields = [f.name for f in df.schema.fields if is_string(f.dataType)]
    spark = df.sparkSession
    if not fields:
        return spark.createDataFrame([], SUGGESTIONS)
    values = F.array(*[F.struct(F.lit(i).alias("c"), column(name).alias("value")) for i, name in enumerate(fields)])
    counts = df.select(F.inline(values)).groupBy("c", _shape(F.col("value")).alias("shape")).agg(
        F.count(F.lit(1)).alias("n"))
    filled = F.col("shape").isNotNull()
    found = counts.groupBy("c").agg(
        F.sum("n").alias("total"), F.sum(F.when(filled, F.col("n"))).alias("filled"),
        F.max(F.when(filled, F.struct("n", "shape"))).alias("top"))
    rows = found.where(F.col("top.n") >= F.lit(min_share) * F.col("filled")).select("c", "total", "top.*").collect()
    return spark.createDataFrame(
        [(fields[r.c], r.shape, re.escape(fields[r.c]) + r"\Z", "CONTENT", _shape_pattern(r.shape), "STRING",
          r.total, r.n, r.n / r.total) for r in rows], SUGGESTIONS)
