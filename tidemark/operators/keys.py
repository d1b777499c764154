"""Keys that nobody declared: column sets that identify a row, and columns that refer to another table.

``foreign_keys`` merges the distinct values of all columns of all tables in one pass. Every
value then has the set of columns that hold it, and most values share few such sets, so
columns are compared set by set and never value by value.

``candidate_keys`` guesses the smallest column sets that the rows seen so far allow. Rows
that agree on a guess rule out every subset of the columns they agree on, which makes the
next guesses better. Most guesses fail on a bounded sample. The others are tested over the
whole table, so what passes is exact. Rows that agree on a key's columns also agree on some
of them, so the table is dealt out by a few columns that many guesses have in common, and
each part then tests all of these guesses on its own.

Values travel as 64-bit numbers (keys) or, where they are long, as SHA-256 digests.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.numbers import as_numbers
from tidemark.functions.schema import column
from tidemark.session import stored

LONG_TEXT = 64
SAMPLE_ROWS = 20_000  # about the most rows that reach the driver, as numbers
PART_ROWS = 200_000  # rows tested together in one task
LARGEST_SHARE = 0.001  # of the rows, for one value of the columns that a table is dealt out by

FOREIGN_KEYS = ("table_name string, column_name string, ref_table string, ref_column string, "
                "distinct_values bigint, ref_distinct_values bigint, ref_unique boolean")
CANDIDATE_KEYS = "table_name string, key_columns string, column_count int, has_nulls boolean"


def _kind(dtype: T.DataType) -> str | None:
    if isinstance(dtype, T.IntegralType) or isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        return "number"
    return "text" if isinstance(dtype, T.StringType) else None


def _held_values(df: DataFrame, table: str) -> DataFrame | None:
    """``kind, value, holder`` for every number and text in the table's top-level columns."""
    entries = []
    for field in df.schema.fields:
        if (kind := _kind(field.dataType)) is None:
            continue
        value = column(field.name).cast("string")
        if kind == "text":
            value = F.when(F.length(value) > LONG_TEXT, F.concat(F.lit("#"), F.sha2(value, 256))).otherwise(
                F.concat(F.lit("="), value))
        holder = F.struct(F.lit(table).alias("table"), F.lit(field.name).alias("column"))
        entries.append(F.struct(F.lit(kind).alias("kind"), value.alias("value"), holder.alias("holder")))
    if not entries:
        return None
    return df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())


def foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column whose non-NULL values all occur in a column of another table.

    Whole numbers are compared with whole numbers by value, texts with texts exactly.
    ``ref_unique`` tells whether the other column has no value twice. A column without values
    refers to nothing. Columns: table_name, column_name, ref_table, ref_column,
    distinct_values, ref_distinct_values, ref_unique.
    """
    held = [values for name, df in tables.items() if (values := _held_values(df, name)) is not None]
    if not held:
        return next(iter(tables.values())).sparkSession.createDataFrame([], FOREIGN_KEYS)
    per_holder = reduce(DataFrame.unionAll, held).groupBy("kind", "value", "holder").agg(F.count(F.lit(1)).alias("n"))
    holder = F.struct("holder.*", (F.col("n") > 1).alias("repeats"))
    sets = (per_holder.groupBy("kind", "value").agg(F.sort_array(F.collect_list(holder)).alias("holders"))
            .groupBy("kind", "holders").agg(F.count(F.lit(1)).alias("values")))
    # one row for each pair of columns in each set, the column with itself included
    pairs = (sets.select("values", "holders", F.explode("holders").alias("own"))
             .select("values", "own", F.explode("holders").alias("ref"))
             .groupBy(F.col("own.table").alias("table_name"), F.col("own.column").alias("column_name"),
                      F.col("ref.table").alias("ref_table"), F.col("ref.column").alias("ref_column"))
             .agg(F.sum("values").alias("shared"), F.max("own.repeats").alias("repeats")))
    own = (F.col("table_name") == F.col("ref_table")) & (F.col("column_name") == F.col("ref_column"))
    pairs = stored(pairs, "column-pairs")
    columns = pairs.where(own).select("table_name", "column_name", "shared", "repeats")
    first = columns.select("table_name", "column_name", F.col("shared").alias("distinct_values"))
    second = columns.toDF("ref_table", "ref_column", "ref_distinct_values", "ref_repeats")
    return (pairs.where(F.col("table_name") != F.col("ref_table"))
            .join(first, ["table_name", "column_name"]).where(F.col("shared") == F.col("distinct_values"))
            .join(second, ["ref_table", "ref_column"])
            .select("table_name", "column_name", "ref_table", "ref_column", "distinct_values", "ref_distinct_values",
                    (~F.col("ref_repeats")).alias("ref_unique")))


def _largest(sets: Iterable[int]) -> set[int]:
    """The sets that no other one contains."""
    kept: list[int] = []
    for one in sorted(set(sets), key=int.bit_count, reverse=True):
        if all(one & ~other for other in kept):
            kept.append(one)
    return set(kept)


def smallest_keys(width: int, agreeing: set[int], within: int = 0) -> set[int]:
    """The smallest column sets that none of ``agreeing`` contains. A set is a number with a bit for each column.

    With ``within``, which all of ``agreeing`` contain: the smallest that contain it too.
    """
    every = (1 << width) - 1
    keys = {within} if within else {1 << i for i in range(width)}
    for same in sorted(agreeing, key=int.bit_count, reverse=True):
        differing = every & ~same
        short = {key for key in keys if not key & differing}
        keys -= short
        longer = {key | 1 << i for key in short for i in range(width) if differing >> i & 1}
        keys |= {key for key in longer if not any(other & key == other for other in keys)
                 and not any(other != key and other & key == other for other in longer)}
    return keys


def _mixed(rows: np.ndarray, columns: int) -> np.ndarray:
    """One number for each row's values in ``columns``."""
    factors = np.random.default_rng(7).integers(1 << 62, size=len(rows)) * 2 + 1
    mixed = np.zeros(rows.shape[1], dtype=np.int64)
    for i in range(len(rows)):
        if columns >> i & 1:
            mixed = (mixed ^ mixed >> 29) * factors[i] + (rows[i] ^ rows[i] >> 32) * factors[-1 - i]
    return mixed


def _agreeing_on(rows: np.ndarray, guess: int, apart: np.ndarray | int = 0) -> set[int]:
    """Largest column sets on which different rows agree, of those that contain ``guess``; none if it is a key."""
    mixed = _mixed(rows, guess) + apart
    order = np.argsort(mixed)
    at = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    same = np.zeros(len(at), dtype=np.int64)
    for i, values in enumerate(rows):
        same |= (values[order[at]] == values[order[at + 1]]).astype(np.int64) << i
    every = (1 << len(rows)) - 1
    return _largest(s for s in np.unique(same).tolist() if s != every and s & guess == guess)


def agreements(rows: np.ndarray, within: int, known: set[int], apart: np.ndarray | int = 0) -> set[int]:
    """Column sets on which different rows agree, enough to rule out every wrong key that contains ``within``.

    ``rows`` has a row of numbers for each column. ``apart`` differs wherever the values in ``within`` do.
    """
    width = len(rows)
    found = {same for same in known if same & within == within}
    right: set[int] = set()
    while guesses := smallest_keys(width, found, within) - right:
        for guess in guesses:
            if against := _agreeing_on(rows, guess, apart):
                found |= against
            else:
                right.add(guess)
        found = _largest(found)
    return found


def _shared_columns(sample: np.ndarray, guesses: set[int]) -> int:
    """Columns to deal the table out by: part of as many guesses as possible, with no value on too many rows."""
    places = [[i for i in range(len(sample)) if guess >> i & 1] for guess in guesses]
    parts = {sum(1 << i for i in part) for own in places for n in (1, 2, 3) for part in combinations(own, n)}
    covered = {part: sum(part & guess == part for guess in guesses) for part in parts | guesses}
    for part in sorted(covered, key=lambda part: (-covered[part], part.bit_count(), part)):
        if part in guesses or np.unique(_mixed(sample, part), return_counts=True)[1].max(initial=0) <= max(
                2, LARGEST_SHARE * sample.shape[1]):
            return part
    raise ValueError("no guesses")


def _agreements_in_table(df: DataFrame, within: int, known: set[int], parts: int) -> set[int]:
    """``agreements`` of all rows of the table; rows that agree on ``within`` meet in one of ``parts`` parts."""
    width = len(df.columns)
    own = [name for i, name in enumerate(df.columns) if within >> i & 1]
    dealt = df.select(F.xxhash64(F.lit("part"), *own).alias("apart"), *as_numbers(df)).withColumn(
        "part", F.pmod("apart", F.lit(parts)))

    def tested(part: pa.Table) -> pa.Table:
        apart = part["apart"].to_numpy()
        order = np.argsort(apart)
        again = apart[order[1:]] == apart[order[:-1]]
        # a row that is alone with its values agrees with no other
        met = order[np.append(again, False) | np.insert(again, 0, False)]
        rows = np.array([part[f"c{i}"].to_numpy()[met] for i in range(width)])
        return pa.table({"same": pa.array(sorted(agreements(rows, within, known, apart[met]) - known), pa.int64())})

    found = dealt.groupBy("part").applyInArrow(tested, "same bigint").distinct()
    return {row.same for row in found.collect()}


def candidate_keys(df: DataFrame, table: str) -> DataFrame:
    """The smallest sets of columns that tell all different rows of a table apart.

    Repeated rows count once; NULL agrees with NULL and NaN with NaN. No set contains
    another. Columns: table_name, key_columns (in table order, joined by ','), column_count,
    has_nulls. An empty table has none. Up to 62 columns.
    """
    width = len(df.columns)
    if width > 62:
        raise ValueError(f"{table} has more than 62 columns")
    names, df = df.columns, df.toDF(*[f"c{i}" for i in range(width)])
    total, different, *filled = df.agg(F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64(*df.columns), 0.02),
                                       *[F.count(name) for name in df.columns]).first()
    if total > SAMPLE_ROWS and different < 0.9 * total:
        df = stored(df.distinct(), "different-rows")  # else one row's many copies would meet in one task
    numbers = df.select(*as_numbers(df))
    share = different // SAMPLE_ROWS + 1 if total > SAMPLE_ROWS else 1
    drawn = numbers.where(F.pmod(F.xxhash64(*df.columns), F.lit(share)) == 0).distinct()
    sample = np.array([values.to_numpy() for values in drawn.toArrow().columns])

    agreeing = agreements(sample, 0, set())
    keys = smallest_keys(width, agreeing) if total else set()
    settled: list[int] = []  # all guesses that contain one of these are right
    while total > SAMPLE_ROWS and (guesses := {key for key in keys if all(part & ~key for part in settled)}):
        settled.append(_shared_columns(sample, guesses))
        agreeing = _largest(agreeing | _agreements_in_table(df, settled[-1], agreeing, total // PART_ROWS + 1))
        keys = smallest_keys(width, agreeing)
    found = [(table, ",".join(name for i, name in enumerate(names) if key >> i & 1), key.bit_count(),
              any(filled[i] < total for i in range(width) if key >> i & 1)) for key in sorted(keys)]
    return df.sparkSession.createDataFrame(found, CANDIDATE_KEYS)
