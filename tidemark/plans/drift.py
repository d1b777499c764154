"""How far each day's numbers have moved from the day before.

A day's numbers are kept as one mergeable quantile sketch for each source and field. The
sketches are appended to a state folder, so a new day reads only its own records, and days
are compared by their sketches alone. A sketch holds all of up to about a thousand numbers
and otherwise knows the share below any number to about half a percent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_date
from tidemark.functions.schema import column
from tidemark.operators.profile import report_measures

ACCURACY = 1000  # the sketches' k
POINTS = 200  # numbers that stand for a day when it is compared, each for an equal share of its values
LARGEST = 1.7976931348623157e308
PART = "part"


def _labelled(values: Column, name: str, **labels: str | int) -> Column:
    """The array's elements as structs of the labels and the number."""
    fixed = [F.lit(label).alias(key) for key, label in labels.items()]
    return F.transform(values, lambda value: F.struct(value.cast("double").alias(name), *fixed))


def _numbers(df: DataFrame) -> Column:
    """All numbers of a row as an array of ``value, column_path``."""
    entries = []
    for measure in report_measures(df.schema):
        if measure.label == "Numeric":
            level = measure.values or measure.counted
            values = F.array(level.expr) if level.depth == 0 else level.expr
            entries.append(_labelled(values, "value", column_path=measure.path))
    return F.flatten(F.array_compact(F.array(*entries)))


def write_day_sketches(df: DataFrame, state_dir: str, source: str, time_col: str, part: str | None = None) -> None:
    """Append the sketches of every source, numeric field and UTC day in ``df``.

    Parts of one day add up. A part written again under the same name counts once.
    """
    # NaN ranks above every number, and a sketch would leave it out
    value = F.when(F.isnan("value"), F.lit(float("inf"))).otherwise(F.least("value", F.lit(LARGEST)))
    (df.select(column(source).alias("source"), utc_date(column(time_col)).alias("day"), F.inline(_numbers(df)))
     .where("value is not null").groupBy("source", "column_path", "day")
     .agg(F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_double(value, F.lit(ACCURACY)).alias("sketch"))
     .withColumn(PART, F.lit(part or uuid.uuid4().hex)).write.mode("append").parquet(state_dir))


def value_drift(spark: SparkSession, state_dir: str) -> DataFrame:
    """``source, column_path, day, value_count, prev_day, drift`` from the sketches written so far.

    ``drift`` is the largest difference, over all numbers x, between the shares of the two
    days' values that are at most x. It is 0 for equal distributions, 1 for ones that don't
    overlap, off by 0.02 at most, and NULL on a source's first day with values of the field.
    """
    key = ["source", "column_path"]
    days = (spark.read.parquet(state_dir).dropDuplicates([*key, "day", PART]).groupBy(*key, "day")
            .agg(F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("sketch", F.lit(ACCURACY)).alias("sketch")))
    before = Window.partitionBy(*key).orderBy("day")
    pairs = days.select("*", F.lag("day").over(before).alias("prev_day"), F.lag("sketch").over(before).alias("prev_sketch"))
    shares = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    steps = [_labelled(F.kll_sketch_get_quantile_double(sketch, shares), "x", step=step)
             for sketch, step in (("sketch", 1), ("prev_sketch", -1))]
    return pairs.select(*key, "day", "value_count", "prev_day", F.when(
        F.col("prev_day").isNotNull(), _largest_sum(F.array_sort(F.concat(*steps))) / POINTS).alias("drift"))


def _largest_sum(steps: Column) -> Column:
    """The largest amount of the running sum of ``step``, looked at only where ``x`` is about to grow."""
    start = F.struct(F.lit(None).cast("double").alias("x"), F.lit(0).alias("sum"), F.lit(0).alias("most"))
    return F.aggregate(steps, start, lambda seen, now: F.struct(
        now["x"].alias("x"), (seen["sum"] + now["step"]).alias("sum"),
        F.when(seen["x"] < now["x"], F.greatest(seen["most"], F.abs(seen["sum"]))).otherwise(seen["most"]).alias("most")),
        lambda seen: seen["most"])
