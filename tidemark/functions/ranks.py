"""Exact order statistics per group without gathering a group in one task.

Equal values are counted first, so a value shared by many rows is one row from
then on. The counts are range-partitioned on (group, value), which cuts a group of
many values across partitions, and written once. A value's last rank is its running
count inside its slice plus the counts of the group's earlier slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import fresh_folder


def nearest_rank_quantiles(df: DataFrame, group: str, value: str, qs: list[float],
                           partitions: int | None = None) -> DataFrame:
    """For each group and q: the smallest value with at least q*n values <= it.

    Returns ``group, q, value`` with one row per group and q (groups with no
    non-NULL value are absent).
    """
    spark = df.sparkSession
    counts = (df.select(F.col(group).alias("g"), F.col(value).alias("v")).where(F.col("v").isNotNull())
              .groupBy("g", "v").agg(F.count(F.lit(1)).alias("c")))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # slices are numbered where they are written, so every later read sees the same ones
    path = fresh_folder(spark, "rank_slices")
    counts.repartitionByRange(n, "g", "v").withColumn("slice", F.spark_partition_id()).write.parquet(path)
    sliced = spark.read.parquet(path)
    earlier = Window.partitionBy("g").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("g", "slice").agg(F.sum("c").alias("slice_count")).select(
        "g", "slice", F.coalesce(F.sum("slice_count").over(earlier), F.lit(0)).alias("before"),
        F.sum("slice_count").over(Window.partitionBy("g")).alias("n"))
    running = F.sum("c").over(Window.partitionBy("g", "slice").orderBy("v")
                              .rowsBetween(Window.unboundedPreceding, 0))
    ranked = sliced.withColumn("running", running).join(offsets, ["g", "slice"]).select(
        "g", "v", "c", "n", (F.col("before") + F.col("running")).alias("last"))

    def holds(q: float):
        rank = F.greatest(F.lit(1), F.ceil(F.lit(str(q)).cast("decimal(12,6)") * F.col("n")).cast("bigint"))
        return (rank <= F.col("last")) & (rank > F.col("last") - F.col("c"))

    wanted = F.array(*[F.when(holds(q), F.lit(q).cast("double")) for q in qs])
    picked = ranked.select("g", "v", F.explode(F.array_compact(wanted)).alias("q"))
    return picked.select(F.col("g").alias(group), "q", F.col("v").alias(value))
