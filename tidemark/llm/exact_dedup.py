"""Exact duplicates by a stateful stream over content digests.

Every text is reduced to a SHA-256 digest. The digests stream through a keyed
state that never expires and lives on disk (RocksDB): per digest the largest
document id seen, where that document is stored, and the number of copies.
Equal digests are only hits: the full bytes of every hit are compared before
a document is called a copy, and texts that merely share a digest are told apart.

Everything runs as DataFrame expressions in the JVM. A hot text costs one
state row: copies are counted map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import staged
from tidemark.session import fresh_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # many small stores would else reserve megabytes of disk each
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def normalised(text: Column) -> Column:
    """Null as empty text; A-Z in lower case and nothing else changed."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def fold_stream(spark: SparkSession, prints: DataFrame, folder: str) -> DataFrame:
    """Stream a stored fingerprint table through the keyed state; one row per digest.

    Each micro-batch writes the state rows it changed. Counts only grow, so the
    newest row of a digest is the one with the most copies.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for key, value in STATE_SETTINGS.items():
        session.conf.set(key, value)
    target = fresh_folder(spark, "dedup-groups")
    state = (session.readStream.schema(prints.schema).parquet(folder)
             .groupBy("digest")
             .agg(F.max(F.struct("id", "file", "row")).alias("keeper"), F.count(F.lit(1)).alias("copies")))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/batch={batch}")

    query = (state.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", fresh_folder(spark, "dedup-state"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    changes = spark.read.schema(state.schema).parquet(target)
    return changes.groupBy("digest").agg(F.max(F.struct("copies", "keeper")).alias("s")).select(
        "digest", F.col("s.keeper.id").alias("keep_id"), F.col("s.copies").alias("group_size"))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     digest=sha256) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are equal when their texts are identical after lower-casing A-Z.
    Of equal texts the row with the largest id stays. ``docs`` is a stored table
    (its rows' files are the locators). Null and empty texts are equal to each
    other; an empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    norm = normalised(F.col(text))
    folder = fresh_folder(spark, "dedup-fingerprints")
    (docs.select(F.col(doc_id).alias("id"), digest(norm).alias("digest"), sha256(norm).alias("sha"),
                 F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
     .write.parquet(folder))
    prints = spark.read.parquet(folder)
    if prints.isEmpty():
        groups = prints.select("digest", F.col("id").alias("keep_id"), F.col("row").alias("group_size"))
    else:
        groups = staged(fold_stream(spark, prints, folder), "dedup-groups")

    # the full bytes of hits; joined on the id, so that a hot text is spread over all tasks
    hits = prints.join(groups.where("group_size > 1").select("digest"), "digest").select("id", "digest")
    texts = docs.select(F.col(doc_id).alias("id"), norm.alias("norm")).join(hits, "id")
    mixed = staged(texts.groupBy("digest").agg(F.min("norm").alias("low"), F.max("norm").alias("high"))
                   .where("low != high").select("digest"), "dedup-collisions")
    rows = prints.join(groups, "digest").select("id", "keep_id", "group_size", "sha", "digest")
    if not mixed.isEmpty():
        again = texts.join(mixed, "digest", "left_semi")
        exact = again.groupBy("norm").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        split = again.join(exact, "norm").select(
            "id", "keep_id", "group_size", sha256(F.col("norm")).alias("sha"), "digest")
        rows = rows.join(mixed, "digest", "left_anti").select(split.columns).unionByName(split)
    return rows.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                       (F.col("id") == F.col("keep_id")).alias("kept"),
                       F.lower(F.hex("sha")).alias("text_sha256"))
