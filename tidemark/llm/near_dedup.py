"""Near duplicates with an LSH forest of MinHash signatures.

A document is the set of its word shingles. Equal sets are first folded into
one row. Each set gets a MinHash signature, and each tree of the forest is one
sort order of all signatures: a region is a run of rows sharing the tree's first
values, and inside a region the order goes on through the rest of the signature,
so that the rows with the longest common prefix stand side by side.

Candidates are a row's predecessors in the order. A sparse region yields every
pair it has. A dense region is searched deeper instead: its rows are also held
against the region's most central rows, those that follow the most frequent
value at most positions. Candidates thus grow with the rows, never with the
square of a region, while a group around one original stays connected through it.
Rows are range-partitioned on the whole key, so a dense region spans many tasks.

Every link is confirmed on the full shingle sets, and connected components are
found by alternating star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches, staged
from tidemark.llm.textblocks import blocks, distinct_sorted, mix, shingles

TREES = 16
DEPTH = 4
NEIGHBOURS = 8
HUBS = 8
# share of equal signature values below which a pair is not worth confirming;
# a pair at the threshold falls below it with a chance under one in ten thousand
LEAST_AGREEMENT = 0.58


def _minhash(values: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values for each row with at least one hash; zeros for others."""
    out = np.zeros((len(bounds) - 1, count), dtype=np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        factors = np.random.default_rng(7).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for k in range(count):
            hashed = ((values * factors[k]) >> np.uint64(32)).astype(np.uint32)
            out[full, k] = np.minimum.reduceat(hashed, bounds[full])
    return out


def signatures(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """``id, n_shingles, set_key, signature`` per document; set_key is equal for equal sets."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, keys, signed = [], [], []
        for block in blocks(batch.column(1)):
            values, bounds = distinct_sorted(*shingles(block.lowered(), size))
            sums = np.zeros((2, len(values) + 1), dtype=np.uint64)
            np.cumsum(values, out=sums[0, 1:])
            np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5)), out=sums[1, 1:])
            pair = np.ascontiguousarray((sums[:, bounds[1:]] - sums[:, bounds[:-1]]).T)
            counts.append(np.diff(bounds))
            keys += [row.tobytes() for row in pair]
            signed += [row.tobytes() for row in _minhash(values, bounds, TREES * DEPTH)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(np.concatenate(counts), pa.int64()),
             pa.array(keys, pa.binary()), pa.array(signed, pa.binary())],
            ["id", "n_shingles", "set_key", "signature"])

    return map_batches(docs, [doc_id, text], convert,
                       "id long, n_shingles long, set_key binary, signature binary")


def _forest(sets: DataFrame) -> DataFrame:
    """A row per set and tree: ``id, key``. The key's first 8 bytes name tree and region."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = np.asarray(batch.column(0))
        signed = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32)
        signed = signed.reshape(len(ids), TREES * DEPTH)
        short = mix(signed.astype(np.uint64)).astype(np.uint8)
        keys = []
        for tree in range(TREES):
            region = np.full(len(ids), tree, dtype=np.uint64)
            for k in range(DEPTH):
                region = mix(region) + signed[:, tree * DEPTH + k]
            rest = np.roll(short, -(tree + 1) * DEPTH, axis=1)
            rows = np.concatenate([mix(region).astype(">u8").view(np.uint8).reshape(-1, 8), rest], axis=1)
            keys += [row.tobytes() for row in rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.tile(ids, TREES)), pa.array(keys, pa.binary())], ["id", "key"])

    return map_batches(sets, ["id", "signature"], convert, "id long, key binary")


def _pairs_in(ids: np.ndarray, keys: np.ndarray, fresh: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidate pairs among sorted rows; pairs wholly before ``fresh`` were given before."""
    region = np.ascontiguousarray(keys[:, :8]).view(">u8")[:, 0]
    # every tree rolls the values differently; inside a region all rows share the roll
    values = keys[:, 8:]
    least = LEAST_AGREEMENT * values.shape[1]
    left, right = [], []
    for step in range(1, NEIGHBOURS + 1):
        later = np.arange(max(step, fresh), len(ids))
        later = later[region[later] == region[later - step]]
        near = (values[later] == values[later - step]).sum(axis=1) >= least
        left.append(ids[later[near] - step])
        right.append(ids[later[near]])
    edges = np.concatenate([[0], np.flatnonzero(np.diff(region)) + 1, [len(ids)]])
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end - start > NEIGHBOURS + 1:
            rows = values[start:end]
            centre = np.array([np.bincount(column, minlength=256).argmax() for column in rows.T])
            hubs = start + np.argsort(-(rows == centre).sum(axis=1), kind="stable")[:HUBS]
            for hub in hubs:
                near = np.flatnonzero((rows == values[hub]).sum(axis=1) >= least) + start
                left.append(np.full(len(near), ids[hub]))
                right.append(ids[near])
    a, b = np.concatenate(left), np.concatenate(right)
    return np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]


def _candidates(forest: DataFrame) -> DataFrame:
    """Distinct candidate pairs ``a < b`` from all trees.

    Rows next to each other but in different partitions are not paired in that
    order; borders fall elsewhere in the other trees.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys = np.empty(0, np.int64), np.empty((0, 8 + TREES * DEPTH), np.uint8)
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = len(ids)
            ids = np.concatenate([ids, np.asarray(batch.column(0))])
            new = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8)
            keys = np.concatenate([keys, new.reshape(batch.num_rows, -1)])
            a, b = _pairs_in(ids, keys, fresh)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
            ids, keys = ids[-NEIGHBOURS:], keys[-NEIGHBOURS:]

    parts = int(forest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = forest.repartitionByRange(parts, "key").sortWithinPartitions("key")
    return ordered.mapInArrow(sweep, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        good = np.zeros(batch.num_rows, dtype=bool)
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            sides = []
            for column in (2, 3):
                sets = []
                for block in blocks(part.column(column)):
                    values, bounds = distinct_sorted(*shingles(block.lowered(), size))
                    sets += [values[x:y] for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
                sides.append(sets)
            for row, (x, y) in enumerate(zip(*sides, strict=True)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                good[start + row] = both > 0 and 100 * both >= percent * (len(x) + len(y) - both)
        return batch.select(["a", "b"]).filter(pa.array(good))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # candidates grow with the corpus, so they are never broadcast
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t"))
    texts = staged(texts.join(ids.hint("merge"), "id", "left_semi"), "near-texts")
    full = (pairs.join(texts.select(F.col("id").alias("a"), F.col("t").alias("ta")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("t").alias("tb")), "b"))
    return map_batches(full, ["a", "b", "ta", "tb"], convert, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``id, component``: every linked id with the smallest id it can reach.

    Alternating star contraction: each round points the larger neighbours of an
    id at its smallest one, then the id itself. A round is joins and partial
    aggregates over links, staged on shared storage; rounds grow with the
    logarithm of the longest chain.
    """
    links = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = staged(large.distinct(), "components")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        links = staged(small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                       .union(least).distinct(), "components")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs of characters other than spaces, with A-Z in lower case; a
    text of fewer than ``size`` words is one shingle. Documents are linked when
    their sets' intersection is at least ``percent`` of their union, and of each
    component the smallest id is kept. Null, empty and blank texts have no
    shingles and are linked with nothing. Repeated rows give repeated results.
    """
    signed = staged(signatures(docs, doc_id, text, size), "near-signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"))
    sets = staged(sets, "near-sets")
    pairs = staged(_candidates(_forest(sets)), "near-pairs")
    groups = components(_confirmed(pairs, docs, doc_id, text, size, percent))
    named = sets.select("set_key", "id").join(groups, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.drop("signature").join(named, "set_key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        (F.col("id") == component).alias("kept"))
