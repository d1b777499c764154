"""Packing documents into training sequences by best fit.

Documents are tokenized, closed with an end id, and cut only where they are
longer than a sequence. Pieces are then packed in synchronous sweeps:

1. Pieces are put in order of length; pieces of one length are interchangeable,
   so a length and a range of ranks stand for all of them.
2. A sweep goes from the longest pieces down. A piece's successor is the smallest
   gap that holds it. Where many pieces want the same gaps, rank decides who gets
   which; the gaps shrink, and the sweep goes on until every piece has a place.
3. Every piece looks up its own sequence by length and rank.

Only the number of pieces of each length reaches the sweep: at most as many
rows as a sequence has tokens, whatever the size of the corpus. Ranks and
lookups are distributed.
"""

from __future__ import annotations

import heapq
import json
import re
import zlib
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import BytePairEncoding
from tidemark.llm.tables import map_batches, staged

# contractions, words, numbers, other signs, spaces
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

LONG_TEXT = 500_000  # tiktoken fails on somewhat more spaces in a row than this

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks of the tokens in a ``tokenizers`` file, and ids of its added tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    signs = {sign: byte for byte, sign in enumerate(byte_signs())}
    return {bytes(map(signs.__getitem__, token)): rank for token, rank in content["model"]["vocab"].items()
            if token not in added and all(sign in signs for sign in token)}, added


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a ``tokenizers`` file.

    Its vocabulary runs in tiktoken, which gives the same ids in a third of the
    time. Added tokens written out in a text get their own ids, as there.
    """
    ranks, added = _vocabulary(path)
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _long_tokenizer(path: str) -> Callable[[str], list[int]]:
    """The same tokenizer for texts whose runs of spaces may be too long for tiktoken's patterns."""
    ranks, added = _vocabulary(path)
    encoding = BytePairEncoding(ranks)
    parts = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")" if added else r"(\b\B)")

    def encode(text: str) -> list[int]:
        found = parts.split(text)
        ids = encoding.encode(["" if part in added else part for part in found])
        return [i for part, own in zip(found, ids, strict=True)
                for i in ([added[part]] if part in added else np.frombuffer(own, "<u4").tolist())]

    return encode


def byte_signs() -> list[str]:
    """The printable sign that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(others)) for byte in range(256)]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's tokens.

    Only documents of more than ``capacity`` tokens are cut; their first piece is
    the short one. Null and empty texts hold just the end id.
    """
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer, rows = _tokenizer(tokenizer_path), []
        names = batch.column(0).to_pylist()
        for name, text in zip(names, batch.column(1), strict=True):
            text = text.as_py() or ""
            found = (tokenizer.encode(text, allowed_special="all") if len(text) <= LONG_TEXT
                     else _long_tokenizer(tokenizer_path)(text))
            ids, size = array("I", [*found, end_id]).tobytes(), len(found) + 1
            start, piece = 0, 0
            while start < size:
                length = (size - start) % capacity or capacity
                part = ids[4 * start : 4 * (start + length)]
                rows.append((name, piece, start, length, zlib.crc32(part)))
                start, piece = start + length, piece + 1
        columns = zip(*rows, strict=True)
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
            ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs, [doc_id, text], convert, PIECES)


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first.

    Each row ``(length, first_rank, count, first_sequence, offset)`` puts pieces
    of ranks ``first_rank...`` into sequences ``first_sequence...``, one in each,
    at one offset. A piece goes to the smallest gap that holds it; only where
    none does, new sequences open.
    """
    places: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # size -> ranges of sequences with that much room
    sizes: list[int] = []  # the sizes in use, as a heap of their own per sweep
    opened = 0

    def leave(size: int, first: int, count: int) -> None:
        if size and count:
            gaps.setdefault(size, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        sizes = [size for size in gaps if size >= length]
        heapq.heapify(sizes)
        while left and sizes:
            size = heapq.heappop(sizes)
            while left and gaps.get(size):
                first, count = gaps[size].pop()
                taken = min(count, left)
                places.append((length, rank, taken, first, capacity - size))
                rank, left = rank + taken, left - taken
                leave(size, first + taken, count - taken)
                if size - length >= length and not gaps.get(size - length):
                    heapq.heappush(sizes, size - length)
                leave(size - length, first, taken)
            if not gaps.get(size):
                gaps.pop(size, None)
        while left:
            deep = min(capacity // length, left)
            count = left // deep
            for layer in range(deep):
                places.append((length, rank, count, opened, layer * length))
                rank += count
            leave(capacity - deep * length, opened, count)
            opened, left = opened + count, left - deep * count
    return places


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no two overlap, no gaps before the end.

    ``pieces`` must be a stored table with ``doc_id, piece, length``. Ties in length
    are broken by rank: by bucket, document and piece, so repeated rows get places of
    their own. An empty table gives an empty result.
    """
    names = pieces.columns
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    slices = dealt.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    slices = staged(slices.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "packing")
    counts = {r["length"]: r["n"] for r in slices.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(sweep(counts, capacity), dtype=np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    steps = plan[:, 0] * (1 << 48) + plan[:, 1]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, ranks = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
        row = np.searchsorted(steps, lengths * (1 << 48) + ranks, side="right") - 1
        columns = [batch.column(name) for name in names]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(plan[row, 3] + ranks - plan[row, 1]), pa.array(plan[row, 4])],
            [*names, "sequence_id", "offset"])

    local = Window.partitionBy("bucket", "length").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("local", F.row_number().over(local) - 1)
              .join(slices.select("length", "bucket", "before"), ["length", "bucket"])
              .withColumn("rank", (F.col("before") + F.col("local")).cast("long")))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return map_batches(ranked, [*names, "rank"], place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its place: see ``token_pieces`` and ``packed``."""
    pieces = staged(token_pieces(docs, tokenizer_path, capacity, doc_id=doc_id, text=text), "token-pieces")
    return packed(pieces, capacity)
