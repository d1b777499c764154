"""Byte-level BPE encoding and decoding on numpy matrices.

Distinct pieces of text are laid out as rows of token ids, grouped by length so
that little is padding. In each round every row merges its leftmost pair of
minimum rank: ranks come from a hash table over id pairs, and the row is then
closed up by one place. Rows without a mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.pieces import PieceCache
from tidemark.llm.tables import map_batches

# contractions, words, numbers, other signs, spaces: the split of the rank files' vocabularies
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

NONE = np.int64(1 << 40)
WIDE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Open-addressing hash table from id pairs to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._bits = max(4, int(np.ceil(np.log2(len(merged) * 4 + 1))))
        self._keys = np.full(1 << self._bits, -1, dtype=np.int64)
        self._values = np.full(1 << self._bits, NONE, dtype=np.int64)
        keys = (left << 32) | right
        slots = self._slots(keys)
        waiting = np.arange(len(keys))
        while len(waiting):
            free = waiting[self._keys[slots[waiting]] == -1]
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self._keys[slots[placed]] = keys[placed]
            self._values[slots[placed]] = merged[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            slots[waiting] = (slots[waiting] + 1) & (len(self._keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ (keys >> 29)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NONE`` where it doesn't merge. A negative id is padding."""
        keys = (left << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found = self._keys[slots]
        out = np.where(found == keys, self._values[slots], NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self._keys) - 1)
            found = self._keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class BytePairEncoding:
    """Encoder and decoder for one rank table; every single byte must have a rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        splits = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items()
                  for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self._pairs = PairTable(*np.array(splits, dtype=np.int64).reshape(-1, 3).T)
        self._cache = PieceCache(self._encode_pieces)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        return self._cache.ids(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        matches = [[m.encode() for m in SPLIT.findall(piece)] for piece in pieces]
        words = {word: None for found in matches for word in found}
        by_width: dict[int, list[bytes]] = {}
        for word in words:
            if (rank := self._ranks.get(word)) is not None:
                words[word] = np.uint32(rank).tobytes()
            else:
                by_width.setdefault(1 << (len(word) - 1).bit_length(), []).append(word)
        for width, group in by_width.items():
            if width > WIDE:
                words.update((word, self._merge_wide(word)) for word in group)
                continue
            for start in range(0, len(group), 1 << 15):
                part = group[start : start + (1 << 15)]
                words.update(zip(part, self._merge(part, width), strict=True))
        return [b"".join(map(words.__getitem__, found)) for found in matches]

    def _merge(self, group: list[bytes], width: int) -> list[bytes]:
        raw = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in group), np.uint8)
        ids = self._bytes[raw].reshape(len(group), width)
        sizes = np.fromiter(map(len, group), dtype=np.int64, count=len(group))
        ids[np.arange(width) >= sizes[:, None]] = -1
        ids = np.concatenate([ids, np.full((len(ids), 2), -1)], axis=1)
        ranks = self._pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        rows, out = np.arange(len(group)), [b""] * len(group)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NONE
            if done.any():
                final = ids[done]
                flat = final[final >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((final >= 0).sum(axis=1))).tolist()
                for row, start, end in zip(rows[done].tolist(), [0, *ends], ends, strict=False):
                    out[row] = flat[start:end]
            rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
            if not len(rows):
                break
            every = np.arange(len(rows))
            ids[every, at] = best
            keep = np.ones(ids.shape, dtype=bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), -1)
            ranks[every, at] = self._pairs(best, ids[every, at + 1])
            inner = every[at > 0]
            ranks[inner, at[inner] - 1] = self._pairs(ids[inner, at[inner] - 1], best[inner])
            # one column of padding is always enough
            if ids.shape[1] > 3:
                continue
            ids = np.concatenate([ids, np.full((len(ids), 1), -1)], axis=1)
            ranks = np.concatenate([ranks, np.full((len(ranks), 1), NONE)], axis=1)
        return out

    def _merge_wide(self, word: bytes) -> bytes:
        """One very long word. A round merges every pair of the minimum rank, from the left.

        A merged token only forms pairs of higher rank, so this equals merging one by one.
        """
        ids = self._bytes[np.frombuffer(word, np.uint8)]
        while len(ids) > 1:
            ranks = self._pairs(ids[:-1].copy(), ids[1:].copy())
            best = ranks.min()
            if best == NONE:
                break
            at = np.flatnonzero(ranks == best)
            run = np.cumsum(np.concatenate([[0], np.diff(at) != 1]))
            first = at[np.searchsorted(run, run)]
            at = at[(at - first) % 2 == 0]
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids.astype("<u4").tobytes()


@lru_cache(maxsize=2)
def _encoding(path: str) -> BytePairEncoding:
    return BytePairEncoding(read_ranks(path))


def encoded_documents(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids``: every whole text's token ids as little-endian 32-bit integers.

    Null and empty texts have no ids; repeated rows give repeated results.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = list(_encoding(ranks_path).encode(batch.column(1).to_pylist()))
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(ids, pa.binary())],
                                          ["doc_id", "ids"])

    return map_batches(docs, [doc_id, text], convert, "doc_id long, ids binary")


def round_trip(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the ids as little-endian 32-bit integers and of the decoded
    bytes, so that a tokenizer change or a lossy round trip shows per document.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding = _encoding(ranks_path)
        rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoding.decode(ids)).hexdigest())
                for ids in encoding.encode(batch.column(1).to_pylist())]
        counts, ids_hex, text_hex = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids_hex), pa.array(text_hex)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs, [doc_id, text], convert,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
