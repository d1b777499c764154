"""Fill-in-the-middle training texts by secondary sort.

A document is cut into a prefix, a middle and a suffix at random units (words with the
space before them). Its parts leave the first task as pieces of some thousand units,
keyed by document and place in the output. Sorting the pieces within partitions puts
every output in order, so that a reader streams it with the memory of one piece;
sorting them by their place in the original gives the document back.

All choices come from a hash of the seed and the document's id, so a repeated or
resumed run gives the same output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textblocks import blocks, words

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ORIGINAL_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

KEY = ["doc_id", "text_hash"]
PIECES = "doc_id long, text_hash long, place long, form string, units long, piece binary"
DIGESTS = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, "
           "output_sha256 string, restored_sha256 string")


def _choice(seed: int, doc_id: int | None) -> list[int]:
    """Four independent numbers below 2**32 for one document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[4 * k : 4 * k + 4], "big") for k in range(4)]


def _pieces(text: bytes, ends: np.ndarray, choice: list[int], rates: tuple[int, int],
            units: int) -> tuple[str, list[bytes]]:
    """The form of one document's output, and the output in pieces.

    ``ends`` has the byte after each unit. Every part of a rearranged document begins
    with its marker, which stands at the start of a piece and nowhere else.
    """
    n = len(ends)
    if not n or choice[2] % 100 >= rates[0] or any(marker in text for marker in ORIGINAL_ORDER):
        return "plain", _chunks(b"", text, ends, 0, n, units)
    low, high = sorted(h % (n + 1) for h in choice[:2])
    form = "spm" if choice[3] % 100 < rates[1] else "psm"
    spans = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, n)}
    return form, [piece for marker in ORDERS[form] for piece in _chunks(marker, text, ends, *spans[marker], units)]


def _chunks(marker: bytes, text: bytes, ends: np.ndarray, first: int, last: int, units: int) -> list[bytes]:
    cuts = [int(ends[k - 1]) if k else 0 for k in [*range(first, last, units), last]]
    found = [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)] or [b""]
    return [marker + found[0], *found[1:]]


def infill_pieces(docs: DataFrame, seed: int = 42, infilled_percent: int = 50, suffix_first_percent: int = 80,
                  units: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's output in pieces of at most ``units`` units, in order.

    Columns: ``doc_id, text_hash, place, form, units, piece``; joining the pieces of a
    document by ``place`` gives its output. ``units`` is the whole document's count.
    ``form`` is 'psm' or 'spm' for parts in that order behind their markers, or 'plain'
    for a text left as it is: an empty one, one that holds a marker, or one not chosen.

    Null counts as empty. Rows that share an id are told apart by their text; a repeated
    row repeats its pieces. An empty table gives an empty one, and other columns are not read.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, hashes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for block in blocks(batch.column(2)):
                rows, found = [], words(block)
                for k in range(len(block)):
                    start, end = int(block.bounds[k]), int(block.bounds[k + 1])
                    ends = found.ends[found.row_bounds[k] : found.row_bounds[k + 1]] - start
                    if end > start and (not len(ends) or ends[-1] < end - start):  # spaces at the end
                        ends = np.append(ends, end - start)
                    row = block.first_row + k
                    form, pieces = _pieces(block.data[start:end].tobytes(), ends, _choice(seed, names[row]),
                                           (infilled_percent, suffix_first_percent), units)
                    rows += [(names[row], hashes[row], place, form, len(ends), piece)
                             for place, piece in enumerate(pieces)]
                yield _batch(rows, PIECES)

    keyed = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.xxhash64(f"`{text}`").alias("text_hash"),
                        F.col(f"`{text}`").alias("text"))
    return keyed.mapInArrow(convert, PIECES).repartition(*KEY).sortWithinPartitions(*KEY, "place")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields, strict=True)],
                                      [name for name, _ in fields])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple[dict, int]]]]:
    """Documents of sorted pieces, each piece once with the number of times that it comes."""

    def counted(rows: Iterator[dict]) -> Iterator[tuple[dict, int]]:
        for _, same in groupby(rows, key=lambda row: row["place"]):
            first = next(same)
            yield first, 1 + sum(1 for _ in same)

    rows = (row for batch in batches for row in batch.to_pylist())
    for key, own in groupby(rows, key=lambda row: (row["doc_id"], row["text_hash"])):
        yield key, counted(own)


def _characters(text: bytes) -> int:
    return len(text) - int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80))


REORDERED = ("doc_id long, text_hash long, place long, copies long, n long, form string, prefix_chars long, "
             "middle_chars long, output_sha256 string, piece binary")


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """The original of every output of ``infill_pieces``, read from the output alone, in order.

    Markers are taken off and pieces sorted by their place in the original. A document's
    first row (place -1) has no piece but what was seen on the way: how often the row
    comes (``copies``), units, form, code points of prefix and middle, and the output's digest.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for key, own in _documents(batches):
            digest, part, chars = hashlib.sha256(), None, dict.fromkeys([PREFIX, SUFFIX, MIDDLE, None], 0)
            for row, copies in own:
                piece = row["piece"]
                digest.update(piece)
                if row["form"] != "plain" and piece[:3] in ORIGINAL_ORDER:
                    part, piece = piece[:3], piece[3:]
                chars[part] += _characters(piece)
                place = (ORIGINAL_ORDER.get(part, 0) << 48) + row["place"]
                rows.append((*key, place, None, None, None, None, None, None, piece))
                size += len(piece)
                if size > 1 << 22 or len(rows) >= 10_000:
                    yield _batch(rows, REORDERED)
                    rows, size = [], 0
            counts = (None, None) if row["form"] == "plain" else (chars[PREFIX], chars[MIDDLE])
            rows.append((*key, -1, copies, row["units"], row["form"], *counts, digest.hexdigest(), None))
        if rows:
            yield _batch(rows, REORDERED)

    # the pieces of a document are in one partition already, so sorting again moves nothing
    return pieces.mapInArrow(convert, REORDERED).sortWithinPartitions(*KEY, "place")


def infill_digests(pieces: DataFrame) -> DataFrame:
    """Each document's output and restored original as counts and digests, one row for each document row.

    ``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256``: units,
    form, code points of prefix and middle (null if plain), and digests of the UTF-8 texts.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for (doc_id, _), own in _documents(batches):
            seen, _ = next(own)
            digest = hashlib.sha256()
            for row, _ in own:
                digest.update(row["piece"])
            rows += seen["copies"] * [(doc_id, seen["n"], seen["form"], seen["prefix_chars"], seen["middle_chars"],
                                       seen["output_sha256"], digest.hexdigest())]
            if len(rows) >= 10_000:
                yield _batch(rows, DIGESTS)
                rows = []
        if rows:
            yield _batch(rows, DIGESTS)

    return restored_pieces(pieces).mapInArrow(convert, DIGESTS)
