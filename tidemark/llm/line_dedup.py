"""Repeated passages removed by winnowing over the hashes of words.

A passage is any run of at least ``min_words`` words, wherever it starts or ends: in the
middle of a sentence, on one line or over several. Spaces between words don't count.

1. *Winnowing.* Of every window of ``min_words`` words, the half window with the smallest
   hash is the fingerprint. The choice depends on the window's words alone, so two copies
   of a passage always share fingerprints; neighbouring windows mostly share theirs too,
   which leaves about one fingerprint for ten words.
2. *Joining positions.* The windows that share a fingerprint are one stretch of text.
   Stretches are sorted by fingerprint, text hash and place, so that all places of one
   stand in a row. Every place but the first is a later copy.
3. *Extending.* A passage may end inside a stretch, which then differs from its copy.
   First places whose fingerprint also stands in another stretch are therefore compared
   window by window, which extends a match both ways up to the last repeated word.
4. *Deleting.* Words covered by a later copy are cut from the text. The first copy,
   by document id and position, stays whole.

Both sorts are shuffles by range, which also cut through the places of a passage
that a third of all documents share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches, staged
from tidemark.llm.textblocks import Block, SpanHasher, Words, blocks, words

MIN_WORDS = 35
# hashing goes through a text several times, which is faster within the processor's cache
SMALL_BLOCK = 1 << 17


LATER, OPEN, LAST = 0, 1, 2


def _word_hashes(block: Block, found: Words) -> SpanHasher:
    """Hashes of any run of a block's words."""
    return SpanHasher(SpanHasher(block.data)(found.starts, found.ends))


def _stretches(block: Block, min_words: int) -> tuple[np.ndarray, ...]:
    """Row, fingerprint, text hash, first and last window of every stretch.

    A window is named by the place of its first word in the row.
    """
    found = words(block)
    half = (min_words + 1) // 2
    hashed = _word_hashes(block, found)
    at = np.arange(max(len(found.starts) - half + 1, 0))
    halves = hashed(at, at + half)
    # the leftmost smallest half of each window, from spans of halves that double in length
    least, spread = at, 1
    while spread < min_words - half + 1:
        step = min(spread, min_words - half + 1 - spread)
        left, right = least[: max(len(least) - step, 0)], least[step:]
        least = np.where(halves[right] < halves[left], right, left)
        spread += step
    row = np.repeat(np.arange(len(block)), np.diff(found.row_bounds))[: len(least)]
    whole = np.flatnonzero(at[: len(least)] + min_words <= found.row_bounds[row + 1])
    row, least = row[whole], least[whole]
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    opening = np.flatnonzero(new)
    first, last = whole[opening], whole[np.append(opening[1:], len(whole))[: len(opening)] - 1]
    row, mark = row[opening], halves[least[opening]]
    return row, mark, hashed(first, last + min_words), first - found.row_bounds[row], last - found.row_bounds[row]


def _all_stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """``mark, run, id, windows``: every stretch with its windows, the first times 2^32 plus the last."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        ids = np.asarray(batch.column(0))
        for block in blocks(batch.column(1), SMALL_BLOCK):
            row, mark, run, first, last = _stretches(block, min_words)
            parts.append([mark.view(np.int64), run.view(np.int64), ids[block.first_row + row], (first << 32) + last])
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["mark", "run", "id", "windows"])

    return map_batches(docs, ["id", "text"], convert, "mark long, run long, id long, windows long")


def _later_stretches(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sweep sorted stretches: later copies are given as word spans (``LATER``).

    First places whose fingerprint also stands in another stretch are given with their
    windows (``OPEN``). So are those at a partition's borders, as their fingerprint may go
    on in the next one.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, several = np.empty((4, 0), dtype=np.int64), True  # the current stretch's first place
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([first, np.stack([np.asarray(column) for column in batch.columns])], axis=1)
            new = np.ones(rows.shape[1], dtype=bool)
            new[1:] = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
            heads = np.flatnonzero(new)
            shared = rows[0, heads[1:]] == rows[0, heads[:-1]]
            before = np.concatenate([[several], shared])
            unsure = rows[2:, heads[:-1][before[:-1] | shared]]
            later = np.flatnonzero(~new)
            head = heads[np.cumsum(new)[later] - 1]
            start, end = rows[3, later] >> 32, (rows[3, later] & 0xFFFFFFFF) + min_words
            # a passage that overlaps its own first copy loses only what lies behind that copy
            same = rows[2, later] == rows[2, head]
            start[same] = np.maximum(start[same], (rows[3, head[same]] >> 32) + min_words)
            given = (start < end) & ~(same & (rows[3, later] == rows[3, head]))
            yield _placed(rows[2, later[given]], (start[given] << 32) + end[given], LATER)
            yield _placed(*unsure, OPEN)
            first, several = rows[:, heads[-1:]], before[-1]
        yield _placed(*first[2:], OPEN)

    return sweep


def _placed(ids: np.ndarray, spans: np.ndarray, kind: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(spans), pa.array(np.full(len(ids), kind))],
                                      ["id", "span", "kind"])


def _windows(marked: DataFrame, min_words: int) -> DataFrame:
    """Every window named in ``id, text, windows``: hashes of its first half and of all its words, and its word span."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        ids, named = np.asarray(batch.column(0)), batch.column(2)
        bounds, named = np.asarray(named.offsets), np.asarray(named.values)
        for block in blocks(batch.column(1), SMALL_BLOCK):
            found = words(block)
            own = bounds[block.first_row : block.first_row + len(block) + 1]
            first, last = named[own[0] : own[-1]] >> 32, named[own[0] : own[-1]] & 0xFFFFFFFF
            sizes = last - first + 1
            row = np.repeat(np.repeat(np.arange(len(block)), np.diff(own)), sizes)
            start = np.arange(len(row)) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
            at, hashed = start + found.row_bounds[row], _word_hashes(block, found)
            parts.append([hashed(at, at + (min_words + 1) // 2).view(np.int64), hashed(at, at + min_words).view(np.int64),
                          ids[block.first_row + row], start, start + min_words])
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          ["mark", "run", "id", "start", "end"])

    return map_batches(marked, ["id", "text", "windows"], convert,
                       "mark long, run long, id long, start long, end long")


def _later_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep sorted windows and give those with an earlier place (``LATER``).

    A partition's first group may go on from the partition before. Its first row may
    then be a later place as well, and others in that row's document may overlap the
    true first one; they are given as ``OPEN``, and the first place of the last group
    as ``LAST``.
    """
    names = ["mark", "run", "id", "start", "end"]
    first = None  # the current group's first row
    opening = True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([np.asarray(batch.column(name)) for name in names])
        if first is None:
            first = rows[:, :1]
        rows = np.concatenate([first, rows], axis=1)
        new = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
        head = np.maximum.accumulate(np.where(new, np.arange(1, rows.shape[1]), 0))
        is_open = opening & (head == 0) & (rows[2, 1:] == rows[2, 0])
        later = ~new & ~is_open
        kind = np.where(is_open, OPEN, LATER)
        start = rows[3, 1:].copy()
        # a passage that overlaps its own first copy loses only what lies behind that copy
        same = later & (rows[2, 1:] == rows[2, head])
        start[same] = np.maximum(start[same], rows[4, head[same]])
        given = is_open | (later & (start < rows[4, 1:]))
        out = np.stack([*rows[:3, 1:], start, rows[4, 1:], kind])[:, given]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in out], [*names, "kind"])
        opening = opening and head[-1] == 0
        first = rows[:, head[-1]][:, None]
    if first is not None and not opening:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in [*first, np.array([LAST])]], [*names, "kind"])


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """``id, spans``: per document the runs of words that are later copies of a passage.

    A span is its first word's place times 2^32 plus the place behind its last word.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    texts = texts.where("id is not null")
    order = ["mark", "run", "id", "windows"]
    # a shuffle by range reads its input twice
    stretches = staged(_all_stretches(texts, min_words), "passage-stretches").repartitionByRange(parts, *order)
    found = staged(stretches.sortWithinPartitions(*order).mapInArrow(
        _later_stretches(min_words), "id long, span long, kind long"), "passage-places")
    unsure = found.where(F.col("kind") == OPEN).groupBy("id").agg(F.collect_set("span").alias("windows"))
    windows = staged(_windows(texts.join(unsure, "id"), min_words), "passage-windows")
    order = ["mark", "run", "id", "start"]
    swept = staged(windows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        _later_places, "mark long, run long, id long, start long, end long, kind long"), "passage-ends")
    # at most two groups of each partition lie on a border, which bounds this table
    border = swept.where(F.col("kind") != LATER)
    first = border.groupBy("mark", "run").agg(F.min(F.struct("id", "start", "end")).alias("first"))
    start = F.when(F.col("id") == F.col("first.id"), F.greatest("start", "first.end")).otherwise(F.col("start"))
    settled = (border.where(F.col("kind") == OPEN).join(F.broadcast(first), ["mark", "run"])
               .where("id != first.id or start != first.start").select("id", start.alias("start"), "end"))
    ends = swept.where(F.col("kind") == LATER).select("id", "start", "end").union(settled).where("start < end")
    later = found.where(F.col("kind") == LATER).select("id", "span").union(
        ends.select("id", F.expr("shiftleft(start, 32) + end")))
    return later.groupBy("id").agg(F.collect_set("span").alias("spans"))


def _cut(data: bytes, starts: list[int], ends: list[int]) -> str:
    """The text without the byte spans, which are in order and apart."""
    head = b"".join(data[a:b] for a, b in zip([0, *ends[:-1]], starts, strict=True))
    rest = data[ends[-1] :]
    # spaces that only parted a cut from the text's start or end go with it
    if not head.strip():
        head, rest = b"", rest.lstrip()
    if not rest.strip():
        head, rest = head.rstrip(), b""
    return (head + rest).decode()


def _without_spans(texts: pa.Array, marked: pa.Array) -> Iterator[tuple[str, int]]:
    """Each text without its word spans, and the number of separate cuts."""
    bounds, spans = np.asarray(marked.offsets), np.asarray(marked.values)
    for block in blocks(texts):
        found, data = words(block), block.data.tobytes()
        for row in range(len(block)):
            own = np.sort(spans[slice(*bounds[block.first_row + row :][:2])])
            starts, reach = own >> 32, np.maximum.accumulate(own & 0xFFFFFFFF)
            apart = np.flatnonzero(starts[1:] > reach[:-1])
            first = found.row_bounds[row] + starts[np.append(0, apart + 1)]
            last = found.row_bounds[row] + reach[np.append(apart, -1)] - 1
            begin, end = block.bounds[row : row + 2]
            yield _cut(data[begin:end], (found.starts[first] - begin).tolist(), (found.ends[last] - begin).tolist()), len(first)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                    cuts: str = "n_cuts", drop_emptied: bool = False) -> DataFrame:
    """``docs`` with later copies of passages cut from ``text``, plus the number of cuts.

    All other columns stay as they are; a column already named like ``cuts`` is
    replaced. Null and empty texts and texts without a repeated passage are
    unchanged. Rows with the same id and text count as one document. With
    ``drop_emptied`` a document of which nothing is left is dropped.
    """
    docs = docs.drop(cuts)
    spans = repeated_spans(docs, doc_id, text, min_words).select(
        F.col("id").alias("__spans_id"), F.col("spans").alias("__spans"))
    joined = docs.join(spans, F.col(f"`{doc_id}`") == F.col("__spans_id"), "left").drop("__spans_id")
    names, place = docs.columns, docs.columns.index(text)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [batch.column(i) for i in range(len(names))]
        marked, counts = batch.column(len(names)), np.zeros(batch.num_rows, dtype=np.int64)
        hit = np.flatnonzero(np.asarray(marked.is_valid()))
        keep = np.ones(batch.num_rows, dtype=bool)
        if len(hit):
            texts = columns[place].to_pylist()
            chosen = pa.array(hit)
            for row, found in zip(hit, _without_spans(columns[place].take(chosen), marked.take(chosen)), strict=True):
                texts[row], counts[row] = found
                keep[row] = not drop_emptied or bool(texts[row].strip())
            columns[place] = pa.array(texts, columns[place].type)
        out = pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*names, cuts])
        return out if keep.all() else out.filter(pa.array(keep))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return map_batches(joined, [*names, "__spans"], convert, f"{schema}, `{cuts}` long")
