"""Records that speak of one company in different ways.

``name_groups`` finds names that are written alike, by an exact similarity join of their
three-character pieces. Two sets that share four fifths of their pieces differ in few. With all
possible pieces dealt into more parts than that, the two are equal in some parts, so only
names that have whole parts in common are compared.

``majority_repairs`` links records by any of several ids, and takes the value that most
records of a company give.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.components import linked_groups
from tidemark.functions.schema import column
from tidemark.session import stored

# how many pieces two names may differ in; a number in between counts as the next one
DIFFERENCES = np.array([*range(9), *(int(8 * 1.25**i) for i in range(1, 60))])
PARTS_IN_PAIRS = 8  # up to so many differences, two equal parts are looked for, else one
MARKS_AT_ONCE = 40_000_000  # compared before the next ones have their turn, which bounds the disk
MARKS_PER_NAME = 30  # about
MARKS_PER_TASK = 500_000


@cache
def _accented() -> tuple[str, str]:
    """All characters that are a letter with accents, and their letters."""
    found = []
    for code in range(0xC0, sys.maxunicode + 1):
        base, *marks = unicodedata.normalize("NFD", chr(code)) if not 0xD800 <= code < 0xE000 else "-"
        if marks and all(unicodedata.category(mark) == "Mn" for mark in marks):
            found.append((chr(code), base))
    return "".join(a for a, _ in found), "".join(b for _, b in found)


def plain_name(name: Column) -> Column:
    """Lower case without accents, one space for every run of other signs and at each end; NULL without letters or digits."""
    bare = F.translate(F.regexp_replace(F.translate(F.lower(name), *_accented()), r"\p{Mn}+", ""), *_accented())
    spaced = F.regexp_replace(F.concat(F.lit(" "), bare, F.lit(" ")), r"[^\p{L}\p{Nd}]+", " ")
    return F.when(F.length(spaced) > 2, spaced)


def _pieces(text: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3))))


def _marks(pieces: np.ndarray, name: np.ndarray, size: np.ndarray, turn: int, turns: int) -> tuple[np.ndarray, np.ndarray]:
    """``name, mark``: similar names have a mark in common. ``pieces`` are hashes, each of the ``name`` beside it.

    Sets of n and m pieces that share 0.8 of all differ in (n + m) / 9 at most. For every number of
    differences that a name can have with a similar one, the pieces are dealt into one or two
    parts more; a mark stands for what the name has in one part, or in two. All turns together give all marks.
    """
    least, most = (np.searchsorted(DIFFERENCES, (size + other) // 9) for other in (-(-size * 4 // 5), size * 5 // 4))
    names, marks = [name[:0]], [pieces[:0]]
    for at in range(least.min(initial=0), most.max(initial=-1) + 1):
        own = np.flatnonzero((least <= at) & (at <= most))
        together = 2 if DIFFERENCES[at] <= PARTS_IN_PAIRS else 1
        parts = int(DIFFERENCES[at]) + together
        place = np.full(len(size), -1)
        place[own] = np.arange(len(own))
        inside = place[name] >= 0
        held = np.zeros((len(own), parts), dtype=np.int64)
        np.add.at(held, (place[name[inside]], (pieces[inside] >> 20) % parts), pieces[inside])
        for i, chosen in enumerate(combinations(range(parts), together)):
            if i % turns == turn:
                mark = np.full(len(own), hash((at, *chosen)), dtype=np.int64)
                for part in chosen:
                    mark = (mark ^ mark >> 31) * 0x5851F42D4C957F2D + held[:, part]
                names.append(own)
                marks.append(mark ^ mark >> 31)
    return np.concatenate(names), np.concatenate(marks)


def _met(part: pa.Table) -> pa.Table:
    """Pairs of names with a mark in common whose sketches allow the similarity."""
    mark = part["mark"].to_numpy()
    order = np.argsort(mark)
    mark = mark[order]
    name, sketch, size = (part[c].to_numpy()[order] for c in ("id", "sketch", "size"))
    first, step, found = np.arange(len(mark)), 1, []
    while len(first := first[first + step < len(mark)]) and len(first := first[mark[first] == mark[first + step]]):
        # a piece that only one of two names has changes one bit at most
        differing = np.bitwise_count((sketch[first] ^ sketch[first + step]).view(np.uint64)).astype(np.int64)
        near = differing * 9 <= size[first] + size[first + step]
        found.append(np.sort([name[first[near]], name[first[near] + step]], axis=0))
        step += 1
    a, b = np.unique(np.concatenate(found, axis=1), axis=1) if found else (name[:0], name[:0])
    return pa.table({"a": a, "b": b})


def similar_names(plain: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different ``plain`` texts that share at least 0.8 of all their pieces.

    Only names with a mark in common are compared (see ``_marks``): first by a sketch of 64
    bits, then by their whole sets.
    """
    sets = stored(plain.select(F.monotonically_increasing_id().alias("id"), "plain", _pieces(F.col("plain")).alias("pieces")),
                  "name-pieces")
    count = sets.count()
    turns = count * MARKS_PER_NAME // MARKS_AT_ONCE + 1
    tasks = count * MARKS_PER_NAME // turns // MARKS_PER_TASK + 1
    hashed = sets.select("id", F.transform("pieces", lambda p: F.xxhash64(p)).alias("pieces"))

    def pairs(turn: int) -> DataFrame:
        def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pieces = batch["pieces"].flatten().to_numpy()
                size = batch["pieces"].value_lengths().to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(size)), size)
                sketch = np.zeros(len(size), dtype=np.int64)
                np.bitwise_or.at(sketch, owner, np.int64(1) << (pieces & 63))
                name, mark = _marks(pieces, owner, size, turn, turns)
                yield pa.RecordBatch.from_pydict({"part": mark % tasks, "mark": mark, "id": batch["id"].to_numpy()[name],
                                                  "sketch": sketch[name], "size": size[name]})

        marks = hashed.mapInArrow(marked, "part long, mark long, id long, sketch long, size long")
        return stored(marks.groupBy("part").applyInArrow(_met, "a long, b long").distinct(), "name-pairs")

    met = reduce(DataFrame.unionAll, [pairs(turn) for turn in range(turns)]).distinct()
    left = sets.select(F.col("id").alias("a"), F.col("plain").alias("left_name"), F.col("pieces").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("plain").alias("right_name"), F.col("pieces").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (met.join(left, "a").join(right, "b")
            .where(shared * 5 >= (F.size("left") + F.size("right") - shared) * 4)
            .select(F.col("left_name").alias("a"), F.col("right_name").alias("b")))


def name_groups(records: DataFrame, name: str, unit: str) -> DataFrame:
    """Names that are written in several ways: ``name, rows, group_name, units``.

    Names whose pieces are alike by at least 0.8 are one group, also through others, and so
    are names that differ only in case, accents, spaces or punctuation. ``group_name`` is the
    name on most records (ties: first in code-point order), ``units`` the number of different
    ``unit`` values in the group. Names without a letter or digit, and those alone in their
    group, are left out.
    """
    names = (records.where(column(name).isNotNull()).groupBy(column(name).alias("name"))
             .agg(F.count(F.lit(1)).alias("rows")).withColumn("plain", plain_name(F.col("name"))))
    names = stored(names.where("plain is not null"), "names")
    linked = linked_groups(similar_names(names.select("plain").distinct()))
    grouped = names.join(linked, names["plain"] == linked["node"], "left").select(
        "name", "rows", F.coalesce("group", "plain").alias("group"))
    grouped = stored(grouped, "name-groups")
    best = F.min(F.struct((-F.col("rows")).alias("rows"), "name"))["name"]
    groups = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n"), best.alias("group_name")).where("n > 1")
    members = grouped.join(groups, "group")
    units = (records.select(column(name).alias("name"), column(unit).alias("unit")).where("unit is not null").distinct()
             .join(members.select("name", "group"), "name").select("group", "unit").distinct()
             .groupBy("group").agg(F.count(F.lit(1)).alias("units")))
    return members.join(units, "group", "left").select(
        "name", "group_name", "rows", F.coalesce("units", F.lit(0)).cast("long").alias("units"))


def majority_repairs(records: DataFrame, ids: list[str], repaired: list[str], folder: str, keep: list[str]) -> DataFrame:
    """Write ``records`` with the ``repaired`` columns set right, and return every change.

    Records that share a value of any of the ``ids`` belong together, also through others. A
    column's right value is the one on most of their records (ties: first in code-point
    order); where all are NULL, they stay. Records without any id stay as they are.

    Columns: ``keep``, column_name, old_value, new_value, votes (records with the new value).
    """
    nodes = [F.concat(F.lit(f"{i}:"), column(name)) for i, name in enumerate(ids)]
    node = F.coalesce(*nodes)
    links = [records.select(nodes[0].alias("a"), other.alias("b")) for other in nodes[1:]]
    own = records.select(node.alias("a"), node.alias("b"))
    for link in links:
        own = own.union(link)
    company = stored(linked_groups(own), "companies")

    values = [F.struct(F.lit(i).alias("place"), column(name).alias("value")) for i, name in enumerate(repaired)]
    votes = (records.select(node.alias("node"), F.inline(F.array(*values))).where("node is not null and value is not null")
             .groupBy("node", "place", "value").agg(F.count(F.lit(1)).alias("votes"))
             .join(company, "node").groupBy("group", "place", "value").agg(F.sum("votes").alias("votes")))
    most = F.min(F.struct((-F.col("votes")).alias("less"), "value"))
    right = votes.groupBy("group", "place").agg(most.alias("most"))
    right = right.groupBy("group").agg(*[F.max(F.when(F.col("place") == i, F.col("most"))).alias(f"right{i}")
                                         for i in range(len(repaired))])
    right = company.join(right, "group").drop("group")
    # how the records were goes along, so that the changes can be read from what was written
    changed = F.array_compact(F.array(*[
        F.when(F.col(f"right{i}").isNotNull() & ~column(name).eqNullSafe(F.col(f"right{i}.value")),
               F.struct(F.lit(name).alias("column_name"), column(name).alias("old_value"),
                        F.col(f"right{i}.value").alias("new_value"), (-F.col(f"right{i}.less")).alias("votes")))
        for i, name in enumerate(repaired)]))
    fixed = [F.coalesce(F.col(f"right{repaired.index(c)}.value"), column(c)).alias(c) if c in repaired else column(c)
             for c in records.columns]
    (records.withColumn("node", node).join(right, "node", "left")
     .select(*fixed, changed.alias(CHANGES)).write.parquet(folder))
    written = records.sparkSession.read.parquet(folder)
    return written.select(*[column(c) for c in keep], F.inline(CHANGES))


CHANGES = "_repairs"
