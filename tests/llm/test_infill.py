"""Fill-in-the-middle texts against a plain model, on texts made up for the test."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tidemark.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", "  \n ", "a", "a b ", " x  y\x1cz\n", "é ß <P> x", "<S", "<<M", "\U0001f642 " * 3, "w " * 30_000, "same words"] * 10


def output(doc_id: int | None, text: str | None) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and the whole output."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    choice = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(h % (len(units) + 1) for h in choice[:2])
    if not text or re.search("<[PSM]>", text) or choice[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if choice[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def table(spark):
    # repeated rows, rows that share an id, rows without one, and a column named like the operator's own
    rows = [*enumerate(TEXTS), (5, "same words"), (5, "same words"), (5, "other words here"), (None, "no id"), (None, None)]
    return rows, spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, place int")


def test_digests_equal_a_plain_model(spark):
    rows, docs = table(spark)
    want = []
    for doc_id, text in rows:
        n, form, prefix, middle, whole = output(doc_id, text)
        want.append((doc_id, n, form, prefix, middle, sha(whole), sha(text)))
    for units in (3, 4096):
        got = infill.infill_digests(infill.infill_pieces(docs, units=units)).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert infill.infill_digests(infill.infill_pieces(docs.limit(0))).count() == 0


def test_pieces_join_to_the_output_in_order(spark):
    _, docs = table(spark)
    pieces = infill.infill_pieces(docs.where("doc_id < 100 and doc_id != 5"), units=2)
    found: dict[int, bytes] = {}
    for row in pieces.collect():
        found[row.doc_id] = found.get(row.doc_id, b"") + row.piece
    assert {i: text.decode() for i, text in found.items()} == {i: output(i, TEXTS[i])[4] for i in range(100) if i != 5}
    assert pieces.where(F.length("piece") > 60_000).count() == 0
