"""Conversations formatted by a template, with the parts a model learns from marked.

Rows of a conversation are sorted by turn and stream through the template, so a
conversation of any length takes the memory of one turn. Control strings inside
texts are escaped: a text can never open or close a turn, and unescaping gives it
back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.templates import compile_template

# strings that mark turns, here or in other common chat formats
CONTROLS = ["<|turn|>", "<|says|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>",
            "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

TEMPLATE = (
    "{% for message in messages %}<|turn|>{{ message.role | escape }}<|says|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>{% endfor %}")

_RISKY = re.compile(r"\\|(?=(?:" + "|".join(map(re.escape, CONTROLS)) + r"))(.)", re.S)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """A backslash before every backslash and after the first sign of every control string."""
    return _RISKY.sub(lambda match: match[1] + "\\" if match[1] else "\\\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def formatted_turns(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id, text, loss``: the formatted text in parts, a conversation's parts in order.

    ``rows`` has ``conv_id, turn, role, text``; null texts and roles are empty, and
    rows of one turn follow each other by role and text. ``loss`` holds the code
    point spans of the part that a model learns from. The result is partitioned by
    conversation; joining a conversation's parts gives its whole text.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        records = (record for batch in batches for record in batch.to_pylist())
        ready: list[tuple[int, str, list[list[int]]]] = []

        def message(record: dict) -> dict:
            return {"role": record["role"] or "", "text": record["text"] or ""}

        for conv_id, turns in groupby(records, key=lambda record: record["conv_id"]):
            seen = 0

            def pulled(turns: Iterator[dict] = turns) -> Iterator[dict]:
                nonlocal seen
                for record in turns:
                    seen += 1
                    yield message(record)

            part, spans, size, last = [], [], 0, 1
            for text, learned in render(pulled()):
                if seen > last:
                    ready.append((conv_id, "".join(part), spans))
                    part, spans, size, last = [], [], 0, seen
                    if len(ready) >= 1000:
                        yield as_batch(ready)
                        ready = []
                if learned and text:
                    spans.append([size, size + len(text)])
                part.append(text)
                size += len(text)
            ready.append((conv_id, "".join(part), spans))
        if ready:
            yield as_batch(ready)

    def as_batch(ready: list) -> pa.RecordBatch:
        ids, texts, spans = zip(*ready, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(texts), pa.array(spans, pa.list_(pa.list_(pa.int64())))],
            ["conv_id", "text", "loss"])

    ordered = (rows.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))
    return ordered.mapInArrow(convert, "conv_id long, text string, loss array<array<long>>")


def formatting_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: what a trainer sees, as counts and digests.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    The digests are of each turn's role, a line break, its text and a line break,
    and of all unescaped text under the loss spans.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = []
        for conv_id, own in groupby(parts, key=lambda part: part["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for part in own:
                chars += len(part["text"])
                for role, text in _TURN.findall(part["text"]):
                    n_turns += 1
                    turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                for start, end in part["loss"]:
                    learned = unescape(part["text"][start:end])
                    loss_chars += len(learned)
                    loss.update(learned.encode())
            rows.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        if rows:
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)

    return formatted.mapInArrow(convert, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
