"""Text that the landing scan leaves unread because it follows a unit's first JSON value.

Finding where a JSON value ends needs a parser that reports its position, which Spark's
JSON functions do not, so texts go through Python's in Arrow batches.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = re.compile(r"[ \t\r\n]*")
_DECODER = json.JSONDecoder()


def _objects(value: object) -> int:
    """Records that a JSON value holds: itself, or an array's direct elements."""
    return sum(isinstance(v, dict) for v in (value if isinstance(value, list) else [value]))


def unread_part(text: str) -> tuple[int, int] | None:
    """Records and characters after the first JSON value; None when only white space follows."""
    try:
        _, end = _DECODER.raw_decode(text, _SPACE.match(text, text.startswith("﻿")).end())
    except (ValueError, RecursionError):
        return None
    at = _SPACE.match(text, end).end()
    if at == len(text):
        return None
    chars, found = len(text[at:].rstrip(" \t\r\n")), 0
    while at < len(text):
        try:
            value, end = _DECODER.raw_decode(text, at)
        except (ValueError, RecursionError):
            break
        found += _objects(value)
        at = _SPACE.match(text, end).end()
    return found, chars


def unread_text_report(unit_rows: DataFrame) -> DataFrame:
    """Good units whose text goes on after the value that is read, with the records lost there.

    A unit that only a lenient parser can read, or nested too deep for Python's, is not reported.
    """

    @F.pandas_udf("records bigint, chars bigint")
    def rest(texts: pd.Series) -> pd.DataFrame:
        parts = [unread_part(text) or (None, None) for text in texts]
        return pd.DataFrame(parts, columns=["records", "chars"], dtype="Int64")

    good = unit_rows.where(F.col("reason").isNull()).select(
        "source", "path", "line", F.array_size("records").cast("bigint").alias("records_read"), "text")
    return (good.withColumn("rest", rest("text")).where(F.col("rest.chars").isNotNull())
            .select("source", "path", "line", "records_read", F.col("rest.records").alias("records_unread"),
                    F.col("rest.chars").alias("unread_chars")))
