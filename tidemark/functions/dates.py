"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column, dtype: T.DataType | None = None) -> Column:
    """UTC calendar date of a timestamp (a wall-clock date for timestamp_ntz)."""
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        return F.to_date(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


_TOKENS = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def format_regex(fmt: str) -> str:
    """Anchored regex of the exact written shape of a date format (ASCII digits)."""
    out, i = [], 0
    while i < len(fmt):
        for token, rx in _TOKENS.items():
            if fmt.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "\\A" + "".join(out) + "\\z"


def real_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """True when the whole text is an existing Gregorian date (year 1-9999) in ``fmt``."""
    parsed = F.try_to_date(text, fmt)
    return (
        F.coalesce(text.rlike(format_regex(fmt)), F.lit(False))
        & parsed.isNotNull()
        & F.coalesce(F.year(parsed) >= 1, F.lit(False))
    )


def date_text(c: Column, dtype: T.DataType, fmt: str = "yyyy-MM-dd") -> Column | None:
    """A value's text for date rules: the string, or the UTC date written in ``fmt``."""
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return c
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.date_format(utc_date(c, dtype), fmt)
    return None
