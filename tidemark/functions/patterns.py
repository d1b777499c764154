"""Rule patterns: validation, name matching and value matching.

Rules are written as Python regular expressions matched from the first
character (``re.match``).  Column names are matched on the driver with
Python's ``re`` while the plan is built (they are schema metadata).  Values
are matched on the executors with Spark's ``rlike``, a Java unanchored
search, so each pattern is translated:

* ``\\A(?:...)`` anchors the search at the start;
* flag ``U`` makes ``\\d``, ``\\w``, ``\\b`` and ``\\s`` Unicode-aware, as in
  Python;
* flag ``d`` makes ``\\n`` the only line terminator, so ``$`` matches at the
  end or before a final ``\\n`` exactly as Python's ``$`` does;
* Python's ``\\Z`` (end of text) is Java's ``\\z``.

Python-only syntax such as named groups ``(?P<name>...)`` has no Java
equivalent and is rejected up front.
"""

from __future__ import annotations

import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

# a repetition count: {n}, {n,}, {,m} or {n,m}
_TIMES = re.compile(r"\{(\d+(?=[,}])|(?=,))((?:,\d*)?)\}")
_PYTHON_ONLY = ("(?P",)
_DATE_WORD = re.compile(r"\b(?:date|datetime)\b", re.IGNORECASE)


def pattern_problem(pattern: str | None) -> str | None:
    """Why a rule pattern cannot be used, or None when it can."""
    if pattern is None:
        return None
    if any(token in pattern for token in _PYTHON_ONLY):
        return "bad pattern"
    try:
        re.compile(pattern)
    except re.error:
        return "bad pattern"
    return None


def picks(pattern: str, name: str) -> bool:
    """Whether a FIELD pattern picks a column name (match from its first character)."""
    return re.match(pattern, name) is not None


def to_java(pattern: str) -> str:
    """A Java pattern for ``rlike`` that behaves like Python's ``re.match``.

    Signs that are ordinary text in Python but syntax in Java are escaped: a brace that
    is no repetition, and ``[`` or ``&`` inside a character class.
    """
    out, at, class_start = [], 0, None
    while at < len(pattern):
        sign, size = pattern[at], 1
        if sign == "\\":
            sign, size = pattern[at : at + 2], 2
            sign = r"\z" if sign == r"\Z" and class_start is None else sign
        elif class_start is not None:
            if sign == "]" and at > class_start:
                class_start = None
            elif sign in "[]&":
                sign = "\\" + sign
        elif sign == "[":
            if pattern[at + 1 : at + 2] == "^":
                sign, size = "[^", 2
            class_start = at + size
        elif sign == "{":
            times = _TIMES.match(pattern, at)
            if times:
                sign, size = f"{{{times[1] or 0}{times[2]}}}", len(times[0])
            else:
                sign = r"\{"
        out.append(sign)
        at += size
    return "(?Ud)\\A(?:" + "".join(out) + ")"


def compiles(spark: SparkSession, pattern: str) -> bool:
    """Whether Spark's regex engine accepts the translated pattern."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(to_java(pattern))
    except IllegalArgumentException:
        return False
    return True


def name_has_format(name: str, format_type: str) -> bool:
    """Name check of FORMAT rules: STRING always passes, DATE needs a leading date word."""
    if format_type == "STRING":
        return True
    if format_type == "DATE":
        return _DATE_WORD.match(name) is not None
    return False
