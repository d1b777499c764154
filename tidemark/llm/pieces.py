"""Tokenizing whole texts through their distinct pieces.

Byte-level BPE tokenizers split a text by a pattern whose matches never join
two runs of non-space characters. A text is therefore cut into small pieces
(a run with the space before it, or spaces), each distinct piece is encoded
once per worker, and a text's ids are its pieces' ids in a row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
_CUT = re.compile(f"(?<=[^{SPACE}])(?= [^{SPACE}])")

SEGMENT = 1 << 20


def segments(text: str) -> Iterator[str]:
    """A very long text in parts that tokenize alone as they do together."""
    start = 0
    while len(text) - start > SEGMENT and (cut := _CUT.search(text, start + SEGMENT)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class PieceCache:
    """Encodes texts to little-endian 32-bit ids; ``encode`` gets distinct new pieces.

    Pieces are kept in two generations: when the young one is full it becomes the
    old one, and pieces met again move back. What is forgotten is encoded anew.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 250_000) -> None:
        self._encode = encode
        self._limit = limit
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def ids(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Each text's ids as bytes; null counts as empty."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end] or "") <= SEGMENT):
                size += len(texts[end] or "")
                end += 1
            if size > 2 * SEGMENT:
                yield b"".join(self._joined([_PIECE.findall(part)])[0] for part in segments(texts[start] or ""))
            else:
                yield from self._joined([_PIECE.findall(text or "") for text in texts[start:end]])
            start = end

    def _joined(self, texts: list[list[str]]) -> list[bytes]:
        needed = set().union(*texts)
        missing = needed - self._young.keys()
        if len(self._young) + len(missing) > self._limit:
            self._old, self._young, missing = self._young, {}, needed
        new = []
        for piece in missing:
            if (ids := self._old.get(piece)) is None:
                new.append(piece)
            else:
                self._young[piece] = ids
        self._young.update(zip(new, self._encode(new), strict=True))
        return [b"".join(map(self._young.__getitem__, pieces)) for pieces in texts]
