"""SentencePiece encoding and decoding by vectorised merge rounds.

The distinct words of many texts lie one after another in flat numpy arrays of
symbols. In each round every word finds its minimum pair rank and merges the pairs of
that rank from the left, all words at once; the arrays are then closed up. A word
without a mergeable pair leaves the arrays.

A word ends where two characters meet that no vocabulary piece holds side by side,
as before a space, so that merges never cross its end.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidemark.llm.byte_bpe import NONE, PairTable
from tidemark.llm.tables import map_batches

SPACE = "▁"  # how pieces write a space
BLOCK_CHARS = 1 << 20
CACHED_WORDS = 250_000
GONE = np.int64(-(1 << 40))

# one replacement sign for each byte that is not part of a character
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class SentencePieces:
    """Encoder and decoder for a BPE model with byte fallback and no text normalization.

    Other models raise a ``ValueError``. Symbols are places in the pieces' merge order;
    a character without a piece is ``-1 - code point`` and becomes its bytes' ids.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self._byte_ids = np.array([i for i in ids if model.is_byte(i)], dtype="<u4")
        self._begin, self._end = model.bos_id(), model.eos_id()
        own = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if len(self._byte_ids) != 256 or any(map(model.is_unused, own)) or self._changes_text(model):
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")
        own.sort(key=lambda i: -model.get_score(i))
        self._ids = np.array(own, dtype="<u4")
        order = {model.id_to_piece(i): place for place, i in enumerate(own)}
        self._pieces = list(order)

        scores = Counter(model.get_score(i) for i in own if len(model.id_to_piece(i)) > 1)
        shared = {score for score, count in scores.items() if count > 1}
        tied = {piece for piece, place in order.items() if len(piece) > 1 and model.get_score(own[place]) in shared}
        if shared - {min(scores)} or any(part in piece for part in tied for piece in order.keys() - tied):
            raise ValueError(f"{path} has pieces of equal rank that other merges depend on")
        splits = [(order[piece[:k]], order[piece[k:]], place, piece in tied) for piece, place in order.items()
                  for k in range(1, len(piece)) if piece[:k] in order and piece[k:] in order]
        self._pairs = PairTable(*np.array([s[:3] for s in splits if not s[3]], dtype=np.int64).reshape(-1, 3).T)
        self._tied = {s[:2]: s[2] for s in splits if s[3]}

        self._symbols = -1 - np.arange(0x110000, dtype=np.int64)
        for piece, place in order.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = place
        beside = {(ord(a) << 21) | ord(b) for piece in order for a, b in zip(piece, piece[1:], strict=False)}
        self._beside = np.array(sorted(beside), dtype=np.int64)

        alone = "".join(c for c in "\t\n\x0b\x0c\r" if not any(c in piece for piece in order))
        self._word = re.compile(f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._words: dict[str, bytes] = {}

        self._bytes = [b""] * len(ids)
        for piece, i in zip(self._pieces, own, strict=True):
            self._bytes[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self._byte_ids.tolist()):
            self._bytes[i] = bytes([byte])
        self._bytes[model.unk_id()] = " ⁇ ".encode()
        self._spaced = {i for piece, i in zip(self._pieces, own, strict=True) if piece.startswith(SPACE)}
        self._silent = {i for i in ids if model.is_control(i)}

    @staticmethod
    def _changes_text(model: sentencepiece.SentencePieceProcessor) -> bool:
        probe = "  ﬁ é　  \tＡ "
        return model.decode(model.encode(probe)) != probe or model.id_to_piece(model.encode("Ａ"))[0][0] != SPACE

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Each text's ids, begin and end id included, as little-endian unsigned 32-bit integers.

        Null counts as empty; an empty text has the begin and the end id.
        """
        begin, end = (np.uint32(i).tobytes() for i in (self._begin, self._end))
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop] or "") <= BLOCK_CHARS):
                size += len(texts[stop] or "")
                stop += 1
            found = [self._word.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts[start:stop]]
            new = list(set().union(*found) - self._words.keys())
            if len(self._words) + len(new) > CACHED_WORDS:
                self._words, new = {}, list(set().union(*found))
            self._words.update(zip(new, self._encode_words(new), strict=True))
            for words in found:
                yield b"".join([begin, *map(self._words.__getitem__, words), end])
            start = stop

    def decode(self, ids: bytes) -> str:
        """The text of such ids, without the space that encoding puts before it."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        first = next((i for i in numbers if i not in self._silent), None)
        # a control id also parts the bytes of a character
        runs = [numbers] if self._silent.isdisjoint(numbers[1:-1]) else [
            list(run) for silent, run in groupby(numbers, self._silent.__contains__) if not silent]
        text = "".join(b"".join(map(self._bytes.__getitem__, run)).decode("utf-8", "each-byte") for run in runs)
        return text[first in self._spaced :]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        if not words:
            return
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        merged = self._merge(np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64), np.cumsum(sizes))
        kept = merged != GONE
        ends = np.cumsum(np.add.reduceat(kept, np.cumsum(sizes) - sizes)).tolist()
        symbols = merged[kept]
        ids = self._ids[np.maximum(symbols, 0)].tobytes()
        unknown = np.flatnonzero(symbols < 0)
        bounds = np.searchsorted(unknown, [0, *ends]).tolist()
        for k, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            if bounds[k] == bounds[k + 1]:
                yield ids[4 * start : 4 * end]
                continue
            parts, at = [], start
            for place in unknown[bounds[k] : bounds[k + 1]].tolist():
                character = chr(-1 - int(symbols[place])).encode()
                parts += [ids[4 * at : 4 * place], self._byte_ids[np.frombuffer(character, np.uint8)].tobytes()]
                at = place + 1
            yield b"".join([*parts, ids[4 * at : 4 * end]])

    def _merge(self, characters: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The symbols that stay, each at its first character's place; ``GONE`` at the others."""
        out = np.full(len(characters), GONE)
        symbols, places = self._symbols[characters], np.arange(len(characters))
        last = np.ones(len(characters), dtype=bool)
        beside = (characters[:-1] << 21) | characters[1:]
        if len(self._beside):
            at = np.minimum(np.searchsorted(self._beside, beside), len(self._beside) - 1)
            last[:-1] = self._beside[at] != beside
        last[ends - 1] = True
        ranks = self._ranks(symbols, last, np.arange(len(symbols)))
        while len(symbols):
            stops = np.flatnonzero(last) + 1
            starts = np.concatenate([[0], stops[:-1]])
            best = np.minimum.reduceat(ranks, starts)
            own = np.repeat(best, stops - starts)
            done = own == NONE
            if done.any():
                out[places[done]] = symbols[done]
                symbols, places, last, ranks, own = (a[~done] for a in (symbols, places, last, ranks, own))
                if not len(symbols):
                    break
            at = self._leftmost(symbols, last, ranks, np.flatnonzero(ranks == own))
            symbols[at] = ranks[at]
            last[at] = last[at + 1]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, places, last, ranks = symbols[keep], places[keep], last[keep], ranks[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = self._ranks(symbols, last, changed)
        if self._tied:
            self._merge_tied(out, ends)
        return out

    def _ranks(self, symbols: np.ndarray, last: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that begin at ``at``; a word's last symbol begins none."""
        found = self._pairs(symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)])
        found[last[at]] = NONE
        return found

    def _leftmost(self, symbols: np.ndarray, last: np.ndarray, ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Those of the pairs ``at`` that merging one by one, leftmost first, would merge next.

        Of overlapping pairs the left one goes first. Where a merged pair forms a better
        one with a neighbour, that one is next, and the word's later pairs wait.
        """
        run = np.cumsum(np.concatenate([[0], np.diff(at) != 1]))
        at = at[(at - at[np.searchsorted(run, run)]) % 2 == 0]
        word = np.cumsum(last)[at] - last[at]
        several = np.flatnonzero(word[1:] == word[:-1])
        if not len(several):
            return at
        # the last pair of a word has none after it to hold back
        ahead = at[several]
        merged = ranks[ahead]
        after = np.where(last[ahead + 1], -1, symbols[np.minimum(ahead + 2, len(symbols) - 1)])
        before = np.where((ahead == 0) | last[ahead - 1], -1, symbols[ahead - 1])
        joined = np.isin(ahead - 2, at) & (before >= 0)
        before = np.where(joined, merged, before)
        hasty = np.minimum(self._pairs(merged, after), self._pairs(before, merged)) <= merged
        if not hasty.any():
            return at
        waits = np.zeros(len(at), dtype=np.int64)
        waits[several[hasty] + 1] = 1
        held = np.cumsum(waits)
        first = np.searchsorted(word, word)
        return at[held == held[first]]

    def _merge_tied(self, out: np.ndarray, ends: np.ndarray) -> None:
        """Merge pieces that share the last rank, such as runs of spaces: always the leftmost pair."""
        places = np.flatnonzero(out != GONE)
        inside = np.isin(out[places], np.unique(list(self._tied)))
        word = np.searchsorted(ends, places, side="right")
        open_ = np.flatnonzero(inside[:-1] & inside[1:] & (word[:-1] == word[1:]))
        for run in np.split(open_, np.flatnonzero(np.diff(open_) != 1) + 1) if len(open_) else []:
            self._merge_run(out, places[run[0] : run[-1] + 2])

    def _merge_run(self, out: np.ndarray, places: np.ndarray) -> None:
        stack: list[tuple[int, int]] = []
        for place, symbol in zip(places.tolist(), out[places].tolist(), strict=True):
            while stack and (merged := self._tied.get((stack[-1][1], symbol))) is not None:
                place, symbol = stack.pop()[0], merged
            stack.append((place, symbol))
        out[places] = GONE
        kept = np.array(stack, dtype=np.int64)
        out[kept[:, 0]] = kept[:, 1]


@lru_cache(maxsize=2)
def _model(path: str) -> SentencePieces:
    return SentencePieces(path)


def encoded_documents(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids``: every whole text's ids as little-endian 32-bit integers, begin and end id included.

    Null and empty texts have just these two; repeated rows give repeated results, an
    empty table an empty one. Other columns are not read.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = list(_model(model_path).encode(batch.column(1).to_pylist()))
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(ids, pa.binary())],
                                          ["doc_id", "ids"])

    return map_batches(docs, [doc_id, text], convert, "doc_id long, ids binary")


def round_trip(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the ids as little-endian 32-bit integers and of the decoded text
    in UTF-8, so that a changed model or a lossy round trip shows for each document.
    Odd rows are treated as in ``encoded_documents``.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = _model(model_path)
        rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(model.decode(ids).encode()).hexdigest())
                for ids in model.encode(batch.column(1).to_pylist())]
        counts, ids_hex, text_hex = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids_hex), pa.array(text_hex)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs, [doc_id, text], convert,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
