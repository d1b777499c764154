"""Personal data found by strict patterns and a semi-Markov conditional random field.

Strict patterns give e-mail addresses, IP addresses, card numbers and phone numbers in
their standard writing. The random field adds what they miss: credentials, and the same
kinds in other writings, such as a phone number without its plus sign.

The field scores whole segments of up to a few words, so a feature can see all of a
candidate: its shape, its number of digits, its check digit, the word before it. Dynamic
programming over bounded segments then chooses boundaries and kinds together. It is
trained by conditional likelihood on passages of the corpus that the strict patterns
label, some of them rewritten so that the field learns more than the patterns know.
Credentials are rare, so some passages get a made-up one to learn from.

Only the surroundings of digits, at signs and words for credentials are scored; every
text is read as a whole.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import hash_chosen, map_batches

Span = tuple[str, int, int]

BASE = ["email", "ip", "card", "phone"]
KINDS = ["other", *BASE, "secret"]
SEGMENT_WORDS = 4
SAMPLE_DOCUMENTS = 6000
SAMPLE_PASSAGES = 800
TRAINING_STEPS = 2700
FEATURES = 1 << 13

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOCAL = LETTERS + "0123456789._%+-"
# possessive repeats match the same here, and remember nothing for each part of a very long match
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRETS = [re.compile(r"\bAKIA[0-9A-Z]{16}\b"),
            re.compile(r"""(?:password|passwd|token|secret|api_?key)\s*[=:]\s*["']?[^\s"']{12,}["']?""", re.I)]
_HOT = re.compile(r"[0-9@]")
_OPENS = re.compile(r"[0-9@]|password|passwd|token|secret|api_?key", re.I)
_WORD = re.compile(r"\S+")
_CLASSES = [(re.compile("[0-9]+"), "9"), (re.compile("[a-z]+"), "a"), (re.compile("[A-Z]+"), "A"),
            (re.compile(r"[^\x00-\x7f]+"), "u")]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) << (place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(sign for sign in text if "0" <= sign <= "9")


def _without_zeros(digits: str) -> str:
    return digits.lstrip("0")


def strict_spans(text: str) -> list[Span]:
    """Standard writings, leftmost and without overlap per kind, by start and then kind."""
    found: list[Span] = []
    end = 0
    at = text.find("@")
    while at >= 0:
        local = text[end:at]
        start = end + len(local.rstrip(_LOCAL))
        if start < at and (match := _DOMAIN.match(text, at)):
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    if _HOT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part) <= 3 and int(part or 0) <= 255 for part in map(_without_zeros, m[0].split(".")))]
        found += [("card", *m.span()) for m in _CARD.finditer(text)
                  if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits)]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda span: (span[1], BASE.index(span[0])))


def passages(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words with a digit, an at sign or a word for credentials, with two words on either side."""
    if not _OPENS.search(text):
        return
    run: list[tuple[int, int]] = []
    recent: list[tuple[int, int]] = []
    quiet = 0
    for match in _WORD.finditer(text):
        span = match.span()
        if _OPENS.search(text, *span):
            run += [*recent, span] if not run else [span]
            recent, quiet = [], 0
        elif run:
            run.append(span)
            quiet += 1
            if quiet == 4:
                yield run[:-2]
                recent, run, quiet = run[-2:], [], 0
        else:
            recent = [*recent[-1:], span]
    if run:
        yield run


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A segment without the punctuation around it."""
    while end > start and text[end - 1] in ".,;:!?)]}>'\"":
        end -= 1
    while start < end and text[start] in "([{<'\"" and not text[start:end].startswith("("):
        start += 1
    return start, end


def _features(text: str, words: list[tuple[int, int]], first: int, last: int) -> list[int]:
    start, end = _trimmed(text, words[first][0], words[last][1])
    whole = shape = text[start : min(end, start + 200)]
    for signs, letter in _CLASSES:
        shape = signs.sub(letter, shape)
    digits = _digits(whole)
    size = str(len(digits)) if len(digits) < 20 else "20+"
    before = text[slice(*words[first - 1])][-12:].lower() if first else ""
    mixed = re.sub("(?:9[aA]|[aA]9)+9?", "m", shape)
    names = [f"shape {shape[:24]}", f"mixed {mixed[:24]} {min(end - start, 40) // 4}", f"digits {size} {last - first}",
             f"words {last - first}", f"before {before}", f"opens {mixed[:2]}", f"starts {whole[:4]}"]
    if 14 <= len(digits) <= 19 and luhn(digits):
        names.append("check digit")
    if re.fullmatch(r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.|$)){4}", whole):
        names.append("four bytes")
    return [zlib.crc32(name.encode()) % FEATURES for name in names]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    top = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(values - top).sum(axis=axis)) + np.squeeze(top, axis)


@dataclass
class SegmentField:
    """A semi-Markov conditional random field: weights of (feature, kind) and (kind, next kind)."""

    weights: np.ndarray
    steps: np.ndarray

    def _scores(self, text: str, words: list[tuple[int, int]], last: int) -> tuple[np.ndarray, list[list[int]]]:
        """Score of each kind for the segments that end at word ``last``, by number of words, and their features."""
        found = [_features(text, words, last - more, last) for more in range(min(SEGMENT_WORDS, last + 1))]
        scores = np.array([self.weights[names].sum(axis=0) for names in found])
        scores[1:, 0] = -np.inf
        return scores, found

    def best(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The most likely segmentation's spans, without those of no kind.

        Only the last few words' scores are kept, and two bytes a kind and word for the way back.
        """
        reached = [np.full(len(KINDS), -np.inf)]
        reached[0][0] = 0
        back = np.zeros((len(words) + 1, len(KINDS), 2), dtype=np.uint8)
        for end in range(1, len(words) + 1):
            best = np.full(len(KINDS), -np.inf)
            for more, scores in enumerate(self._scores(text, words, end - 1)[0]):
                before = reached[-1 - more][:, None] + self.steps
                value = before.max(axis=0) + scores
                better = value > best
                best[better] = value[better]
                back[end, better, 0] = more
                back[end, better, 1] = before.argmax(axis=0)[better]
            reached = [*reached[1 - SEGMENT_WORDS :], best]
        spans, end, kind = [], len(words), int(reached[-1].argmax())
        while end:
            more, previous = back[end, kind].tolist()
            start = end - more - 1
            if kind:
                spans.append((KINDS[kind], *_trimmed(text, words[start][0], words[end - 1][1])))
            end, kind = start, previous
        return spans[::-1]

    def learn(self, text: str, words: list[tuple[int, int]], truth: list[tuple[int, int, int]], rate: float) -> None:
        """One step up the conditional likelihood of ``truth``: (last word, more words, kind)."""
        size = len(words)
        scores, features = np.full((size, SEGMENT_WORDS, len(KINDS)), -np.inf), {}
        for last in range(size):
            own, found = self._scores(text, words, last)
            scores[last, : len(own)] = own
            features |= {(last, more): names for more, names in enumerate(found)}
        ahead = np.full((size + 1, len(KINDS)), -np.inf)
        ahead[0, 0] = 0
        for end in range(1, size + 1):
            reach = [_log_sum(ahead[end - more - 1][:, None] + self.steps, 0) + scores[end - 1, more]
                     for more in range(min(SEGMENT_WORDS, end))]
            ahead[end] = _log_sum(np.array(reach), 0)
        behind = np.full((size + 1, len(KINDS)), -np.inf)
        behind[size] = 0
        for start in range(size - 1, -1, -1):
            reach = [_log_sum(self.steps + (scores[start + more, more] + behind[start + more + 1])[None], 1)
                     for more in range(min(SEGMENT_WORDS, size - start))]
            behind[start] = _log_sum(np.array(reach), 0)
        total = behind[0, 0]
        steps = np.zeros_like(self.steps)
        for (last, more), found in features.items():
            start = last - more
            joint = np.exp(ahead[start][:, None] + self.steps + (scores[last, more] + behind[last + 1])[None] - total)
            steps -= joint
            np.subtract.at(self.weights, found, rate * joint.sum(axis=0))
        previous = 0
        for last, more, kind in truth:
            self.weights[features[last, more], kind] += rate
            steps[previous, kind] += 1
            previous = kind
        self.steps += rate * steps


def _labelled(text: str) -> tuple[str, list[tuple[int, int]], list[tuple[int, int, int]]]:
    """A passage's words and its true segments by the strict patterns and known credentials."""
    words = [match.span() for match in _WORD.finditer(text)]
    spans = [*strict_spans(text), *(("secret", *m.span()) for signs in _SECRETS for m in signs.finditer(text))]
    truth, at = [], 0
    while at < len(words):
        found = (0, 0)
        for kind, start, end in spans:
            inside = [i for i, word in enumerate(words) if word[0] < end and word[1] > start]
            if inside[0] == at and len(inside) <= SEGMENT_WORDS:
                found = (len(inside) - 1, KINDS.index(kind))
        truth.append((at + found[0], *found))
        at += found[0] + 1
    return text, words, truth


def _with_credential(row: str, random: np.random.Generator) -> str:
    """The passage with a made-up credential between two of its words."""
    signs = [LETTERS, LETTERS[:26], LETTERS + "0123456789"][random.integers(3)]
    value = "".join(random.choice(list(signs), random.integers(12, 41)))
    name = random.choice(["password", "passwd", "token", "secret", "api_key", "apikey", "PASSWORD", "API_KEY"])
    quote = random.choice(["", "'", '"'])
    words = row.split(" ")
    place = random.integers(len(words) + 1)
    return " ".join([*words[:place], f"{name}{random.choice(['=', ': ', ' = '])}{quote}{value}{quote}", *words[place:]])


def train(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> SegmentField:
    """Fit the field on a bounded sample: passages of about ``SAMPLE_DOCUMENTS`` documents.

    A small sample is gone through more often, so that it teaches as much.
    """
    chosen = hash_chosen(F.col(doc_id), "passages", SAMPLE_DOCUMENTS, documents.count())

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [value[run[0][0] : run[-1][1]] for value in batch.column(0).to_pylist() if value
                 for run in passages(value) if len(run) <= 40]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["passage"])

    sample = map_batches(documents.where(chosen), [text], convert, "passage string")
    rows = [r[0] for r in sample.distinct().orderBy(F.xxhash64("passage"), "passage").limit(SAMPLE_PASSAGES).collect()]
    examples = [_labelled(row) for row in rows]
    # every third phone number also without its plus sign, with the same truth
    for row, words, truth in examples[::3]:
        bare = re.sub(r"(^|\s)\+(?=[0-9])", r"\1", row)
        if bare != row:
            examples.append((bare, [m.span() for m in _WORD.finditer(bare)], truth))
    random = np.random.default_rng(13)
    examples += [_labelled(_with_credential(row, random)) for row in rows[::4]]
    field = SegmentField(np.zeros((FEATURES, len(KINDS))), np.zeros((len(KINDS), len(KINDS))))
    # an unseen segment of several words, or of any kind, starts out unlikely
    field.weights[:, 1:] = -0.3
    epochs = max(3, min(30, TRAINING_STEPS // max(1, len(examples))))
    for epoch in range(epochs):
        for i in random.permutation(len(examples)):
            field.learn(*examples[i], rate=0.2 / (1 + 3 * epoch / epochs))
    return field


def all_spans(text: str, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """The strict spans, and these together with the field's spans that don't touch them."""
    base = strict_spans(text)
    starts = [start for _, start, _ in base]
    reach = list(accumulate((end for _, _, end in base), max))
    extra = []
    for words in passages(text):
        for kind, start, end in field.best(text, words):
            before = bisect_left(starts, end)
            if start < end and not (before and reach[before - 1] > start):
                extra.append((kind, start, end))
    return base, sorted([*base, *extra], key=lambda span: (span[1], KINDS.index(span[0])))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(documents: DataFrame, field: SegmentField, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of strict spans by kind, their digest, and all spans.

    ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``. Positions count code
    points and ends are exclusive. Null and empty texts have no spans.
    """
    handle = documents.sparkSession.sparkContext.broadcast(field)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, digests, written = [], [], []
        for value in batch.column(1):
            base, every = all_spans(value.as_py() or "", handle.value)
            counts.append([sum(span[0] == kind for span in base) for kind in BASE])
            digests.append(hashlib.sha256(_written(base).encode()).hexdigest())
            written.append(_written(every))
        columns = [pa.array(column, pa.int64()) for column in zip(*counts, strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), *columns, pa.array(digests), pa.array(written)],
            ["doc_id", *[f"n_{kind}" for kind in BASE], "base_sha256", "spans"])

    counts = ", ".join(f"n_{kind} long" for kind in BASE)
    return map_batches(documents, [doc_id, text], convert, f"doc_id long, {counts}, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span, or run of overlapping spans, replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_personal_data(documents: DataFrame, field: SegmentField, text: str = "text") -> DataFrame:
    """``documents`` with personal data in ``text`` masked; every other column stays."""
    handle = documents.sparkSession.sparkContext.broadcast(field)
    place, schema = documents.columns.index(text), documents.schema

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [value and masked(value, all_spans(value, handle.value)[1])
                  for value in (value.as_py() for value in batch.column(place))]
        return batch.set_column(place, text, pa.array(values, batch.column(place).type))

    return map_batches(documents, documents.columns, convert, schema)
