"""Language identification with averaged subword embeddings and a linear softmax.

Every run of three or four bytes of a text, spaces included, is hashed to a bucket
with an embedding. A text is the average of its buckets' embeddings, and a linear
softmax names the language. The model is trained on a bounded sample by stochastic
gradient descent in numpy. A held-back part of the sample sets the temperature that
makes scores honest, and the score below which a text is better rejected.

Once trained, embeddings and softmax fold into one table of scores per bucket, so a
whole text costs two lookups per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import bounded_sample, map_batches
from tidemark.llm.textblocks import SPACES, Block, blocks

BUCKET_BITS = 15
SIZES = (3, 4)
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 800
UNKNOWN = "und"


def _subwords(block: Block) -> list[tuple[np.ndarray, int]]:
    """For each size: the bucket of the subword at every byte; the last ones run over a row's end."""
    data = np.concatenate([np.where(SPACES[block.data], 0x20, block.lowered().data), np.zeros(4, np.uint8)])
    out, rolled = [], np.zeros(len(block.data), dtype=np.uint32)
    for place in range(max(SIZES)):
        rolled |= data[place : place + len(rolled)].astype(np.uint32) << np.uint32(8 * place)
        if place + 1 in SIZES:
            mixed = (rolled + np.uint32(place)) * np.uint32(2654435769)
            out.append(((mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(32 - BUCKET_BITS),
                        place + 1))
    return out


@dataclass
class LanguageModel:
    """``table[bucket, language]`` adds up to a text's scores, which ``temperature`` sharpens."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def probabilities(self, block: Block) -> np.ndarray:
        """A row of probabilities for each text of the block."""
        sums, counts = np.zeros((len(block), len(self.bias))), np.zeros(len(block))
        for buckets, size in _subwords(block):
            ends = np.maximum(block.bounds[1:] - size + 1, block.bounds[:-1])
            full = np.flatnonzero(ends > block.bounds[:-1])
            if not len(full):
                continue
            edges = np.stack([block.bounds[:-1][full], ends[full]], axis=1).ravel()
            values = np.concatenate([self.table[buckets], np.zeros((1, len(self.bias)), self.table.dtype)])
            sums[full] += np.add.reduceat(values, edges, axis=0)[::2]
            counts[full] += ends[full] - block.bounds[:-1][full]
        return _softmax((sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _profiles(sample: DataFrame, text: str, lang: str) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """The sample as (language, distinct buckets, their shares), counted where the rows are."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, shares = [], []
        for block in blocks(batch.column(0), 1):
            found = np.concatenate([b[: max(len(b) - size + 1, 0)] for b, size in _subwords(block)])
            distinct, counts = np.unique(found, return_counts=True)
            keys.append(distinct.astype("<u4").tobytes())
            shares.append((counts / max(1, len(found))).astype("<f4").tobytes())
        return pa.RecordBatch.from_arrays([batch.column(1), pa.array(keys, pa.binary()), pa.array(shares, pa.binary())],
                                          ["lang", "keys", "shares"])

    found = map_batches(sample, [text, lang], convert, "lang string, keys binary, shares binary").toArrow()
    return [(r["lang"], np.frombuffer(r["keys"], "<u4"), np.frombuffer(r["shares"], "<f4"))
            for r in found.to_pylist() if r["keys"]]


def train(documents: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
          per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 6) -> LanguageModel:
    """Fit a model on about ``per_language`` labelled rows of each language (a stated bound)."""
    labelled = documents.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    rows = _profiles(bounded_sample(labelled, doc_id, lang, per_language), text, lang)
    languages = sorted({row[0] for row in rows})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros(1), 1.0, 1.0)
    answers = np.array([languages.index(row[0]) for row in rows])
    random = np.random.default_rng(11)
    order = random.permutation(len(rows))
    held, order = order[: len(rows) // 5], order[len(rows) // 5 :]
    if not len(held):
        held = order
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages))
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for start in range(0, len(order), 16):
            batch = order[start : start + 16]
            keys = np.concatenate([rows[i][1] for i in batch])
            shares = np.concatenate([rows[i][2] for i in batch])[:, None]
            sizes = [len(rows[i][1]) for i in batch]
            means = np.add.reduceat(embeddings[keys] * shares, np.cumsum([0, *sizes[:-1]]), axis=0)
            error = _softmax(means @ weights + bias)
            error[np.arange(len(batch)), answers[batch]] -= 1
            back = (error @ weights.T).astype(np.float32)
            weights -= (rate * means.T @ error).astype(np.float32)
            bias -= 0.01 * rate * error.sum(axis=0)
            # rare buckets have small shares; a larger step lets them learn as well
            np.subtract.at(embeddings, keys, 20 * rate * shares * np.repeat(back, sizes, axis=0))
        random.shuffle(order)
    table = embeddings @ weights
    scores = np.array([(table[rows[i][1]] * rows[i][2][:, None]).sum(axis=0) for i in held]) + bias
    right = answers[held]
    temperatures = np.geomspace(0.05, 20, 60)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(held)), right] + 1e-9).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(losses))])
    best = _softmax(scores / temperature)
    correct = best[best.argmax(axis=1) == right].max(axis=1, initial=0)
    least = float(np.quantile(correct, 0.01)) if len(correct) else 1.0
    return LanguageModel(languages, table.astype(np.float32), bias, temperature, least)


def predicted_languages(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every whole text.

    A null text or one without any letter is ``und`` with score 0. ``accepted`` is
    false where the score is lower than nearly all right answers had in training.
    """
    handle = documents.sparkSession.sparkContext.broadcast(model)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, names, scores = handle.value, [], []
        texts = batch.column(1)
        for block in blocks(texts):
            found = model.probabilities(block)
            letters = np.concatenate([[0], np.cumsum((block.data | 0x20) - ord("a") < 26)])
            plain = letters[block.bounds[1:]] > letters[block.bounds[:-1]]
            for row, best in enumerate(found.argmax(axis=1)):
                known = plain[row] or any(map(str.isalpha, bytes(
                    block.data[block.bounds[row] : block.bounds[row + 1]]).decode()))
                names.append(model.languages[best] if known else UNKNOWN)
                scores.append(float(found[row, best]) if known else 0.0)
        accepted = np.array(scores) >= model.least_score
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(names), pa.array(scores), pa.array(accepted)],
            ["doc_id", "lang_pred", "score", "accepted"])

    return map_batches(documents, [doc_id, text], convert,
                       "doc_id long, lang_pred string, score double, accepted boolean")
