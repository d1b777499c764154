"""Toxicity scores learned by weak supervision.

1. *Voters.* Words (a lexicon) and word beginnings (patterns, for coined and inflected
   insults) that mark toxic documents in a labelled sample. Each votes "toxic" where it
   occurs and abstains elsewhere. The given label is a voter like the others.
2. *Label model.* A generative model estimates each voter's rates on toxic and clean
   documents by expectation maximisation. Voters that agree beyond what the class
   explains (a word and its beginning) share their weight.
3. *Classifier.* A linear model over the presence of hashed words and beginnings is
   trained on the label model's posteriors. Presence, not frequency, counts: one insult
   marks a long document as well as a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import bounded_sample, map_batches
from tidemark.llm.textblocks import Block, SpanHasher, blocks, mix, words

BEGINNINGS = (4, 5, 6)
SAMPLE_PER_LABEL = 1500
VOTERS = 200
TERMS = 2000

# bytes that end a word: all ASCII signs but letters, digits and the apostrophe
_OUTSIDE = np.array([byte < 128 and not chr(byte).isalnum() and chr(byte) != "'" for byte in range(256)])


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings of a lower-cased block, and their rows."""
    found = words(block, _OUTSIDE)
    hashed = SpanHasher(block.data)
    rows = np.repeat(np.arange(len(block)), np.diff(found.row_bounds))
    terms, places = [hashed(found.starts, found.ends)], [rows]
    for size in BEGINNINGS:
        longer = found.ends - found.starts > size
        starts = found.starts[longer]
        terms.append(mix(hashed(starts, starts + size) + np.uint64(size)))
        places.append(rows[longer])
    return np.concatenate(terms), np.concatenate(places)


@dataclass
class ToxicityModel:
    """A weight for each term that matters, sorted by hash, and a bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, block: Block) -> np.ndarray:
        """Probability of each text of the block to be toxic; that of no known term if empty."""
        out = np.full(len(block), self.bias)
        if len(self.terms):
            # most terms of a text are unknown; a small filter spares them the search
            known = np.zeros(1 << 16, dtype=bool)
            known[self.terms >> np.uint64(48)] = True
            terms, rows = _terms(block.lowered())
            hit = known[terms >> np.uint64(48)]
            terms, rows = terms[hit], rows[hit]
            place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            hit = self.terms[place] == terms
            present = np.unique(rows[hit] * len(self.terms) + place[hit])
            np.add.at(out, present // len(self.terms), self.weights[present % len(self.terms)])
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability of each document to be toxic, from its voters and its given label."""
    votes = np.column_stack([votes, labels]).astype(np.float64)
    toxic = labels.astype(np.float64)
    for _ in range(rounds):
        share = np.clip(toxic.mean(), 0.01, 0.99)
        yes = (toxic @ votes + 0.5) / (toxic.sum() + 1)
        no = ((1 - toxic) @ votes + 0.5) / ((1 - toxic).sum() + 1)
        # what voters have in common beyond the class: each shares its weight with those it repeats
        rest = votes - toxic[:, None] * yes - (1 - toxic)[:, None] * no
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        shared = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        weight = 1 / np.where(shared > 0.1, shared, 0).sum(axis=0).clip(1)
        odds = np.log(share / (1 - share)) + votes @ (weight * np.log(yes / no)) + (1 - votes) @ (
            weight * np.log((1 - yes) / (1 - no)))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def _sample_terms(sample: DataFrame, text: str, label: str) -> tuple[list[np.ndarray], np.ndarray]:
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(_terms(block.lowered())[0]).tobytes() for block in blocks(batch.column(0), 1)]
        return pa.RecordBatch.from_arrays([batch.column(1).cast(pa.int32()), pa.array(found, pa.binary())],
                                          ["label", "terms"])

    rows = map_batches(sample, [text, label], convert, "label int, terms binary").toArrow()
    return ([np.frombuffer(terms.as_py(), np.uint64) for terms in rows["terms"]],
            np.asarray(rows["label"].combine_chunks()).astype(np.int64))


def train(documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
          doc_id: str = "doc_id", per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit a model on about ``per_label`` labelled documents of either label (a stated bound).

    Without rows of both labels nothing can be learned, and every text scores as clean.
    """
    # the sample's size is bounded, so it can go to the documents instead of the reverse
    sample = bounded_sample(labels.select(doc_id, label), doc_id, label, per_label)
    docs, labels = _sample_terms(documents.select(doc_id, text).join(F.broadcast(sample), doc_id), text, label)
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -4.0)
    terms, place = np.unique(np.concatenate(docs), return_inverse=True)
    rows = np.repeat(np.arange(len(docs)), [len(doc) for doc in docs])
    toxic = np.bincount(place, weights=labels[rows] == 1, minlength=len(terms))
    clean = np.bincount(place, weights=labels[rows] == 0, minlength=len(terms))
    rate = np.log((toxic + 0.5) / (labels == 1).sum()) - np.log((clean + 0.5) / (labels == 0).sum())
    # evidence: how far a term's share among toxic documents is from chance
    evidence = rate * np.sqrt(toxic + clean)
    chosen = np.sort(np.argsort(-np.abs(evidence), kind="stable")[:TERMS])
    column = np.full(len(terms), -1)
    column[chosen] = np.arange(len(chosen))
    used = column[place] >= 0
    present = np.zeros((len(docs), len(chosen)), dtype=np.float32)
    present[rows[used], column[place[used]]] = 1
    best = np.argsort(-evidence[chosen], kind="stable")[:VOTERS]
    target = posteriors(present[:, best], labels)

    weights, bias = np.zeros(len(chosen)), -2.0
    size_w, size_b = np.full(len(chosen), 1e-6), 1e-6
    for _ in range(300):
        error = 1 / (1 + np.exp(-np.clip(present @ weights + bias, -30, 30))) - target
        slope = present.T @ error / len(docs) + 1e-4 * weights
        size_w, size_b = size_w + slope**2, size_b + error.mean() ** 2
        weights -= 0.3 * slope / np.sqrt(size_w)
        bias -= 0.3 * error.mean() / np.sqrt(size_b)
    return ToxicityModel(terms[chosen], weights, float(bias))


def toxicity_scores(documents: DataFrame, model: ToxicityModel, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, score`` for every whole text; null counts as empty."""
    handle = documents.sparkSession.sparkContext.broadcast(model)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.concatenate([handle.value.scores(block) for block in blocks(batch.column(1))])
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return map_batches(documents, [doc_id, text], convert, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns."""
    handle = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.concatenate([handle.value.scores(block) for block in blocks(batch.column(place))])
        return batch.filter(pa.array(scores < limit))

    return map_batches(documents, documents.columns, convert, documents.schema)
