"""Ready-made jobs over a folder of corpus tables, each on all rows and whole texts.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``embeddings``
(vec_id, embedding) are read from ``<folder>/<table>.parquet``. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_bpe,
    exact_dedup,
    infill,
    languages,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    sentence_pieces,
    toxicity,
    vectors,
)
from tidemark.llm.tables import held_out
from tidemark.session import table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with later copies of repeated passages cut, and the number of cuts."""
    return line_dedup.without_repeats(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document, as counts, a digest and spans."""
    documents = table(spark, folder, "documents")
    return personal_data.personal_data(documents, personal_data.train(documents))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as counts and digests."""
    return byte_bpe.round_trip(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, on shingles of four words."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), size=4)


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the documents teaches the model nothing."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scores = toxicity.toxicity_scores(documents, toxicity.train(documents, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows for every hundredth vector, searched among all vectors."""
    return vectors.nearest_neighbours(table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the row that stays."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the documents teaches the model nothing."""
    documents = table(spark, folder, "documents")
    model = languages.train(documents.where(~held_out(F.col("doc_id"))))
    found = languages.predicted_languages(documents, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def sentence_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as counts and digests."""
    return sentence_pieces.round_trip(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents rearranged for fill-in-the-middle training and restored, as digests."""
    return infill.infill_digests(infill.infill_pieces(table(spark, folder, "documents")))
