"""SentencePiece encoding against the library, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from tidemark.llm import sentence_pieces

PARTS = ["a", " ", "  ", "\n", "'s", "é", "中", "梦", "\U0001f642", "12", "½", "\x1c", "\x85", "!", "The", "ing", "n", "g",
         "x" * 30, " " * 17, " " * 40, "▁", "\t", "　", "ион"]
ODD = [None, "", "   \n", "▁", " " * 100_000, "x" * 100_000, "<s> a </s>", "\x00"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def random_texts(count: int) -> list[str]:
    draw = random.Random(11)
    mixed = ["".join(draw.choices(PARTS, k=draw.randint(0, 60))) for _ in range(count)]
    # few letters in a long word meet merges that make better ones possible
    return mixed + ["".join(draw.choices("aeng ", k=200)) for _ in range(count // 4)]


def test_ids_and_texts_equal_those_of_the_library(path):
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), sentence_pieces.SentencePieces(path)
    texts = [text or "" for text in ODD] + random_texts(4000)
    for text, ids in zip(texts, own.encode(texts), strict=True):
        want = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert own.decode(ids) == library.decode(want)


def test_any_ids_decode_as_in_the_library(path):
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), sentence_pieces.SentencePieces(path)
    draw = random.Random(12)
    for _ in range(2000):
        ids = [draw.choice([0, 1, 2, draw.randint(3, 258), 259, draw.randint(260, 31999)]) for _ in range(draw.randint(0, 8))]
        assert own.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_documents_keep_their_rows(spark, path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(i, text, "extra") for i, text in enumerate(ODD)] + [(3, "▁", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, sentence_pieces.round_trip(docs, path).collect()))
    want = []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert got == sorted(want)
    assert sentence_pieces.encoded_documents(docs, path).count() == len(rows)
    assert sentence_pieces.round_trip(docs.limit(0), path).count() == 0
