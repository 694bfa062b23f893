"""Piece ids against the sentencepiece library, and exact round trips.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

from touchline.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_the_library(spark, model_file):
    import sentencepiece

    rng = random.Random(5)
    parts = ["the", "tion", "Über", " ", "  ", "\n", "\t", "é", "日本語", "💡", "ing", "A", ".", "0", "\x01", "ﬁ", "schaft", " "]
    texts = [None, "", " ", "a", " a", "a ", "\n", "hello world", "  two  spaces\n\n x", "x" * 3000, "日本語" * 40, "unbelievable " * 500]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, exact int")
    out = {r.doc_id: r for r in pieces.encode_documents(docs, pieces.Vocabulary.load(model_file)).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for i, text in enumerate(texts):
        assert list(out[i].piece_ids) == library.encode(text or ""), repr(text)
        assert out[i].exact
    assert pieces.encode_documents(docs.limit(0), pieces.Vocabulary.load(model_file)).count() == 0
