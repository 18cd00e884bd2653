"""Token counts equal the library's."""

import os
import random

import pytest
import sentencepiece

from lodestone.llm.tokens import token_counts, whole_tokens


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library(spark, model_path):
    r = random.Random(2)
    texts = [None, "", " ", "   ", "a ", " a", "  a  b   ", "\n", "a▁ ▁b▁", "日本 語  x", "x<s>y</s>", "\x00 a", "x" * 5000, "the word " * 50_000]
    texts += ["".join(r.choice([" ", "▁", "ab", "\n", "é", "日", "the", " of"]) for _ in range(r.randrange(30))) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoder = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = {i: (len((t or "").encode()), len(encoder.encode(t or ""))) for i, t in enumerate(texts)}
    assert {f.doc_id: (f.n_bytes, f.n_tokens) for f in token_counts(df, model_path).collect()} == expected
    assert token_counts(df.limit(0), model_path).count() == 0


def test_whole_tokens_encode_alone(model_path):
    encoder = sentencepiece.SentencePieceProcessor(model_file=model_path)
    with open(model_path, "rb") as f:
        whole = whole_tokens(f.read())
    assert len(whole) > 10_000
    assert all(len(encoder.encode(w)) == 1 for w in whole)
