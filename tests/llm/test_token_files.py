"""Token files hold what the tokenizers library gives, in order, and notice damage."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lodestone.llm import range_coder
from lodestone.llm.token_files import END_ID, Encoder, document_token_files, read_token_files, write_token_files


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(path):
    library = Tokenizer.from_file(path)
    return lambda text: [*library.encode(text or "", add_special_tokens=False).ids, END_ID]


def test_ids_equal_the_library(path, expected):
    with open(path, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    r = random.Random(5)
    parts = [" ", "  ", "\n", "\t\x0b", " ", " ", "the", "It's", "'S", "'", "ll", "É", "é", "́", "ß", "×", "÷", "ſ", "İ", "ΑΣ", "日本", "12", "٣",
             ".", "...", "<|endoftext|>", "<|", "|>", "</w>", "\x00", "\x1c", "\x85", "ŉ", "🙂", "ª", "²", "Ÿ", "µ", "-"]
    texts = ["", " ", "a", "x" * 3000] + ["".join(r.choice(parts) for _ in range(r.randrange(25))) for _ in range(5000)]
    ids, sizes = encoder.encode(pa.array(texts, pa.large_string()))
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [expected(t) for t in texts]


@pytest.mark.parametrize("vocabulary", [1, 2, 300, 49408, 500_000])
def test_blocks_give_back_their_ids(vocabulary):
    r = np.random.default_rng(vocabulary)
    for n in (0, 1, 2, 511, 513, 40_000):
        for ids in (r.integers(0, vocabulary, n), r.zipf(1.3, n) % vocabulary, np.full(n, vocabulary - 1)):
            assert (range_coder.decode(range_coder.encode(ids, vocabulary)) == ids).all()


def test_repeating_ids_take_less_room():
    r = np.random.default_rng(1)
    pairs = r.integers(0, 49408, 49408)
    ids = np.zeros(200_000, np.int64)
    for i in range(2, len(ids)):
        ids[i] = pairs[ids[i - 1]] if i % 8 else r.integers(0, 2000)
    assert len(range_coder.encode(ids, 49408)) < len(ids) / 1.5


def test_damage_is_an_error():
    block = range_coder.encode(np.arange(5000), 49408)
    for bad in (block[:-4], block[:10], block[:2000] + bytes([block[2000] ^ 4]) + block[2001:], block[:12] + b"\0" + block[13:]):
        with pytest.raises(ValueError):
            range_coder.decode(bad)


def test_documents_in_order(spark, path, expected, out_dir):
    r = random.Random(3)
    rows = [(i * 7 % 400, " ".join(r.choice(["word", "Wörter", "other", "x1"]) for _ in range(r.randrange(60)))) for i in range(400)]
    rows += [(None, None), (500, ""), (501, "very long text " * 400_000), (502, None), (502, "twice"), (502, "twice")]
    write_token_files(spark.createDataFrame([(t, i, 9) for i, t in rows], "text string, doc_id long, block int"), path, f"{out_dir}/a")
    got = read_token_files(spark, f"{out_dir}/a").orderBy("start").collect()
    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] is not None, row[1]))
    start = 0
    for have, (doc_id, text) in zip(got, ordered, strict=True):
        ids = expected(text)
        assert (have.doc_id, have.start, have.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(have.ids, "<u4").tolist() == ids
        start += len(ids)
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, f"{out_dir}/b")
    assert read_token_files(spark, f"{out_dir}/b").count() == 0


def test_report(spark, data_root, expected):
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect())
    start, rows = 0, []
    for doc_id, text in docs:
        ids = np.array(expected(text), "<u4")
        rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in document_token_files(spark, f"{data_root}/sf0.001").collect()) == rows
