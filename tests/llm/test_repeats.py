"""Passages of earlier documents are removed exactly as a plain search finds them."""

import random
import re

import numpy as np
import pytest

from lodestone.llm.repeats import _earliest, remove_repeats


def plain(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, ws in words:
        for j in range(len(ws) - window + 1):
            passage = tuple(ws[j : j + window])
            first[passage] = min(first.get(passage, i), i)
    out = []
    for i, ws in words:
        gone = {k for j in range(len(ws) - window + 1) if first[tuple(ws[j : j + window])] < i for k in range(j, j + window)}
        out.append((i, len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return sorted(out)


def result(df, window, **sizes):
    return sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeats(df, window, **sizes).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_search(spark, seed):
    r = random.Random(seed)
    rows = [(i, " ".join(r.choice("abé") for _ in range(r.randrange(40)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, " x\n\ty "), (3, "a b a b a b a b"), (3, "a b a b a b a b"), (63, "a " * 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(df, 5, group_suffixes=100, cell_bits=4, buckets=3) == plain(rows, 5)


def test_spans_are_maximal_repeats(spark):
    rows = [(1, "p q r s t u"), (2, "x q r s t y"), (None, "r s t")]
    found = {r.doc_id: r.spans for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()}
    assert found == {1: [[2, 5]], 2: [[1, 5]], None: []}


def test_no_rows_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, bucket int, places string")
    assert result(df, 3) == []


def test_labels_that_clash_are_told_apart():
    label, more = np.array([7, 7, 7, 5, 7], np.uint64), np.array([1, 2, 1, 1, 2], np.uint16)
    first, run = _earliest(label, more, np.array([4, 3, 9, 1, 8]))
    assert first[run].tolist() == [4, 3, 4, 1, 3]


def test_a_passage_in_every_document(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    df = spark.createDataFrame([(i, f"own{i} {passage} end{i}") for i in range(3000)], "doc_id long, text string")
    assert result(df, 13) == [(i, 22, 20 if i else 0, f"own{i} end{i}" if i else f"own0 {passage} end0") for i in range(3000)]
