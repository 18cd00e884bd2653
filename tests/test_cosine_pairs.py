"""Cosine distances and the closest pair against plain loops, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from lodestone.operators import text


def bags(seed: int, n: int, rare: int) -> dict[int, dict[int, float]]:
    """Made-up documents: a few words that most of them hold, and some of many rare ones."""
    draw = random.Random(seed)
    return {
        doc: {w: draw.randint(1, 5) for w in [*draw.sample(range(6), 3), *draw.sample(range(100, 100 + rare), 4)]}
        for doc in range(1, n + 1)
    }


def unit(found: dict) -> dict:
    norms = {doc: math.sqrt(sum(w * w for w in bag.values())) for doc, bag in found.items()}
    return {doc: {t: w / norms[doc] for t, w in bag.items()} for doc, bag in found.items()}


def frame(spark, vectors: dict):
    df = {}
    for bag in vectors.values():
        for term in bag:
            df[term] = df.get(term, 0) + 1
    rows = [(doc, term, w, df[term]) for doc, bag in vectors.items() for term, w in bag.items()]
    return spark.createDataFrame(rows, "doc_id long, term long, weight double, df long")


def distances(vectors: dict) -> dict:
    return {
        (a, b): 1 - sum(w * vectors[b].get(t, 0.0) for t, w in vectors[a].items())
        for a in vectors for b in vectors if a < b and vectors[a].keys() & vectors[b].keys()
    }


@pytest.mark.parametrize("common_share", [0.0, 0.2, 2.0])
def test_all_distances_however_terms_are_split(spark, common_share):
    vectors = unit(bags(3, 60, 40))
    got = {(r.doc_a, r.doc_b): r.distance for r in text.cosine_pairs(frame(spark, vectors), common_share=common_share).collect()}
    assert got == pytest.approx(distances(vectors), abs=1e-9)


def test_common_terms_give_one_row_a_pair_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(text, "SLICE_TERMS", 7)
    vectors = unit(bags(4, 50, 30))
    rows = text._common_dots(frame(spark, vectors), "doc_id", "term", block_rows=12).collect()
    expected = distances(vectors)
    assert len(rows) == len(expected)
    assert {(r.a, r.b): 1 - r.dot for r in rows} == pytest.approx(expected, abs=1e-9)


def test_no_vectors_give_no_distances(spark):
    assert text.cosine_pairs(frame(spark, {})).collect() == []
    assert text.closest_pair(frame(spark, {})) is None


@pytest.mark.parametrize(
    "found",
    [
        bags(5, 40, 200),
        {**bags(6, 20, 50), 30: {7: 2.0, 8: 1.0}, 25: {7: 4.0, 8: 2.0}, 28: {7: 2.0, 8: 1.0}, 27: {7: 2.0, 8: 1.0}},
        {1: {1: 9.0, 2: 8.0, 3: 7.0, 99: 1.0}, 2: {4: 9.0, 5: 8.0, 6: 7.0, 99: 1.0}, 3: {10: 1.0}},
    ],
    ids=["random", "copies and multiples", "only a light term shared"],
)
def test_closest_pair_is_the_smallest_distance(spark, found):
    vectors = unit(found)
    expected = min((round(d, 12) + 0.0, a, b) for (a, b), d in distances(vectors).items())
    got = text.closest_pair(frame(spark, vectors))
    assert (got.doc_a, got.doc_b) == expected[1:]
    assert got.distance == pytest.approx(expected[0], abs=1e-9)


def test_documents_without_a_shared_term_have_no_closest_pair(spark):
    assert text.closest_pair(frame(spark, {1: {1: 1.0}, 2: {2: 1.0}})) is None
