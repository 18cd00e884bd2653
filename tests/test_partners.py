"""Best partners of sets and vectors, against sorting all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lodestone.operators import partners
from lodestone.operators import similarity as sim


def random_sets(rows: int) -> dict[int, list[int]]:
    """Made-up sets with many ties, a common item and ids out of order."""
    rng = np.random.default_rng(5)
    return {int(i): sorted({7, *rng.integers(0, 60, rng.integers(1, 6)).tolist()}) for i in rng.permutation(rows) * 3}


def best(sets, others, k):
    expected = {}
    for u, s in sets.items():
        scores = sorted((-len(set(s) & set(t)) / len(set(s) | set(t)), v) for v, t in others(u).items() if v != u)
        expected |= {(u, n + 1): (v, -j) for n, (j, v) in enumerate(scores[:k])}
    return expected


@pytest.mark.parametrize("two_blocks", [False, True])
def test_best_partners_over_several_tiles(monkeypatch, two_blocks):
    monkeypatch.setattr(partners, "TILE_ROWS", 40)
    monkeypatch.setattr(partners, "COUNTED_PAIRS", 50)
    sets = random_sets(230)
    halves = [{u: s for u, s in sets.items() if u % 2 == half} for half in (0, 1)] if two_blocks else [sets, sets]
    blocks = []
    for half in halves:
        held = np.empty(len(half), object)
        held[:] = [np.array(s) for s in half.values()]
        blocks.append(partners.tiles(partners.SetTile, np.array(list(half)), held))
    found = partners.best_partners(blocks[0], blocks[1] if two_blocks else None, partners.jaccard, 3)
    got, ranks = {}, {}
    for u, v, j in zip(*(x.tolist() for x in found), strict=True):
        ranks[u] = ranks.get(u, 0) + 1
        got[u, ranks[u]] = (v, j)
    assert got == best(sets, lambda u: halves[1 - u % 2] if two_blocks else sets, 3)


def test_nearest_sets_of_large_buckets_without_rows_of_pairs(spark):
    sets = random_sets(150)
    frame = spark.createDataFrame(list(sets.items()), "user_id long, movies array<long>")
    scheme = sim.MinHashScheme()
    bands = {r.user_id: {tuple(r.signature[b : b + 4]) + (b,) for b in range(0, 20, 4)} for r in sim.minhash(frame, "user_id", "movies").collect()}
    near = sim.nearest_in_buckets(frame, "user_id", "movies", 5, scheme, block_rows=9)
    got = {(r.user_id, r.rank): (r.neighbor_id, r.jaccard) for r in near.collect()}
    assert got == best(sets, lambda u: {v: s for v, s in sets.items() if bands[u] & bands[v]}, 5)
    plan = sim.similar_sets(frame, "user_id", "movies").neighbors._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_candidate_pairs_are_scored_where_they_meet(spark):
    sets = random_sets(60)
    frame = spark.createDataFrame(list(sets.items()), "user_id long, movies array<long>")
    signatures = {r.user_id: r.signature for r in sim.minhash(frame, "user_id", "movies").collect()}
    expected = {}
    for a, s in signatures.items():
        for b, t in signatures.items():
            bands = sum(s[i : i + 4] == t[i : i + 4] for i in range(0, 20, 4))
            if a < b and bands:
                both, either = set(sets[a]) & set(sets[b]), set(sets[a]) | set(sets[b])
                agreement = sum(x == y for x, y in zip(s, t, strict=True)) / 20
                expected[a, b] = (bands, len(both), len(either), len(both) / len(either), agreement)
    scored = sim.similar_sets(frame, "user_id", "movies", hot_rows=7).scored
    got = [((r.a, r.b), (r.bands, r.common, r.union_size, r.jaccard, r.signature_agreement)) for r in scored.collect()]
    assert len(got) == len(expected) and dict(got) == expected
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1


def test_similar_pairs_of_large_buckets_without_rows_of_candidates(spark):
    """Copies fill a bucket of several blocks; only pairs that reach the threshold leave it."""
    sets = {i: list(range(i % 3, i % 3 + 8)) for i in range(60)} | {100: [1, 2, 3], 101: [1, 2, 3, 4], 102: [500]}
    frame = spark.createDataFrame(list(sets.items()), "id long, items array<long>")
    pairs = sim.threshold_pairs(frame, "id", "items", 0.75, bands=40, rows_per_band=1, block_rows=7)
    assert "FlatMapGroupsInPandas" in pairs._jdf.queryExecution().executedPlan().toString()
    found = pairs.collect()
    jaccard = {(a, b): len({*sets[a]} & {*sets[b]}) / len({*sets[a]} | {*sets[b]}) for a in sets for b in sets if a < b}
    assert len(found) == len({(r.a, r.b) for r in found})
    assert {(r.a, r.b): r.jaccard for r in found} == {pair: score for pair, score in jaccard.items() if score >= 0.75}


def test_rows_with_the_same_id_are_paired_on_their_own(spark):
    frame = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (2, [1, 2]), (3, [5])], "id long, items array<long>")
    pairs = sim.threshold_pairs(frame, "id", "items", 0.5, bands=4, rows_per_band=1)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 1.0)] * 2


def test_partners_are_counted_as_their_pairs_would_be(spark):
    rng = np.random.default_rng(3)
    signatures = [[int(v) for v in rng.integers(0, 2, 20)] for _ in range(150)] + [[1] * 20] * 3
    frame = spark.createDataFrame(list(enumerate(signatures)), "user_id long, signature array<int>")
    got = {r.user_id: r for r in sim.partners_by_bands(frame, "user_id").collect()}
    assert sorted(got) == list(range(len(signatures)))
    for user, own in enumerate(signatures):
        shared = [sum(own[b : b + 4] == other[b : b + 4] for b in range(0, 20, 4)) for i, other in enumerate(signatures) if i != user]
        assert got[user].by_bands == [shared.count(n) for n in range(1, 6)]
        assert got[user].partners == sum(n > 0 for n in shared)
        assert got[user].class_id == signatures.index(own)
