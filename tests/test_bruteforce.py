"""Queries without reference SQL, checked against brute-force versions.

Each brute force runs in plain Python or NumPy on the smallest sample tables
(read with pandas) and follows the formulas directly, with no shared code.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from lodestone.operators.joins import pairs_within_groups
from lodestone.operators.matrix import partial_products
from lodestone.plans import factorization_jobs, itemset_jobs, matrix_jobs

DECIMAL = re.compile(r"^[+-]?[0-9]+$")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


# --------------------------------------------------------------------------- itemsets


def parse_baskets(folder):
    raw = table(folder, "basket_lines").drop_duplicates("basket_id")
    out = {}
    for bid, store, line in zip(raw.basket_id, raw.store_id, raw.line):
        if line is None:
            continue
        toks = [t.strip() for t in line.split(",")]
        toks = [t for t in toks if t]
        if toks and all(DECIMAL.match(t) for t in toks):
            out[int(bid)] = (None if pd.isna(store) else int(store), frozenset(int(t) for t in toks))
    return out


def brute_frequent(baskets: list[frozenset], min_count: int) -> dict[tuple, int]:
    counts: dict[tuple, int] = {}
    for b in baskets:
        for item in b:
            counts[(item,)] = counts.get((item,), 0) + 1
    level = {k: v for k, v in counts.items() if v >= min_count}
    result = dict(level)
    size = 1
    while level:
        size += 1
        items = sorted({i for k in level for i in k})
        cands = [c for c in itertools.combinations(items, size) if all(s in level for s in itertools.combinations(c, size - 1))]
        level = {}
        for c in cands:
            s = set(c)
            n = sum(1 for b in baskets if s <= b)
            if n >= min_count:
                level[c] = n
        result.update(level)
    return result


def test_frequent_itemsets_job(spark, small, out_dir):
    baskets = [b for _, b in parse_baskets(small).values()]
    expected = brute_frequent(baskets, max(1, math.ceil(0.01 * len(baskets))))
    got = itemset_jobs.frequent_itemsets_job(spark, small, out_dir=out_dir)
    assert {tuple(r.itemset): r.support for r in got.collect()} == expected
    lines = {r.value for r in spark.read.text(f"{out_dir}/text").collect()}
    assert lines == {",".join(map(str, k)) for k in expected}


def test_son_two_passes_agree_with_apriori(spark, small):
    frequent = {tuple(r.itemset): r.support for r in itemset_jobs.frequent_itemsets(spark, small).collect()}
    counted = itemset_jobs.count_candidate_itemsets(spark, small).collect()
    assert {tuple(r.itemset): r.support for r in counted if r.frequent} == frequent
    assert set(frequent) <= {tuple(r.itemset) for r in counted}


def test_frequent_itemsets_per_store(spark, small):
    parsed = parse_baskets(small)
    by_store: dict[int, list] = {}
    for store, b in parsed.values():
        if store is not None:
            by_store.setdefault(store, []).append(b)
    expected = {}
    for store, bs in by_store.items():
        for k, v in brute_frequent(bs, max(10, math.ceil(0.02 * len(bs)))).items():
            expected[(store, k)] = v
    got = itemset_jobs.frequent_itemsets_per_store(spark, small).collect()
    assert {(r.store_id, tuple(r.itemset)): r.support for r in got} == expected


def test_frequent_category_sets(spark, small):
    cat = table(small, "catalog_items")
    cats = {int(i): c.strip().lower() for i, c in zip(cat.item_id, cat.category) if c is not None}
    baskets = []
    for _, b in parse_baskets(small).values():
        s = frozenset(cats[i] for i in b if i in cats)
        if s:
            baskets.append(s)
    expected = brute_frequent(baskets, max(1, math.ceil(0.05 * len(baskets))))
    got = itemset_jobs.frequent_category_sets(spark, small).collect()
    assert {tuple(r.categories): r.support for r in got} == expected


def test_brand_basket_itemsets(spark, small):
    li = table(small, "lineitem")[["l_orderkey", "l_partkey"]]
    part = table(small, "part")[["p_partkey", "p_brand"]].dropna()
    joined = li.merge(part, left_on="l_partkey", right_on="p_partkey")
    baskets = [frozenset(g.p_brand) for _, g in joined.groupby("l_orderkey")]
    expected = brute_frequent(baskets, max(1, math.ceil(0.004 * len(baskets))))
    got = itemset_jobs.brand_basket_itemsets(spark, small).collect()
    assert {tuple(r.brands): r.support for r in got} == expected


# --------------------------------------------------------------------------- matrix jobs


def test_two_stage_product_resumes(spark, small, out_dir):
    one_pass = sorted(matrix_jobs.sparse_matrix_product(spark, small).collect())
    matrix_jobs.matrix_product_two_stage_job(spark, small, out_dir, stages=1)
    partials = f"{out_dir}/partials/_SUCCESS"
    stamp = os.path.getmtime(partials)
    resumed = sorted(matrix_jobs.matrix_product_two_stage_job(spark, small, out_dir).collect())
    assert resumed == one_pass
    assert os.path.getmtime(partials) == stamp
    again = sorted(matrix_jobs.matrix_product_two_stage_job(spark, small, out_dir).collect())
    assert again == one_pass


# --------------------------------------------------------------------------- similarity


def user_sets(folder):
    raw = table(folder, "user_set_lines")
    sets: dict[int, set] = {}
    for line in raw.line:
        toks = [t.strip() for t in line.split(",")]
        tag, rest = toks[0], [t for t in toks[1:] if t]
        if not re.match(r"^[Uu][0-9]+$", tag) or not all(DECIMAL.match(t) for t in rest):
            continue
        sets.setdefault(int(tag[1:]), set()).update(int(t) for t in rest)
    return {u: s for u, s in sets.items() if s}


def exact_pairs(sets: dict, threshold: float):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


# --------------------------------------------------------------------------- clustering


def unit_vectors(folder):
    wc = table(folder, "word_counts").groupby(["doc_id", "word_id"], as_index=False)["count"].sum()
    wc = wc[wc["count"] > 0]
    n = wc.doc_id.nunique()
    df = wc.groupby("word_id").doc_id.count()
    wc = wc.assign(w=wc["count"] * np.log2((n + 1) / (wc.word_id.map(df) + 1)))
    wc = wc[wc.w != 0]
    docs = np.sort(wc.doc_id.unique())
    words = np.sort(wc.word_id.unique())
    x = np.zeros((len(docs), len(words)))
    x[np.searchsorted(docs, wc.doc_id), np.searchsorted(words, wc.word_id)] = wc.w
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return docs, x


def brute_kmeans(ids, x, k=10, tol=1e-5, max_iter=100, trace=None):
    order = sorted(ids, key=lambda i: (hashlib.md5(f"1{i}".encode()).hexdigest(), i))[:k]
    cents = x[[list(ids).index(s) for s in order]]
    for it in range(1, max_iter + 1):
        norms = np.linalg.norm(cents, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            d = np.where(norms > 0, 1 - (x @ cents.T) / np.where(norms > 0, norms, 1), 1.0)
        d = np.round(d, 12)
        assign = np.argmin(d, axis=1)
        new = cents.copy()
        for c in range(len(cents)):
            if (assign == c).any():
                new[c] = x[assign == c].mean(axis=0)
        shift = ((new - cents) ** 2).sum()
        if trace is not None:
            for c in range(len(cents)):
                trace.append((it, c, int((assign == c).sum()), int((new[c] != 0).sum()), float(shift)))
        cents = new
        if shift <= tol:
            break
    return assign, it


def brute_centroid_linkage(ids, x, k):
    clusters = {int(i): [n] for n, i in enumerate(ids)}
    steps = []
    while len(clusters) > k:
        names = sorted(clusters)
        means = np.array([x[clusters[c]].mean(axis=0) for c in names])
        unit = means / np.linalg.norm(means, axis=1, keepdims=True)
        d = np.round(1 - unit @ unit.T, 12)
        best = None
        for a in range(len(names)):
            for b in range(a + 1, len(names)):
                key = (d[a, b], names[a], names[b])
                if best is None or key < best:
                    best = key
        dist, left, right = best
        clusters[left] = clusters[left] + clusters.pop(right)
        steps.append((left, right, round(float(dist), 9), len(clusters[left])))
    return steps, clusters


# --------------------------------------------------------------------------- factorization


def current_ratings(folder):
    r = table(folder, "ratings")
    r = r[r.rating.notna() & (r.rating >= 1) & (r.rating <= 5)]
    r = r.sort_values(["rated_at", "ingested_at", "rating"]).groupby(["user_id", "movie_id"]).tail(1)
    return r[["user_id", "movie_id", "rating", "rated_at"]]


def test_uv_trace_matches_dense_loops(spark, small):
    r = current_ratings(small)
    users, movies = np.sort(r.user_id.unique()), np.sort(r.movie_id.unique())
    m = np.zeros((len(users), len(movies)))
    m[np.searchsorted(users, r.user_id), np.searchsorted(movies, r.movie_id)] = r.rating
    u, v = np.ones((len(users), 2)), np.ones((len(movies), 2))
    trace = []
    for _ in range(10):
        for i in range(len(users)):
            obs = m[i] > 0
            for s in range(2):
                den = (v[obs, s] ** 2).sum()
                if den:
                    others = u[i] @ v[obs].T - u[i, s] * v[obs, s]
                    u[i, s] = (v[obs, s] * (m[i, obs] - others)).sum() / den
        for j in range(len(movies)):
            obs = m[:, j] > 0
            for s in range(2):
                den = (u[obs, s] ** 2).sum()
                if den and v[j, s] != 0:
                    others = u[obs] @ v[j] - u[obs, s] * v[j, s]
                    v[j, s] = (u[obs, s] * (m[obs, j] - others)).sum() / den
        pred = u @ v.T
        obs = m != 0
        trace.append(np.sqrt(((m - pred)[obs] ** 2).mean()))
    got = [x.rmse for x in factorization_jobs.uv_decomposition_job(spark, small).orderBy("iteration").collect()]
    assert np.allclose(got, trace, atol=1e-9)
    assert all(b <= a + 1e-12 for a, b in zip(got, got[1:]))


def test_als_trace_matches_dense_solves(spark, small):
    r = current_ratings(small)
    users, movies = np.sort(r.user_id.unique()), np.sort(r.movie_id.unique())
    m = np.zeros((len(users), len(movies)))
    m[np.searchsorted(users, r.user_id), np.searchsorted(movies, r.movie_id)] = r.rating
    v = np.array([[1 + ((j * (p + 1)) % 11) / 10 for p in range(4)] for j in movies])
    trace = []
    for _ in range(10):
        u = np.linalg.solve(v.T @ v + 0.01 * len(movies) * np.eye(4), v.T @ m.T).T
        v = np.linalg.solve(u.T @ u + 0.01 * len(users) * np.eye(4), u.T @ m).T
        trace.append(np.sqrt(((m - u @ v.T) ** 2).mean()))
    got = [x.rmse for x in factorization_jobs.als_job(spark, small).orderBy("iteration").collect()]
    assert np.allclose(got, trace, atol=1e-7)


def test_recommendations_are_top_unseen(spark, small):
    factors = factorization_jobs.als_factorize(spark, small).toPandas()
    u = {int(i): np.array(f) for s, i, f in factors.itertuples(index=False) if s == "user"}
    v = {int(i): np.array(f) for s, i, f in factors.itertuples(index=False) if s == "movie"}
    seen = current_ratings(small).groupby("user_id").movie_id.apply(set).to_dict()
    got = factorization_jobs.recommend_unseen_movies(spark, small).orderBy("user_id", "rank").toPandas()
    for uid, g in got.groupby("user_id"):
        scores = sorted(((-float(u[uid] @ v[m]), m) for m in v if m not in seen[uid]))[:10]
        assert np.allclose(g.score.to_numpy(), [-s for s, _ in scores], atol=1e-9)
        assert not set(g.movie_id) & seen[uid]


def test_heldout_model_beats_movie_means(spark, data_root):
    row = factorization_jobs.heldout_rating_model(spark, os.path.join(data_root, "sf0.01")).first()
    assert row.test_cells > 0
    assert row.model_rmse <= row.baseline_rmse


def test_ratings_upsert_is_idempotent(spark, small, out_dir):
    first = sorted(factorization_jobs.ratings_upsert_job(spark, small, out_dir).collect())
    again = sorted(factorization_jobs.ratings_upsert_job(spark, small, out_dir).collect())
    expected = current_ratings(small)
    assert first == again
    assert len(first) == len(expected)


def test_ratings_upsert_takes_later_deliveries(spark, small, out_dir):
    raw = spark.read.parquet(f"{small}/ratings.parquet")
    split = F.pmod(F.xxhash64("user_id", "movie_id", "rated_at"), F.lit(2))
    raw.where(split == 0).write.parquet(f"{out_dir}/half/ratings.parquet")
    half = factorization_jobs.ratings_upsert_job(spark, f"{out_dir}/half", f"{out_dir}/table").count()
    whole = sorted(factorization_jobs.ratings_upsert_job(spark, small, f"{out_dir}/table").collect())
    again = sorted(factorization_jobs.ratings_upsert_job(spark, small, f"{out_dir}/table").collect())
    assert half < len(whole)
    assert whole == again == sorted(factorization_jobs.ratings_upsert_job(spark, small, f"{out_dir}/once").collect())


def test_hot_keys_are_split_on_both_sides(spark):
    a = [(i, i % 3, i + 1) for i in range(40)] + [(1, 9, 5)]
    b = [(k, j, j - 2) for k in range(3) for j in range(2)] + [(9, j, j) for j in range(30)]
    left, right = (spark.createDataFrame(x, "row_id long, col_id long, value long") for x in (a, b))
    whole, split = (sorted(partial_products(left, right, salted, 4).collect()) for salted in (False, True))
    assert whole == split
    pairs = pairs_within_groups(spark.createDataFrame([(i % 2, i) for i in range(30)], "k int, id long"), ["k"], "id", hot_rows=4)
    assert sorted((r.a, r.b) for r in pairs.collect()) == [(x, y) for x in range(30) for y in range(x + 2, 30, 2)]


# --------------------------------------------------------------------------- connected groups


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_on_odd_edges(spark):
    from lodestone.operators.joins import connected_components

    # Made-up edges: a long chain given out of order, repeated and reversed
    # edges, a self-loop, null ends and a separate triangle.
    chain = [(i + 1, i) for i in range(30, 0, -1)]
    rows = chain + [(3, 4), (4, 3), (3, 4), (50, 50), (None, 7), (8, None), (100, 101), (101, 102), (102, 100)]
    edges = spark.createDataFrame(rows, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == union_find_groups(rows)


def test_connected_components_with_one_large_group(spark):
    from lodestone.operators.joins import connected_components

    # Made-up edges: a star whose rays end in short chains, beside many pairs.
    star = [(5_000, n) for n in range(1_000, 3_000)] + [(n, n + 9_000) for n in range(1_000, 3_000, 3)]
    rows = star + [(n + 9_000, n + 20_000) for n in range(1_000, 3_000, 3)] + [(n, n + 50_000) for n in range(100_000, 101_000)]
    edges = spark.createDataFrame(rows, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == union_find_groups(rows)


def test_exact_similarity_over_several_blocks(spark, small, monkeypatch):
    from lodestone.operators import similarity

    monkeypatch.setattr(similarity, "SLICE_ITEMS", 7)
    sets = user_sets(small)
    frame = spark.createDataFrame([(u, sorted(s)) for u, s in sets.items()], "user_id long, movies array<long>")
    expected = {}
    for u, s in sets.items():
        scores = sorted((-len(s & t) / len(s | t), v) for v, t in sets.items() if v != u and s & t)[:5]
        expected |= {(u, n + 1): (v, -j) for n, (j, v) in enumerate(scores)}
    got = similarity.exact_top_jaccard(frame, "user_id", "movies", 5, block_rows=25).collect()
    assert {(r.user_id, r.rank): (r.neighbor_id, r.jaccard) for r in got} == expected
