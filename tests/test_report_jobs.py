"""Jobs that report on trends, rules, recommendations and model choices.

Each is compared with a plain Python or NumPy computation of the same figures on
the smallest sample tables.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from test_bruteforce import brute_frequent, current_ratings, parse_baskets, small, table

from lodestone.operators.matrix import matmul, partial_products, product_changes
from lodestone.plans import factorization_jobs, itemset_jobs, matrix_jobs

SPLIT = pd.Timestamp("2026-11-01")


def test_association_rules(spark, small):
    baskets = [b for _, b in parse_baskets(small).values()]
    frequent = brute_frequent(baskets, max(1, math.ceil(0.01 * len(baskets))))
    expected = {}
    for itemset, support in frequent.items():
        for item in itemset if len(itemset) > 1 else ():
            rest = tuple(i for i in itemset if i != item)
            if 10 * support >= 3 * frequent[rest]:
                share = support / frequent[rest]
                expected[rest, item] = (support, share, share / (frequent[(item,)] / len(baskets)))
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift) for r in itemset_jobs.association_rules_job(spark, small).collect()}
    assert got.keys() == expected.keys() and expected
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_itemset_trends(spark, small):
    closed = table(small, "basket_lines").drop_duplicates("basket_id").set_index("basket_id").closed_at
    months = defaultdict(list)
    for basket, (_, items) in parse_baskets(small).items():
        months[closed[basket].to_period("M")].append(items)
    expected = {}
    for month, baskets in months.items():
        before = months.get(month - 1)
        for itemset, support in brute_frequent(baskets, max(5, math.ceil(0.02 * len(baskets)))).items():
            earlier = before and sum(set(itemset) <= b for b in before) / len(before)
            expected[month.start_time.date(), itemset] = (support, support / len(baskets), earlier)
    got = {(r.month, tuple(r.itemset)): (r.support, r.share, r.previous_share) for r in itemset_jobs.itemset_trends_job(spark, small).collect()}
    assert got == expected and expected


def test_product_changes_add_up_to_the_product(spark, small, out_dir):
    cells = table(small, "matrix_cells").dropna(subset=["value"]).drop_duplicates("entry_id")
    cells = cells[cells.matrix.isin(["A", "B"])].assign(day=cells.written_at.dt.date)
    rows = matrix_jobs.matrix_product_changes_job(spark, small, out_dir).collect()
    changes = defaultdict(list)
    for r in sorted(rows):
        changes[r.row_id, r.col_id].append(r)
    product = {(r.row_id, r.col_id): r.value for r in matrix_jobs.sparse_matrix_product(spark, small).collect()}
    assert {cell: c[-1].new_value for cell, c in changes.items()} == product
    for c in changes.values():
        assert [r.old_value for r in c] == [None] + [r.new_value for r in c[:-1]]
        assert all(r.old_value != r.new_value for r in c)
    middle = sorted(cells.day)[len(cells) // 2]
    a, b = ({(r.row_id, r.col_id): 0 for r in cells[(cells.matrix == m) & (cells.day <= middle)].itertuples()} for m in "AB")
    for r in cells[cells.day <= middle].itertuples():
        (a if r.matrix == "A" else b)[r.row_id, r.col_id] += int(r.value)
    by_inner, half = defaultdict(list), defaultdict(int)
    for (k, j), value in b.items():
        by_inner[k].append((j, value))
    for (i, k), value in a.items():
        for j, other in by_inner[k]:
            half[i, j] += value * other
    so_far = {cell: [r.new_value for r in c if r.day <= middle] for cell, c in changes.items()}
    assert {cell: values[-1] for cell, values in so_far.items() if values} == half
    assert sorted(matrix_jobs.matrix_product_changes_job(spark, small, out_dir).collect()) == sorted(rows)


def test_changes_that_cancel_are_no_changes(spark):
    # Made-up entries: on the second day +1 and -1 cancel, on the third day a new cell sums to 0.
    a = spark.sql("SELECT * FROM VALUES (1L, 1L, 2L, 1), (1L, 2L, 1L, 2), (1L, 3L, -1L, 2), (5L, 2L, 1L, 3), (5L, 3L, -1L, 3) t(row_id, col_id, value, day_a)")
    b = spark.sql("SELECT * FROM VALUES (1L, 7L, 3L, 1), (2L, 7L, 1L, 1), (3L, 7L, 1L, 1) t(row_id, col_id, value, day_b)")
    none = matmul(a.drop("day_a"), b.drop("day_b")).limit(0)
    got = sorted(tuple(r) for r in product_changes(partial_products(a, b, salted=True, hot_rows=1), none).collect())
    assert got == [(1, 1, 7, None, 6), (3, 5, 7, None, 0)]


def parted_ratings(folder):
    r = current_ratings(folder)
    train, test = r[r.rated_at < SPLIT], r[r.rated_at >= SPLIT]
    return train, test[test.user_id.isin(train.user_id) & test.movie_id.isin(train.movie_id)]


def test_rank_selection(spark, small):
    train, test = parted_ratings(small)
    rows = factorization_jobs.uv_rank_selection_job(spark, small, (1, 2)).orderBy("rank").collect()
    users, movies = ({i: 1.0 for i in train[c]} for c in ("user_id", "movie_id"))
    for _ in range(10):  # rank 1 by hand
        for own, other, mine, theirs in ((users, movies, "user_id", "movie_id"), (movies, users, "movie_id", "user_id")):
            v = train[theirs].map(other)
            own.update(((train.rating * v).groupby(train[mine]).sum() / (v * v).groupby(train[mine]).sum()).to_dict())

    def error(cells, low, high):
        guess = (cells.user_id.map(users) * cells.movie_id.map(movies)).clip(low, high)
        return math.sqrt(((cells.rating - guess) ** 2).mean())

    assert rows[0].test_cells == rows[1].test_cells == len(test) > 0
    assert (rows[0].train_rmse, rows[0].test_rmse) == pytest.approx((error(train, None, None), error(test, 1, 5)), abs=1e-9)
    assert [r.best for r in rows] == [rows[0].test_rmse <= rows[1].test_rmse, rows[0].test_rmse > rows[1].test_rmse]
    only_later = factorization_jobs.uv_rank_selection_job(spark, small, (1,), "2030-01-01 00:00:00").first()
    assert (only_later.test_cells, only_later.test_rmse, only_later.best) == (0, None, False)


def test_recommendation_backtest(spark, small):
    train, test = parted_ratings(small)
    seen, later = (r.groupby("user_id").movie_id.apply(set).to_dict() for r in (train, test))
    users, movies = np.sort(train.user_id.unique()), np.sort(train.movie_id.unique())
    m = np.zeros((len(users), len(movies)))
    m[np.searchsorted(users, train.user_id), np.searchsorted(movies, train.movie_id)] = train.rating
    v = np.array([[1 + ((j * (p + 1)) % 11) / 10 for p in range(4)] for j in movies])
    for _ in range(10):
        u = np.linalg.solve(v.T @ v + 0.01 * len(movies) * np.eye(4), v.T @ m.T).T
        v = np.linalg.solve(u.T @ u + 0.01 * len(users) * np.eye(4), u.T @ m).T
    scores = {"als": np.round(u @ v.T, 9), "popular": np.tile((m > 0).sum(axis=0), (len(users), 1))}
    got = {r.model: r for r in factorization_jobs.recommendation_backtest_job(spark, small).collect()}
    assert got.keys() == scores.keys()
    for model, score in scores.items():
        offered = hits = 0
        for user, wanted in later.items():
            row = score[np.searchsorted(users, user)]
            best = [j for j in movies[np.lexsort((movies, -row))] if j not in seen[user]][:10]
            offered, hits = offered + len(best), hits + len(wanted & set(best))
        r = got[model]
        assert (r.users, r.recommended, r.test_cells, r.hits) == (len(later), offered, len(test), hits)
        assert (r.precision, r.recall) == pytest.approx((hits / offered, hits / len(test)))
