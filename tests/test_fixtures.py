"""Small exact cases: matrices, baskets, user sets, ratings and a bag of words.

Every expected value here was worked out by hand from the formulas the
operators implement.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from lodestone.operators import factorization as fz
from lodestone.operators import itemsets as its
from lodestone.operators import matrix as mx
from lodestone.operators import similarity as sim
from lodestone.operators import text as tx
from lodestone.sources import readers, writers


def cells(spark, triples):
    return spark.createDataFrame(triples, "row_id long, col_id long, value long")


# --------------------------------------------------------------------------- matrices

A = [(1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, -3), (3, 3, 7)]
B = [(1, 1, 4), (2, 1, 4), (2, 2, 5), (4, 1, 9)]


def test_matmul_keeps_cancelled_cells_and_drops_unlinked_rows(spark):
    got = {(r.row_id, r.col_id): r.value for r in mx.matmul(cells(spark, A), cells(spark, B)).collect()}
    assert got == {(1, 1): 12, (1, 2): 10, (2, 1): 0, (2, 2): -15}


def test_salted_product_equals_plain_product(spark):
    a, b = cells(spark, A), cells(spark, B)
    plain = sorted(mx.matmul(a, b).collect())
    salted = sorted(mx.matmul(a, b, salted=True, hot_rows=1).collect())
    assert plain == salted


def test_duplicate_coordinates_sum_or_last_wins(spark):
    raw = spark.createDataFrame(
        [(i, j, v, n) for n, (i, j, v) in enumerate(A + [(1, 1, 10)])], "row_id long, col_id long, value long, n long"
    )
    summed = mx.matmul(mx.to_cells(raw), cells(spark, B)).where("row_id = 1 and col_id = 1").first().value
    last = mx.matmul(mx.to_cells(raw, duplicates="last", order_by="n"), cells(spark, B))
    assert summed == 52
    assert last.where("row_id = 1 and col_id = 1").first().value == 48


def test_transpose_of_product_is_product_of_transposes(spark):
    a, b = cells(spark, A), cells(spark, B)
    left = sorted(mx.transpose(mx.matmul(a, b)).collect())
    right = sorted(mx.matmul(mx.transpose(b), mx.transpose(a)).select("row_id", "col_id", "value").collect())
    assert left == right


def test_overflow_raises(spark):
    big = cells(spark, [(1, 1, 2**62)])
    with pytest.raises(Exception):
        mx.matmul(big, cells(spark, [(1, 1, 4)])).collect()


def test_cell_text_round_trip(spark, out_dir):
    product = mx.matmul(cells(spark, A), cells(spark, B))
    writers.write_cells(product, f"{out_dir}/c")
    lines = {r.line for r in writers.read_lines(spark, f"{out_dir}/c").collect()}
    assert lines == {"1,1\t12", "1,2\t10", "2,1\t0", "2,2\t-15"}


# --------------------------------------------------------------------------- baskets

BASKETS = [[1, 2, 3, 3], [1, 2, 5], [1, 3, 4], [2, 3, 4], [1, 2, 3, 4], [2, 3, 5], [1, 2, 4], [1, 2], [1, 2, 3], [1, 2, 3, 4, 5]]


def basket_frame(spark, baskets=BASKETS):
    rows = [(i, sorted(set(b))) for i, b in enumerate(baskets)]
    return spark.createDataFrame(rows, "basket_id long, items array<long>")


def mine(spark, support, baskets=BASKETS):
    df = basket_frame(spark, baskets)
    n = df.count()
    f = its.apriori(df, its.Thresholds(constant=its.min_count_for(support, n)))
    return {tuple(r.itemset): r.support for r in f.collect()}


def test_frequent_itemsets_at_thirty_percent(spark):
    expected = {
        (1,): 8, (2,): 9, (3,): 7, (4,): 5, (5,): 3,
        (1, 2): 7, (1, 3): 5, (1, 4): 4, (2, 3): 6, (2, 4): 4, (2, 5): 3, (3, 4): 4,
        (1, 2, 3): 4, (1, 2, 4): 3, (1, 3, 4): 3, (2, 3, 4): 3,
    }
    assert mine(spark, 0.3) == expected


@pytest.mark.parametrize("support,count", [(0.0, 31), (0.5, 7), (0.7, 4), (1.0, 0)])
def test_itemset_counts_by_support(spark, support, count):
    assert len(mine(spark, support)) == count


def test_minimum_count_uses_double_product():
    assert its.min_count_for(0.07, 100) == 8
    assert its.min_count_for(0.0, 10) == 1


def test_son_equals_apriori_for_any_chunking(spark):
    df = basket_frame(spark).withColumn("_chunk", F.pmod("basket_id", F.lit(3)))
    n = df.count()
    mc = its.min_count_for(0.3, n)
    table = its.son_chunk_thresholds(df, "_chunk", mc, n)
    cands = its.apriori(df, its.Thresholds(table=table), group="_chunk").select(F.lit(0).alias(its.GROUP), "itemset").distinct()
    b = its.with_group(df, None)
    counted = its.count_candidates(b, cands)
    frequent = {tuple(r.itemset): r.support for r in counted.where(F.col("support") >= mc).collect()}
    assert frequent == mine(spark, 0.3)


def test_basket_lines_parse_and_quarantine(spark):
    # made-up raw lines covering blanks, junk tokens and repeats
    raw = spark.createDataFrame(
        [(1, " 3, 1,,3 "), (1, " 3, 1,,3 "), (2, None), (3, " , "), (4, "5,n/a"), (5, "7,-"), (6, "12a"), (7, "+8,9")],
        "basket_id long, line string",
    )
    parsed = readers.clean_basket_lines(raw)
    assert {r.basket_id: r.items for r in parsed.rows.collect()} == {1: [1, 3], 7: [8, 9]}
    assert {r.basket_id: r.reason for r in parsed.quarantine.collect()} == {2: "null", 3: "empty", 4: "junk", 5: "junk", 6: "junk"}


# --------------------------------------------------------------------------- user sets

USERS = {
    1: [1, 2, 3, 4], 2: [1, 2, 3, 4], 3: [1, 2, 3, 4, 5], 4: [1, 2, 3], 5: [1, 2, 4],
    6: [1, 3, 4], 7: [1, 2, 3, 4, 50], 8: [60, 70, 80], 9: [101, 102, 103, 104],
}
EXPECTED_LINES = {
    "U1:U2,U3,U4,U5,U7", "U2:U1,U3,U4,U5,U7", "U3:U1,U2,U4,U5,U7", "U4:U1,U2,U3,U5,U7",
    "U5:U1,U2,U3,U4,U7", "U6:U1,U2,U3,U4,U7", "U7:U1,U2,U3,U4,U5", "U9:U1,U2,U3,U4,U5",
}


def user_frame(spark):
    return spark.createDataFrame(list(USERS.items()), "user_id long, movies array<long>")


def test_similar_users_lines(spark, out_dir):
    res = sim.similar_sets(user_frame(spark), "user_id", "movies")
    assert res.candidates.count() == 28
    sig1 = res.signatures.where("user_id = 1").first().signature
    assert sig1 == [3, 16, 29, 42, 55, 68, 81, 0, 7, 20, 33, 46, 59, 72, 85, 1, 11, 24, 37, 50]
    writers.write_neighbors(res.neighbors, f"{out_dir}/n", "user_id")
    lines = [r.line for r in writers.read_lines(spark, f"{out_dir}/n").collect()]
    assert set(lines) == EXPECTED_LINES
    assert lines == sorted(lines, key=lambda s: int(s[1 : s.index(":")]))


def test_user_set_lines_merge_and_quarantine(spark):
    # made-up set lines: a repeated user, a lower-case tag, junk and a bare tag
    raw = spark.createDataFrame(
        [(1, "U1,5, 6"), (2, "u1,7,,5"), (3, "U2,x"), (4, "V3,1"), (5, "U4")], "line_no long, line string"
    )
    parsed = readers.clean_user_set_lines(raw)
    assert {r.user_id: r.movies for r in parsed.rows.collect()} == {1: [5, 6, 7]}
    assert {r.line_no: r.reason for r in parsed.quarantine.collect()} == {3: "junk", 4: "bad_tag"}


def test_identical_sets_are_always_candidates(spark):
    df = spark.createDataFrame([(1, [5, 900, 77]), (2, [5, 900, 77]), (3, [1])], "user_id long, movies array<long>")
    cands = sim.candidate_pairs(sim.band_buckets(sim.minhash(df, "user_id", "movies"), "user_id"), "user_id", hot_rows=1)
    assert [(r.a, r.b, r.bands) for r in cands.collect()] == [(1, 2, 5)]


# --------------------------------------------------------------------------- ratings

MAT = [
    [5, 2, 4, 4, 3],
    [3, 1, 2, 4, 1],
    [2, 0, 3, 1, 4],
    [2, 5, 4, 3, 5],
    [4, 3, 5, 4, 0],
]


def rating_frame(spark):
    rows = [(i + 1, j + 1, float(v)) for i, row in enumerate(MAT) for j, v in enumerate(row) if v]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double")


def test_uv_first_row_sweep(spark):
    r = rating_frame(spark)
    u = fz.ones_factors(r.select("user_id").distinct(), "user_id", 2)
    v = fz.ones_factors(r.select("movie_id").distinct(), "movie_id", 2)
    got = {x.user_id: [round(f, 6) for f in x.features] for x in fz.coordinate_sweep(r, u, "user_id", v, "movie_id", 2).collect()}
    assert got == {1: [2.6, 1.0], 2: [1.2, 1.0], 3: [1.5, 1.0], 4: [2.8, 1.0], 5: [3.0, 1.0]}


def test_uv_trace(spark):
    model = fz.uv_decompose(rating_frame(spark), 2, 10)
    trace = [round(r.rmse, 4) for r in model.trace.orderBy("iteration").collect()]
    assert trace == [1.0019, 0.9794, 0.8464, 0.5140, 0.3956, 0.3728, 0.3654, 0.3627, 0.3617, 0.3614]


def test_als_rank_one_from_ones(spark):
    r = rating_frame(spark)
    items = fz.ones_factors(r.select("movie_id").distinct(), "movie_id", 1)
    trace = [round(x.rmse, 4) for x in fz.als(r, 1, 5, 0.01, items=items).trace.orderBy("iteration").collect()]
    assert trace == [1.2471, 1.2427, 1.2427, 1.2427, 1.2427]


def test_als_rank_two_asymmetric_start(spark):
    r = rating_frame(spark)
    items = r.select("movie_id").distinct().select("movie_id", F.array(F.lit(1.0), F.col("movie_id").cast("double")).alias("features"))
    trace = [round(x.rmse, 4) for x in fz.als(r, 2, 5, 0.01, items=items).trace.orderBy("iteration").collect()]
    assert trace == [0.8326, 0.7805, 0.7758, 0.7746, 0.7740]


def test_trace_lines_round_half_to_even(spark, out_dir):
    trace = spark.createDataFrame([(1, 0.03125), (2, 0.36135)], "iteration int, rmse double")
    writers.write_trace(trace, f"{out_dir}/t")
    assert [r.line for r in writers.read_lines(spark, f"{out_dir}/t").collect()] == ["0.0312", "0.3614"]


# --------------------------------------------------------------------------- bag of words

DOCS = {1: {1: 3, 2: 1}, 2: {1: 2, 2: 2}, 3: {2: 1, 3: 4}, 4: {3: 3, 4: 1}, 5: {4: 2, 5: 1}, 6: {4: 1, 5: 3}, 7: {5: 1, 6: 2}, 8: {1: 1, 6: 5}}
UNIT = {
    1: [0.948683, 0.316228], 2: [0.707107, 0.707107], 3: [0.181471, 0.983396], 4: [0.971039, 0.238921],
    5: [0.894427, 0.447214], 6: [0.316228, 0.948683], 7: [0.346242, 0.938145], 8: [0.146045, 0.989278],
}


def doc_counts(spark):
    rows = [(d, t, float(c)) for d, terms in DOCS.items() for t, c in terms.items()]
    return spark.createDataFrame(rows, "doc_id long, term long, tf double")


def doc_points(spark):
    return tx.unit_tfidf(doc_counts(spark)).select(F.col("doc_id").alias("id"), F.col("term").alias("dim"), "weight")


def test_idf_and_unit_weights(spark):
    idf = {r.term: round(r.idf, 6) for r in tx.document_frequency(doc_counts(spark)).collect()}
    assert idf == {1: 1.169925, 2: 1.169925, 3: 1.584963, 4: 1.169925, 5: 1.169925, 6: 1.584963}
    unit = tx.unit_tfidf(doc_counts(spark)).orderBy("doc_id", "term").collect()
    got: dict[int, list[float]] = {}
    for r in unit:
        got.setdefault(r.doc_id, []).append(round(r.weight, 6))
    assert got == UNIT


def test_zero_vectors_are_left_out(spark):
    # a term found in every document weighs 0, so such a document has no vector
    rows = [(1, 1, 2.0), (2, 1, 1.0), (2, 2, 3.0)]
    df = spark.createDataFrame(rows, "doc_id long, term long, tf double")
    unit = tx.unit_tfidf(df).collect()
    assert {(r.doc_id, r.term) for r in unit} == {(2, 2)}
    assert all(not np.isnan(r.weight) for r in unit)


def test_uv_rmse_is_that_of_the_predictions(spark):
    rows = [(1, 1, 5.0), (1, 2, -2.0), (2, 1, 3.0), (2, 3, 1.0), (3, 2, 4.0), (3, 3, 0.0)]
    cells = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    model = fz.uv_decompose(cells, 2, 3)
    direct = fz.rmse_observed(cells, model.users, model.items).first().rmse
    assert model.trace.where("iteration = 3").first().rmse == pytest.approx(direct, abs=1e-9)
