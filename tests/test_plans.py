"""Physical plan checks: no cartesian products, no nested-loop joins and no
row-at-a-time Python UDFs in the main queries, and filters reach the scan.
"""

from __future__ import annotations

import os

import pytest

from lodestone.plans import itemset_jobs, matrix_jobs, text_jobs

QUERIES = [
    matrix_jobs.read_matrix_cells,
    matrix_jobs.sparse_matrix_product,
    matrix_jobs.supplier_part_line_product,
    matrix_jobs.rating_gram_matrix,
    matrix_jobs.movie_cooccurrence,
    matrix_jobs.item_cooccurrence_counts,
    itemset_jobs.item_support,
    text_jobs.unit_tfidf_vectors,
    text_jobs.cosine_distance_pairs,
    text_jobs.folded_word_counts,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_quadratic_operators_or_row_udfs(spark, data_root, query):
    plan = plan_of(query(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_reader_pushes_filters_and_prunes_columns(spark, data_root):
    plan = plan_of(matrix_jobs.read_matrix_cells(spark, os.path.join(data_root, "sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "isnotnull(value" in scan
    assert "written_at" not in scan
    assert plan.count("Exchange hashpartitioning") == 1
