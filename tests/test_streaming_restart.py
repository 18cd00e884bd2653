"""Streaming jobs that stop and go on with new files, late rows among them."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import compare
from lodestone.streaming import jobs

# Each job with its table and the column by which the second delivery is the older half.
JOBS = [
    (jobs.streaming_item_support, "basket_lines", "closed_at"),
    (jobs.streaming_daily_item_support, "basket_lines", "closed_at"),
    (jobs.streaming_movie_rating_stats, "ratings", "rated_at"),
    (jobs.streaming_user_set_upsert, "views", "started_at"),
    (jobs.streaming_minhash_signatures, "views", "started_at"),
    (jobs.streaming_matrix_accumulate, "matrix_cells", "written_at"),
    (jobs.streaming_daily_top_movies, "views", "started_at"),
]


@pytest.mark.parametrize("job, table, time", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_late_files_after_a_restart(spark, data_root, out_dir, job, table, time):
    whole = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{whole}/{table}.parquet")
    middle = raw.select(F.percentile_approx(F.col(time).cast("timestamp").cast("double"), 0.5)).first()[0]
    recent = F.col(time).cast("timestamp").cast("double") >= middle
    parts, out = f"{out_dir}/tables", f"{out_dir}/state"
    for delivery in (recent, ~recent):
        raw.where(delivery).repartition(2).write.mode("append").parquet(f"{parts}/{table}.parquet")
        got = job(spark, parts, out, max_files_per_trigger=1)
        got.count()
    expected = job(spark, whole)
    assert compare.diff(compare.spark_rows(got, got.columns), compare.spark_rows(expected, got.columns)) == ""


def test_matrix_totals_may_leave_64_bits_on_the_way(spark, out_dir):
    large = 2**63 - 1
    for part, value in enumerate([large, 5, -9]):
        row = (part, "A", 1, 2, value, datetime(2026, 1, 1 + part))
        schema = "entry_id long, matrix string, row_id long, col_id long, value long, written_at timestamp_ntz"
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{out_dir}/in/matrix_cells.parquet")
    got = jobs.streaming_matrix_accumulate(spark, f"{out_dir}/in", f"{out_dir}/out", max_files_per_trigger=1).collect()
    assert [r.value for r in got] == [large - 4]
