"""Factors that are too large to broadcast go to the ratings, and fit the same model."""

import re

import pytest
from pyspark.sql import functions as F

from lodestone.operators import factorization as fz
from lodestone.operators.rating_blocks import RatingBlocks, _spread_keys


@pytest.fixture()
def cells(spark):
    # One movie holds a third of all ratings.
    rows = [(10**13 + i % 97, 7 if i % 3 == 0 else i % 31 + 10, float(i % 5 + 1)) for i in range(1500)]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double").dropDuplicates(["user_id", "movie_id"])


@pytest.mark.parametrize("fit", [fz.uv_decompose, fz.als])
def test_same_model(spark, monkeypatch, cells, fit):
    expected = [r.rmse for r in fit(cells, iterations=3).trace.collect()]
    monkeypatch.setattr(fz, "FACTOR_BYTES", 0)
    assert [r.rmse for r in fit(cells, iterations=3).trace.collect()] == pytest.approx(expected, rel=1e-9)
    assert not spark.sql("SHOW TABLES LIKE 'rating_blocks*'").collect()


def test_large_factors_stay_off_the_driver(cells):
    users = cells.select("user_id").distinct().withColumn("features", F.array(F.lit(1.0), F.lit(2.0)))
    movies = cells.select("movie_id").distinct().withColumn("features", F.array(F.lit(1.0), F.lit(2.0)))
    with RatingBlocks(cells, by="user_id") as blocks:
        for own, other, factors in (("user_id", "movie_id", movies), ("movie_id", "user_id", users)):
            joined = fz._with_factors(blocks, own, other, factors, 2, rows=200_000)
            assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
            assert joined.count() == cells.count()
        assert list(blocks.blocks) == ["user_id"]  # the ratings are written once


def test_each_block_has_its_own_partition(spark):
    numbers = spark.createDataFrame([(k,) for k in _spread_keys(spark, 24)], "key int")
    assert numbers.select(F.pmod(F.hash("key"), F.lit(24))).distinct().count() == 24


def test_ratings_are_not_shuffled(spark, cells):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with RatingBlocks(cells, block_rows=100) as blocks:
            factors = cells.select("movie_id").distinct().withColumn("_v", F.array(F.lit(1.0)))
            joined = blocks.with_factors("user_id", "movie_id", factors)
            assert sorted(joined.select("user_id", "movie_id", "rating").collect()) == sorted(cells.collect())
            sums = joined.groupBy("user_id").agg(F.sum("rating"))
            plan = sums._jdf.queryExecution().executedPlan().toString()
            per_block = [r.n for r in blocks.sides["user_id"][0].groupBy("_block").agg(F.count("*").alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # An exchange stands one level or more above what it shuffles; ratings only meet one as partial sums.
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "rating#" in line)
    depth, above = len(lines[scan]), []
    depth = re.search(r"[A-Z*]", lines[scan]).start()
    for line in reversed(lines[:scan]):
        at = re.search(r"[A-Z*]", line)
        if at and at.start() < depth:
            depth = at.start()
            above.append(line[at.start() :])
    join = next(i for i, line in enumerate(above) if "Join" in line)
    assert not [line for line in above[:join] if "Exchange" in line]
    assert max(per_block) < 3 * 1500 / len(per_block) + 100
