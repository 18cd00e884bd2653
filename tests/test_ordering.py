"""Rows are numbered and added up in order across partitions."""

from itertools import accumulate

from pyspark.sql import functions as F

from lodestone.operators.ordering import number_rows, total_before


def test_numbers_follow_the_order(spark):
    rows = [(i * 37 % 1000 if i % 50 else None, i % 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "key long, other int").repartition(7)
    got = sorted((r.position, r.key, r.other) for r in number_rows(df, ["key", F.desc("other")]).collect())
    assert [r[0] for r in got] == list(range(1000))
    assert [r[1:] for r in got] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, -r[1]))
    assert number_rows(df.limit(0), ["key"]).count() == 0


def test_totals_before(spark):
    df = spark.range(0, 500, 1, 9).select(F.monotonically_increasing_id().alias("at"), (F.col("id") % 11).alias("n"))
    got = sorted((r["at"], r.n, r.before) for r in total_before(df, "at", "n", "before").collect())
    assert [r[2] for r in got] == list(accumulate((r[1] for r in got), initial=0))[:-1]
