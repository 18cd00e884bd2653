"""Data-quality report for the raw text-line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.session import load_table
from lodestone.sources import readers


def raw_line_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``basket_lines`` and ``user_set_lines`` by parse failure reason.

    Reasons follow the readers: baskets are ``null``, ``empty`` or ``junk``;
    set lines are ``bad_tag``, ``junk`` or ``no_movies``.  ``repeat`` counts
    rows beyond the first per basket id (baskets) or per line text (set
    lines).  Each table is scanned once; reasons with no rows are omitted.
    """
    baskets = readers.parse_basket_lines(load_table(spark, data_dir, "basket_lines").select("basket_id", "line"))
    b = baskets.agg(
        F.count(F.when(F.col("reason") == "null", 1)).alias("null"),
        F.count(F.when(F.col("reason") == "empty", 1)).alias("empty"),
        F.count(F.when(F.col("reason") == "junk", 1)).alias("junk"),
        (F.count("*") - F.countDistinct("basket_id")).alias("repeat"),
    )
    users = readers.parse_user_set_lines(load_table(spark, data_dir, "user_set_lines").select("line_no", "line"))
    u = users.agg(
        F.count(F.when(F.col("reason") == "bad_tag", 1)).alias("bad_tag"),
        F.count(F.when(F.col("reason") == "junk", 1)).alias("junk"),
        F.count(F.when(F.col("reason").isNull() & (F.size("movies") == 0), 1)).alias("no_movies"),
        (F.count("*") - F.countDistinct("line")).alias("repeat"),
    )
    rows = b.select(
        F.lit("basket_lines").alias("table_name"),
        F.explode(F.map_from_arrays(F.array(*[F.lit(c) for c in b.columns]), F.array(*[F.col(c) for c in b.columns]))),
    ).unionByName(
        u.select(
            F.lit("user_set_lines").alias("table_name"),
            F.explode(F.map_from_arrays(F.array(*[F.lit(c) for c in u.columns]), F.array(*[F.col(c) for c in u.columns]))),
        )
    )
    return rows.select("table_name", F.col("key").alias("reason"), F.col("value").cast("bigint").alias("rows")).where(
        F.col("rows") > 0
    )
