"""Number rows and add them up in order, without one task that sees them all.

Rows are range-partitioned and sorted once; a row's number is its place in its
partition plus the rows of the partitions before.  Only one figure a partition
goes through the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.session import cut_lineage

_PLACE_BITS = 33  # of a row's place within its partition, as in monotonically_increasing_id


def _before(df: DataFrame, partition: Column, amount: Column) -> DataFrame:
    """``(_partition, _before)``: the sum of ``amount`` over all earlier partitions."""
    rows = df.groupBy(partition.alias("_partition")).agg(F.coalesce(F.sum(amount), F.lit(0)).alias("n")).collect()
    rows.sort()
    starts = accumulate((r.n for r in rows), initial=0)
    return df.sparkSession.createDataFrame([(r[0], start) for r, start in zip(rows, starts)], "_partition long, _before long")


def number_rows(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """``df`` with the number of each row in ``order``, from 0 without gaps.

    The sorted rows are checkpointed, so that numbers stay the same however often
    they are read.  Rows that are equal in ``order`` may come in any order among
    themselves.
    """
    placed = cut_lineage(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    partition = F.shiftright("_at", _PLACE_BITS)
    before = F.broadcast(_before(placed, partition, F.lit(1)))  # one row a partition
    place = F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1)
    return placed.withColumn("_partition", partition).join(before, "_partition").select(
        *df.columns, (F.col("_before") + place).alias(name)
    )


def total_before(df: DataFrame, at: str, amount: str, name: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over all rows with a smaller ``at``.

    ``at`` holds distinct ids that ``monotonically_increasing_id`` gave to rows
    written in order.
    """
    partition = F.shiftright(at, _PLACE_BITS)
    before = F.broadcast(_before(df, partition, F.col(amount)))
    return df.withColumn("_partition", partition).join(before, "_partition").select(
        *df.columns,
        (F.col("_before") + F.expr(f"coalesce(sum({amount}) over (partition by _partition order by {at} rows between unbounded preceding and 1 preceding), 0)")).alias(name),
    )
