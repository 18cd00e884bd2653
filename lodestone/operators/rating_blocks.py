"""Ratings in fixed blocks, so that factors travel to them and they never do.

A half-step of a factorization joins every rating to the factors of the other side.
Where these are too large to broadcast, a plain join would shuffle all ratings each
time.  ``RatingBlocks`` writes the ratings once as a bucketed table, together with the
blocks that need each factor; a half-step then shuffles factors and sums only.

A block holds the ratings of some rows of one side, best the side with more rows: their
factors then go to one block each, and only those of the other side are copied.  A row
with very many ratings is spread over several blocks, as sums over blocks add up.  Blocks
are few and large, as every further one takes copies of more factors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators.joins import hot_keys
from lodestone.session import work_dir

BLOCK_ROWS = 4_000_000
_BY_BLOCK_ALONE = "spark.sql.requireAllClusterKeysForCoPartition"


class RatingBlocks:
    """Blocks of ``cells``, written when first needed.

    They hold the ratings of the rows of side ``by``, or are written for either side if none
    is named.  Use it as a context: joins then count on the blocks' partitioning, and the names of
    the tables are dropped at the end.  Their files stay in the session's work folder.
    """

    def __init__(self, cells: DataFrame, block_rows: int = BLOCK_ROWS, by: str | None = None):
        self.cells, self.block_rows, self.by = cells, block_rows, by
        self.blocks: dict[str, DataFrame] = {}
        self.sides: dict[str, tuple[DataFrame, DataFrame]] = {}
        self.tables: list[str] = []

    def __enter__(self) -> RatingBlocks:
        self._conf = _setting(self.cells.sparkSession, _BY_BLOCK_ALONE, "false")
        self._conf.__enter__()
        return self

    def __exit__(self, *error: object) -> None:
        self._conf.__exit__(*error)
        for table in self.tables:
            self.cells.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")

    def _bucketed(self, df: DataFrame, key: str, n: int) -> DataFrame:
        spark, name = df.sparkSession, f"rating_blocks_{uuid.uuid4().hex}"
        self.tables.append(name)
        df.repartition(n, key).write.bucketBy(n, key).sortBy(key).option("path", work_dir(spark, "rating_blocks")).saveAsTable(name)
        return spark.table(name)

    @cached_property
    def count(self) -> int:
        """Number of blocks."""
        return max(-(-self.cells.count() // self.block_rows), self.cells.sparkSession.sparkContext.defaultParallelism)

    def _blocks(self, own: str, other: str) -> DataFrame:
        if own not in self.blocks:
            n = self.count
            spread = F.pmod(F.xxhash64(other), F.coalesce(F.col("_salts"), F.lit(1)))
            number = F.pmod(F.xxhash64(own) + spread, F.lit(n)).cast("int")
            block = F.array(*map(F.lit, _spread_keys(self.cells.sparkSession, n)))[number]
            hot = hot_keys(self.cells, [own], max(1, self.block_rows // 4))
            self.blocks[own] = self._bucketed(
                self.cells.join(hot, own, "left").select(block.alias("_block"), own, other, "rating"), "_block", n
            )
        return self.blocks[own]

    def _side(self, own: str, other: str) -> tuple[DataFrame, DataFrame]:
        if own not in self.sides:
            blocks = self._blocks(*((other, own) if self.by == other else (own, other)))
            routes = blocks.groupBy(other).agg(F.collect_set("_block").alias("_blocks"))  # at most as many numbers as blocks
            self.sides[own] = blocks, self._bucketed(routes, other, self.count)
        return self.sides[own]

    def with_factors(self, own: str, other: str, factors: DataFrame) -> DataFrame:
        """The ratings ``(own, other, rating)`` with the other side's factors ``(other, _v)``."""
        blocks, routes = self._side(own, other)
        sent = factors.hint("merge").join(routes, other).select(F.explode("_blocks").alias("_block"), other, "_v")
        return blocks.join(sent.hint("merge"), ["_block", other]).drop("_block")


def _spread_keys(spark: SparkSession, n: int) -> list[int]:
    """``n`` numbers that hash partitioning deals to ``n`` partitions, one to each."""
    numbers = spark.range(40 * n + 100).select(F.col("id").cast("int").alias("key"))
    firsts = numbers.groupBy(F.pmod(F.hash("key"), F.lit(n)).alias("part")).agg(F.min("key").alias("key")).collect()
    keys = sorted(r.key for r in firsts)
    return keys + list(range(40 * n + 100, 41 * n + 100 - len(keys)))


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
