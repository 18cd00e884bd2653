"""Sparse matrices as cell tables ``(row_id, col_id, value)``.

The product is the two-phase scheme of the classic MapReduce formulation:
phase one joins A's column index to B's row index and forms every partial
product, phase two sums them per output cell.  On Spark the join is a
shuffle (or broadcast) join and the sum an aggregation with map-side
partial sums.  Inner indices that are shared by a large share of the
entries are skewed join keys; adaptive execution splits such partitions,
and ``salted=True`` spreads them explicitly.  Integer arithmetic is exact:
with ANSI mode on, overflow raises instead of wrapping.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.functions.columns import exact_sum
from lodestone.operators.joins import DEFAULT_HOT_ROWS, hot_keys, pairs_within_groups
from lodestone.operators.partners import SetTile, common_items
from lodestone.session import cut_lineage, ship_package

# Dimensions of a block whose pairs a task adds up, and the fewest and most blocks that dimensions are dealt over.
BLOCK_DIMS, LEAST_BLOCKS, MAX_BLOCKS = 2048, 6, 64
# Cells that a task takes of its two blocks.
BLOCK_CELLS = 4_000_000


def to_cells(
    df: DataFrame,
    row: str = "row_id",
    col: str = "col_id",
    value: str = "value",
    duplicates: str = "sum",
    order_by: str | None = None,
) -> DataFrame:
    """One value per coordinate: summed, or the last by ``order_by``."""
    if duplicates == "sum":
        agg = F.sum(value).alias("value")
    elif duplicates == "last":
        if order_by is None:
            raise ValueError("duplicates='last' needs an order_by column")
        agg = F.max_by(value, order_by).alias("value")
    else:
        raise ValueError("duplicates must be 'sum' or 'last'")
    return df.groupBy(F.col(row).alias("row_id"), F.col(col).alias("col_id")).agg(agg)


def transpose(cells: DataFrame) -> DataFrame:
    """Swap the axes of a cell table (other columns are kept)."""
    others = [c for c in cells.columns if c not in ("row_id", "col_id")]
    return cells.select(F.col("col_id").alias("row_id"), F.col("row_id").alias("col_id"), *others)


def partial_products(
    a: DataFrame, b: DataFrame, salted: bool = False, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Phase one: ``(row_id i, inner_id k, col_id j, product A[i,k]*B[k,j])``.

    With ``salted``, an inner index with more than ``hot_rows`` entries in A or
    in B is laid out as a grid: A's entries are dealt over its rows and B's over
    its columns, so that each task gets a bounded share of either.  Other columns of
    A and B, which need names of their own, are kept.
    """
    of_a, of_b = ([c for c in m.columns if c not in ("row_id", "col_id", "value")] for m in (a, b))
    left = a.select(F.col("row_id"), F.col("col_id").alias("inner_id"), F.col("value").alias("_av"), *of_a)
    right = b.select(F.col("row_id").alias("inner_id"), F.col("col_id"), F.col("value").alias("_bv"), *of_b)
    if salted:
        rows = hot_keys(left, ["inner_id"], hot_rows).withColumnRenamed("_salts", "_rows")
        columns = hot_keys(right, ["inner_id"], hot_rows).withColumnRenamed("_salts", "_columns")
        grid = rows.join(columns, "inner_id", "full")
        n_rows, n_columns = F.coalesce("_rows", F.lit(1)), F.coalesce("_columns", F.lit(1))
        left = left.join(grid, "inner_id", "left").select(
            "row_id", "inner_id", "_av", *of_a, F.pmod(F.xxhash64("row_id"), n_rows).cast("int").alias("_row"),
            F.explode(F.sequence(F.lit(0), n_columns - 1)).alias("_column"),
        )
        right = right.join(grid, "inner_id", "left").select(
            "inner_id", "col_id", "_bv", *of_b, F.pmod(F.xxhash64("col_id"), n_columns).cast("int").alias("_column"),
            F.explode(F.sequence(F.lit(0), n_rows - 1)).alias("_row"),
        )
        joined = left.join(right, ["inner_id", "_row", "_column"])
    else:
        joined = left.join(right, "inner_id")
    return joined.select("row_id", "inner_id", "col_id", (F.col("_av") * F.col("_bv")).alias("product"), *of_a, *of_b)


def sum_products(products: DataFrame) -> DataFrame:
    """Phase two: ``C[i,j] = sum_k`` of the partial products (zeros kept)."""
    return products.groupBy("row_id", "col_id").agg(exact_sum("product").alias("value"))


def matmul(a: DataFrame, b: DataFrame, salted: bool = False, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Sparse product ``C = A·B`` of two cell tables.

    A cell of C exists when some inner index links it; a sum that cancels to
    0 is kept.  Both phases stay in one lazy plan.
    """
    return sum_products(partial_products(a, b, salted, hot_rows))


def product_changes(products: DataFrame, before: DataFrame) -> DataFrame:
    """``(day, row_id, col_id, old_value, new_value)`` of cells that dated partial products add or change.

    ``products`` carry the days ``day_a`` and ``day_b`` of their two entries and
    count from the later one; ``before`` is the product without them.  A new cell
    has no old value; a sum that stays the same gives no row.
    """
    day = F.greatest("day_a", "day_b").alias("day")
    daily = products.groupBy("row_id", "col_id", day).agg(exact_sum("product").alias("_added"))
    so_far = Window.partitionBy("row_id", "col_id").orderBy("day")
    total = F.sum(F.col("_added").cast("decimal(38,0)")).over(so_far) + F.coalesce("value", F.lit(0))
    dated = daily.join(before, ["row_id", "col_id"], "left").withColumn("new_value", total.cast("bigint"))
    dated = dated.withColumn("old_value", F.coalesce(F.lag("new_value").over(so_far), "value"))
    return dated.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select("day", "row_id", "col_id", "old_value", "new_value")


def gram(cells: DataFrame, id_col: str, dim_col: str, value: str | None = None, ordered: bool = False, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """``XᵀX`` of a long-form matrix ``(id, dim, value)`` with one row per cell: sums over ids.

    Output ``(dim_a, dim_b, value, n)`` where ``n`` counts the ids with both
    dimensions; without a ``value`` column there are only counts.  With ``ordered`` only
    ``dim_a < dim_b`` is returned.  Dimensions are numbers, dealt over blocks of which
    every two meet in a task that adds up their pairs in place, so pairs are shuffled as sums
    and not once per id.  Beyond ``max_blocks`` blocks each cell would be copied
    too often, and the cells of an id are joined instead.
    """
    cells = cells.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_key"), F.col(dim_col).cast("long").alias("_dim"), *([F.col(value).cast("double").alias("_v")] if value else [])
    )
    cells = cut_lineage(cells.where(F.col("_dim").isNotNull()) if ordered else cells)
    rows, dims = cells.agg(F.count("*"), F.approx_count_distinct("_dim")).first()
    blocks = max(LEAST_BLOCKS, -(-dims // BLOCK_DIMS))
    if blocks > max_blocks:
        pairs = pairs_within_groups(cells, ["_key"], "_dim", ["_v"] if value else [], ordered=ordered)
        sums = [F.sum(F.col("_v_a") * F.col("_v_b")).alias("value")] if value else []
        return pairs.groupBy(F.col("a").alias("dim_a"), F.col("b").alias("dim_b")).agg(*sums, F.count("*").alias("n"))
    parts = -(-2 * rows // (blocks * BLOCK_CELLS)) or 1
    own = F.pmod(F.xxhash64("_dim"), F.lit(blocks)).cast("int")
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    met = cells.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        ((F.pmod(F.xxhash64("_key"), F.lit(parts)) * blocks + low) * blocks + high).cast("int").alias("_group"),
        F.signum(F.col("_other") - F.col("_own")).cast("tinyint").alias("_side"),
        F.col("_key") if isinstance(cells.schema["_key"].dataType, T.LongType) else F.xxhash64("_key").alias("_key"),
        F.coalesce("_dim", F.lit(0)).alias("_dim"), F.col("_dim").isNull().alias("_none"), *(["_v"] if value else []),
    )
    ship_package(cells.sparkSession)

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        side = pdf["_side"].to_numpy()
        alone = side[0] == 0
        left = _dimensions(pdf, side >= 0)
        right = left if alone else _dimensions(pdf, side < 0)
        n = common_items(left[0], right[0])
        i, j = np.nonzero(np.triu(n, int(ordered)) if alone else n)
        out = {"dim_a": left[1][i], "dim_b": right[1][j], "n": n[i, j].astype(np.int64)}
        if value:
            out["value"] = common_items(left[2], right[2])[i, j]
        return pd.DataFrame(out)

    schema = "dim_a long, dim_b long, n long" + (", value double" if value else "")
    sums = met.groupBy("_group").applyInPandas(add_up, schema)
    if parts > 1:
        sums = sums.groupBy("dim_a", "dim_b").agg(F.sum("n").alias("n"), *([F.sum("value").alias("value")] if value else []))
    columns = ["value", "n"] if value else ["n"]
    if ordered:
        return sums.select(F.least("dim_a", "dim_b").alias("dim_a"), F.greatest("dim_a", "dim_b").alias("dim_b"), *columns)
    both = F.array(F.struct("dim_a", "dim_b"), F.struct(F.col("dim_b").alias("dim_a"), F.col("dim_a").alias("dim_b")))
    sides = F.when(F.col("dim_a").eqNullSafe(F.col("dim_b")), F.slice(both, 1, 1)).otherwise(both)
    return sums.select(F.inline(sides), *columns)


def _dimensions(cells: pd.DataFrame, rows: np.ndarray) -> tuple[SetTile, pd.api.extensions.ExtensionArray, SetTile | None]:
    """The ids of each dimension in ``rows``, the dimensions in ascending order (null last), and the ids with their values."""
    dims, none, ids = (cells[name].to_numpy()[rows] for name in ("_dim", "_none", "_key"))
    order = np.lexsort((dims, none))
    dims, none, ids = dims[order], none[order], ids[order]
    starts = np.flatnonzero(np.append(len(dims) > 0, (np.diff(dims) != 0) | (np.diff(none.astype(int)) != 0)))
    names, sets = pd.arrays.IntegerArray(dims[starts], none[starts]), np.split(ids, starts[1:])[: len(starts)]
    weighted = SetTile(dims[starts], sets, cells["_v"].to_numpy()[rows][order]) if "_v" in cells else None
    return SetTile(dims[starts], sets), names, weighted
