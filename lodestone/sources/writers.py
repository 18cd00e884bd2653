"""Text sinks in the formats of the classic command-line tools.

Each writer formats lines with column expressions and writes a text folder
in parallel.  Writers whose format promises one ordered file sort first and
write a single part; they are meant for outputs whose size is bounded (an
iteration trace, one line per centroid) or where one ordered file is the
point.  ``read_lines`` reads a written folder back for round-trip checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _write(lines: DataFrame, path: str, ordered_by: str | None = None) -> None:
    if ordered_by is None:
        lines.select("line").write.mode("overwrite").text(path)
    else:
        lines.orderBy(ordered_by).select("line").coalesce(1).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text folder, as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def cell_lines(cells: DataFrame, row: str = "row_id", col: str = "col_id", value: str = "value") -> DataFrame:
    """``i,j<TAB>v`` lines of a cell table."""
    line = F.concat(F.col(row).cast("string"), F.lit(","), F.col(col).cast("string"), F.lit("\t"), F.col(value).cast("string"))
    return cells.select(line.alias("line"))


def write_cells(cells: DataFrame, path: str) -> None:
    """Write a cell table as ``i,j<TAB>v`` lines; line order is free."""
    _write(cell_lines(cells), path)


def itemset_lines(itemsets: DataFrame, itemset: str = "itemset") -> DataFrame:
    """One ``a,b,c`` line per itemset, ids in ascending numeric order."""
    return itemsets.select(F.array_join(F.array_sort(F.col(itemset)).cast("array<string>"), ",").alias("line"))


def write_itemsets(itemsets: DataFrame, path: str, itemset: str = "itemset") -> None:
    """Write itemsets without their counts; line order is free."""
    _write(itemset_lines(itemsets, itemset), path)


def neighbor_lines(neighbors: DataFrame, id_col: str = "user_id", neighbor: str = "neighbor_id", prefix: str = "U") -> DataFrame:
    """``U<id>:U<a>,U<b>,...`` lines with neighbours in ascending id order.

    The neighbour list per id is bounded by k, so collecting it is safe.
    """
    ids = F.array_sort(F.collect_list(neighbor))
    tagged = F.transform(ids, lambda n: F.concat(F.lit(prefix), n.cast("string")))
    return (
        neighbors.groupBy(id_col)
        .agg(tagged.alias("_n"))
        .select(id_col, F.concat(F.lit(prefix), F.col(id_col).cast("string"), F.lit(":"), F.array_join("_n", ",")).alias("line"))
    )


def write_neighbors(neighbors: DataFrame, path: str, id_col: str = "user_id", single_file: bool = True) -> None:
    """Write neighbour lists ordered by id (one file unless ``single_file`` is False)."""
    lines = neighbor_lines(neighbors, id_col)
    if single_file:
        _write(lines, path, ordered_by=id_col)
    else:
        lines.orderBy(id_col).select("line").write.mode("overwrite").text(path)


def trace_lines(trace: DataFrame, value: str = "rmse", decimals: int = 4) -> DataFrame:
    """``(iteration, line)``: the value rounded half to even, fixed decimals."""
    fmt = F.format_string(f"%.{decimals}f", F.bround(F.col(value), decimals))
    return trace.select("iteration", fmt.alias("line"))


def write_trace(trace: DataFrame, path: str, value: str = "rmse", decimals: int = 4) -> None:
    """Write one formatted value per iteration, in iteration order, to one file."""
    _write(trace_lines(trace, value, decimals), path, ordered_by="iteration")


def member_lines(assignments: DataFrame, id_col: str = "doc_id", cluster: str = "cluster_id") -> DataFrame:
    """One line per cluster: its member ids ascending, joined by ``", "``."""
    members = F.array_sort(F.collect_list(id_col)).cast("array<string>")
    return assignments.groupBy(cluster).agg(F.array_join(members, ", ").alias("line"))


def write_cluster_members(assignments: DataFrame, path: str, id_col: str = "doc_id", cluster: str = "cluster_id") -> None:
    """Write each cluster's sorted member ids; line order is free."""
    _write(member_lines(assignments, id_col, cluster), path)


def write_counts(counts: DataFrame, path: str, order: str, value: str) -> None:
    """Write one decimal count per line, in ``order``, to one file."""
    lines = counts.select(order, F.col(value).cast("string").alias("line"))
    _write(lines, path, ordered_by=order)
