"""Join building blocks that stay safe when keys are skewed.

``pairs_within_groups`` is the self-join behind every "pairs that share a
key" step (LSH buckets, inverted indexes, shared words, co-occurrence).  A
hot key can hold a large share of all rows, and its pairs grow with the
square of its size, so the pairs of a hot key are laid out as a grid: its left
rows are dealt over the grid's rows and its right rows over the columns, and
each cell joins one share of either.  No task meets more than a bounded number
of rows from each side, however hot the key.

``broadcast_if_small`` broadcasts a side only after measuring it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of one key that a single task takes from each side before the key is split.
DEFAULT_HOT_ROWS = 4_000
# Bytes of values that broadcast_if_small sends to every executor.
MAX_BROADCAST_BYTES = 64 << 20
# Parts into which the nodes of one label are dealt, so that a large component isn't one task's work.
LABEL_PARTS = 16


def _width(field: T.StructField) -> Column:
    """Bytes of a column's value; array elements count as numbers."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(field.dataType, T.ArrayType):
        return F.coalesce(F.size(value), F.lit(0)) * 8 + 8
    return F.lit(8)


def broadcast_if_small(df: DataFrame, size: int | None = None, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of ``df`` when its values take at most ``max_bytes``.

    The size is measured unless the caller knows it.  Above the bound the plain
    DataFrame is returned and Spark picks the join.
    """
    if size is None:
        size = df.agg(F.sum(sum((_width(f) for f in df.schema), F.lit(0)))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows and into how many parts each is split.

    The count aggregates map-side; the result has at most ``rows / hot_rows``
    keys, and Spark broadcasts it where that is small.
    """
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    return (
        sizes.where(F.col("_n") > hot_rows)
        .withColumn("_salts", F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int"))
        .drop("_n")
    )


def pairs_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    payload: Sequence[str] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
    ordered: bool = True,
) -> DataFrame:
    """All pairs of rows that share ``keys``, with ``a < b`` on ``id_col``.

    Returns ``keys``, ``a``, ``b`` and each payload column twice, suffixed
    ``_a`` and ``_b``.  With ``ordered=False`` both directions and ``a = b``
    are returned too (used for Gram matrices).  Keys with more than
    ``hot_rows`` rows are split on both sides, so many tasks share their pairs.
    """
    keys = list(keys)
    hot = hot_keys(df, keys, hot_rows)
    base = df.select(*keys, F.col(id_col).alias("_id"), *payload).join(hot, keys, "left")
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    own, every = F.pmod(F.xxhash64("_id"), salts).cast("int"), F.explode(F.sequence(F.lit(0), salts - 1))
    left = base.withColumn("_row", own).withColumn("_column", every)
    right = base.withColumn("_column", own).withColumn("_row", every)
    la = left.select(*keys, "_row", "_column", F.col("_id").alias("a"), *[F.col(p).alias(f"{p}_a") for p in payload])
    rb = right.select(*keys, "_row", "_column", F.col("_id").alias("b"), *[F.col(p).alias(f"{p}_b") for p in payload])
    joined = la.join(rb, [*keys, "_row", "_column"])
    if ordered:
        joined = joined.where(F.col("a") < F.col("b"))
    return joined.drop("_row", "_column")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list.

    The component id is the smallest node id in the component.  Labels start
    at the smallest id among a node and its neighbours; each round sends
    every label across every edge (a min aggregation with map-side partial
    combine, so a node with many edges is reduced before the shuffle) and
    then jumps each label to its own label's label, which halves long chains
    instead of walking them one edge per round.  Jumps are looked up once per
    distinct label, and the nodes of a label are dealt over several tasks, so
    that one large component is never a single task's work.  Labels only decrease, so
    the loop ends; each round's labels are checkpointed to cut the plan and
    survive lost executors.  Null ends and self-loops add no edges.
    """
    from lodestone.session import cut_lineage

    e = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    both = cut_lineage(e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    labels = cut_lineage(
        both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("u")).alias("label"))
    )
    while True:
        sent = (
            both.join(labels.select(F.col("node").alias("u"), F.col("label").alias("sent")), "u")
            .groupBy(F.col("v").alias("node"))
            .agg(F.min("sent").alias("sent"))
        )
        stepped = labels.join(sent, "node").select("node", F.least("label", "sent").alias("label"))
        hops = stepped.where("label != node").select(F.col("node").alias("label"), F.col("label").alias("hop"))
        parts = F.explode(F.sequence(F.lit(0), F.lit(LABEL_PARTS - 1)))
        hops = stepped.select("label").distinct().join(hops, "label").withColumn("part", parts)
        dealt = stepped.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(LABEL_PARTS)).cast("int"))
        jumped = cut_lineage(
            dealt.join(hops, ["label", "part"], "left").select("node", F.least("label", "hop").alias("label"))
        )
        moved = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = jumped
        if moved.limit(1).count() == 0:
            return labels.select("node", F.col("label").alias("component"))
