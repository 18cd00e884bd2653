"""Frequent itemsets: item support, Apriori levels, SON's two passes, FP-growth.

Baskets are rows ``(basket_id, items)`` with sorted distinct items and an
optional grouping column (a store, a SON chunk).  Every operator works per
group, with a per-group minimum count, so one Spark job mines all groups at
once.

Counting never enumerates all subsets of a basket.  Pairs are formed inside
each basket's array of frequent items.  Larger candidates stand in a prefix tree
that every task walks once per basket, so no basket is copied or shuffled.

``fp_growth`` needs no candidates.  Each basket, its most frequent item first, goes to
the parts that own its items, cut after the last item that the part owns.  A part
builds a prefix tree of what it gets and grows the itemsets whose rarest item it owns.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.operators.joins import broadcast_if_small
from lodestone.operators.prefix_trees import BasketTree, CandidateTree
from lodestone.session import cut_lineage, ship_package

GROUP = "_group"
#: Items in one prefix tree of candidates, which goes to every executor (about 300 bytes each).
TREE_ITEMS = 200_000
#: Occurrences of frequent items that one part of FP-growth owns.
PART_ITEMS = 1_000_000


def min_count_for(support: float, n: int, floor: int = 1) -> int:
    """``max(floor, ceil(support * n))`` with the product in double precision."""
    return max(floor, math.ceil(support * n))


def min_count_column(support: float, n: Column, floor: int = 1) -> Column:
    """Per-group ``max(floor, ceil(support * n))`` as a column expression."""
    return F.greatest(F.lit(floor).cast("bigint"), F.ceil(F.lit(float(support)) * n.cast("double")).cast("bigint"))


def with_group(baskets: DataFrame, group: str | None) -> DataFrame:
    """Baskets with a ``_group`` column (constant 0 when there is no grouping)."""
    g = F.col(group) if group else F.lit(0)
    return baskets.withColumn(GROUP, g)


def item_support(baskets: DataFrame, items: str = "items", group: str | None = None) -> DataFrame:
    """``(_group, item, support)``: baskets containing each item, once per basket."""
    b = with_group(baskets, group)
    return (
        b.select(GROUP, F.explode(F.array_distinct(items)).alias("item"))
        .groupBy(GROUP, "item")
        .agg(F.count("*").alias("support"))
    )


def _trim_to_frequent(baskets: DataFrame, items: str, frequent_items: DataFrame) -> DataFrame:
    """Each basket's items restricted to the group's frequent items (sorted)."""
    keep = broadcast_if_small(frequent_items.select(GROUP, "item"))
    exploded = baskets.select("basket_id", GROUP, F.explode(items).alias("item"))
    return (
        exploded.join(keep, [GROUP, "item"], "left_semi")
        .groupBy(GROUP, "basket_id")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
    )


def pairs_in_arrays(baskets: DataFrame, items: str = "items") -> DataFrame:
    """``(_group, itemset [a, b], support)`` for every pair within the arrays."""
    idx = F.sequence(F.lit(1), F.size(items))
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice(items, i + 1, F.greatest(F.size(items) - i, F.lit(0))),
                lambda y: F.array(F.element_at(items, i), y),
            ),
        )
    )
    return (
        baskets.where(F.size(items) >= 2)
        .select(GROUP, F.explode(pairs).alias("itemset"))
        .groupBy(GROUP, "itemset")
        .agg(F.count("*").alias("support"))
    )


def _candidate_trees(candidates: DataFrame) -> Iterator[CandidateTree]:
    """The candidates as trees of at most about ``TREE_ITEMS`` items each, one of which the driver holds at a time."""
    total = candidates.agg(F.sum(F.size("itemset"))).first()[0] or 0
    blocks = -(-total // TREE_ITEMS)
    for block in range(blocks):
        # Candidates with the same two first items stay together and share their nodes.
        rows = candidates.where(F.pmod(F.xxhash64(F.slice("itemset", 1, 2)), F.lit(blocks)) == block)
        yield CandidateTree((r[GROUP], r.itemset) for r in rows.select(GROUP, "itemset").toLocalIterator())


def _counted(baskets: DataFrame, tree: CandidateTree) -> DataFrame:
    """``(_group, itemset, support)`` within each task, for the candidates of ``tree`` that occur."""
    shared = baskets.sparkSession.sparkContext.broadcast(tree)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, types = Counter(), None
        for batch in batches:
            types = batch.schema.types
            for group, items in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                shared.value.count(group, items, found)
        if found:
            groups, itemsets = zip(*(shared.value.candidates[i] for i in found), strict=True)
            columns = [pa.array(groups, types[0]), pa.array(itemsets, pa.list_(types[1].value_type)), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [GROUP, "itemset", "support"])

    kinds = dict(baskets.dtypes)
    return baskets.mapInArrow(count, f"{GROUP} {kinds[GROUP]}, itemset {kinds['items']}, support bigint")


def count_candidates(baskets: DataFrame, candidates: DataFrame, items: str = "items") -> DataFrame:
    """Exact support of every candidate ``(_group, itemset)`` over the baskets.

    Only counts are shuffled.  The baskets are read once for every ``TREE_ITEMS`` items
    of candidates.  Candidates whose support is 0 are returned with 0.
    """
    ship_package(baskets.sparkSession)
    ordered = baskets.select(GROUP, F.array_sort(items).alias("items"))
    wanted = candidates.select(GROUP, F.col("itemset"))
    hits = [_counted(ordered, tree) for tree in _candidate_trees(wanted)]
    zeros = wanted.withColumn("support", F.lit(0).cast("bigint"))
    return reduce(DataFrame.unionByName, hits, zeros).groupBy(GROUP, "itemset").agg(F.sum("support").alias("support"))


def next_candidates(frequent: DataFrame, k: int) -> DataFrame:
    """Size-``k`` candidates from frequent ``(k-1)``-sets of the same group.

    Two sets sharing their first ``k-2`` items are joined; a candidate is
    kept only if every one of its ``(k-1)``-subsets is frequent.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    p = frequent.select(GROUP, F.slice("itemset", 1, k - 2).alias("prefix"), F.element_at("itemset", k - 1).alias("x"))
    q = p.select(GROUP, "prefix", F.col("x").alias("y"))
    cands = p.join(q, [GROUP, "prefix"]).where(F.col("x") < F.col("y")).select(
        GROUP, F.concat("prefix", F.array("x", "y")).alias("itemset")
    )
    if k == 2:
        return cands
    subsets = cands.select(
        GROUP,
        "itemset",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(k - 1)),
                lambda i: F.filter("itemset", lambda _x, j: j != i),
            )
        ).alias("sub"),
    )
    present = subsets.join(
        frequent.select(GROUP, F.col("itemset").alias("sub")), [GROUP, "sub"], "left_semi"
    )
    return present.groupBy(GROUP, "itemset").agg(F.count("*").alias("_n")).where(F.col("_n") == k).drop("_n")


@dataclass
class Thresholds:
    """Minimum counts per group: a constant, or a table ``(_group, min_count)``."""

    constant: int | None = None
    table: DataFrame | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        if self.table is None:
            return df.where(F.col("support") >= F.lit(self.constant))
        return self.attach(df).where(F.col("support") >= F.col("min_count")).drop("min_count")

    def attach(self, df: DataFrame) -> DataFrame:
        """``df`` with the ``min_count`` of each row's group."""
        if self.table is None:
            return df.withColumn("min_count", F.lit(self.constant).cast("bigint"))
        return df.join(broadcast_if_small(self.table), GROUP)


def apriori(
    baskets: DataFrame,
    thresholds: Thresholds,
    items: str = "items",
    group: str | None = None,
    max_size: int | None = None,
) -> DataFrame:
    """All frequent itemsets ``(_group, itemset, size, support)``, level by level.

    Level 1 counts items; level 2 counts pairs inside the baskets trimmed to
    frequent items; later levels count pruned candidates in a prefix tree.  Each level's frequent sets are checkpointed (they are small) so
    the loop's plans stay flat.  Stops when a level is empty or at
    ``max_size``.
    """
    b = with_group(baskets, group).select("basket_id", GROUP, F.array_distinct(items).alias("items"))
    singles = cut_lineage(thresholds.apply(item_support(b, "items", GROUP)))
    levels = [singles.select(GROUP, F.array("item").alias("itemset"), "support")]
    if max_size == 1 or singles.isEmpty():
        return _stack(levels)
    trimmed = cut_lineage(_trim_to_frequent(b, "items", singles))
    level = cut_lineage(thresholds.apply(pairs_in_arrays(trimmed)))
    k = 2
    while not level.isEmpty():
        levels.append(level)
        if max_size is not None and k >= max_size:
            break
        k += 1
        cands = cut_lineage(next_candidates(level, k))
        if cands.isEmpty():
            break
        level = cut_lineage(thresholds.apply(count_candidates(trimmed, cands)))
    return _stack(levels)


def fp_growth(
    baskets: DataFrame, thresholds: Thresholds, items: str = "items", group: str | None = None, part_items: int = PART_ITEMS
) -> DataFrame:
    """All frequent itemsets ``(_group, itemset, size, support)``, as ``apriori`` finds them, in a fixed number of jobs.

    Equal baskets, and equal beginnings within a part, are counted together before they
    are shuffled.  There are as many parts as keep each at about ``part_items`` items of
    its own; an item in very many baskets comes first in them, so little stands above it.
    """
    ship_package(baskets.sparkSession)
    b = with_group(baskets, group).select("basket_id", GROUP, F.array_distinct(items).alias("items"))
    singles = cut_lineage(thresholds.apply(item_support(b, "items", GROUP)))
    parts = -(-(singles.agg(F.sum("support")).first()[0] or 0) // part_items) or 1
    parts = max(parts, int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    known = broadcast_if_small(singles.select(GROUP, "item", (-F.col("support")).alias("rarity")))
    by_frequency = F.array_sort(F.collect_list(F.struct("rarity", "item")))
    paths = (
        b.select("basket_id", GROUP, F.explode("items").alias("item")).join(known, [GROUP, "item"])
        .groupBy(GROUP, "basket_id").agg(by_frequency["item"].alias("path"))
        .groupBy(GROUP, "path").agg(F.count("*").alias("n"))
    )
    owner = lambda item: F.pmod(F.xxhash64(item), F.lit(parts)).cast("int")
    paths = paths.withColumn("_owners", F.transform("path", owner)).withColumn("part", F.explode(F.array_distinct("_owners")))
    last = F.size("path") - F.array_position(F.reverse("_owners"), F.col("part")) + 1
    cut = paths.select(GROUP, "part", F.slice("path", F.lit(1), last.cast("int")).alias("path"), "n").groupBy(GROUP, "part", "path").agg(F.sum("n").alias("n"))
    own = F.filter("path", lambda item: owner(item) == F.col("part"))
    shares = thresholds.attach(cut.withColumn("own", own))

    def grow(rows: pa.Table) -> pa.Table:
        ends = set(pc.list_flatten(rows["own"]).to_pylist())
        tree = BasketTree(zip(rows["path"].to_pylist(), rows["n"].to_pylist(), strict=True))
        found = list(tree.grow(rows["min_count"][0].as_py(), ends))
        itemsets, support = zip(*found, strict=True) if found else ((), ())
        groups = pa.array([rows[GROUP][0].as_py()] * len(found), rows[GROUP].type)
        return pa.table({GROUP: groups, "itemset": pa.array(itemsets, pa.list_(rows["path"].type.value_type)), "support": pa.array(support, pa.int64())})

    kinds = dict(shares.dtypes)
    grown = shares.groupBy(GROUP, "part").applyInArrow(grow, f"{GROUP} {kinds[GROUP]}, itemset {kinds['path']}, support bigint")
    return _stack([grown.withColumn("itemset", F.array_sort("itemset"))])


def _stack(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.withColumn("size", F.size("itemset").cast("int"))


def son_chunk_thresholds(baskets: DataFrame, chunk: str, min_count: int, n_total: int) -> DataFrame:
    """``(_group, min_count)`` for SON pass one: ``l·N ≥ min_count·n_i`` in integers."""
    sizes = baskets.groupBy(F.col(chunk).alias(GROUP)).agg(F.count("*").alias("_ni"))
    local = F.expr(f"({int(min_count)}L * _ni + {n_total - 1}L) div {n_total}L")
    return sizes.select(GROUP, F.greatest(local, F.lit(1)).cast("bigint").alias("min_count"))


def association_rules(frequent: DataFrame, n: int, confidence: tuple[int, int]) -> DataFrame:
    """Rules "baskets with the antecedent also hold the consequent" from frequent itemsets.

    Each item of an itemset ``(itemset, support)`` is once the consequent, the
    others being the antecedent, whose support is at hand because every subset of a
    frequent itemset is frequent.  Rules reach the ``confidence``, a fraction
    (numerator, denominator) compared in integers.  ``n`` is the number of baskets.
    """
    least, whole = confidence
    antecedents = frequent.select(F.col("itemset").alias("antecedent"), F.col("support").alias("_with_antecedent"))
    consequents = frequent.where(F.size("itemset") == 1).select(
        F.element_at("itemset", 1).alias("consequent"), F.col("support").alias("_with_consequent")
    )
    split = frequent.where(F.size("itemset") > 1).select("itemset", "support", F.explode("itemset").alias("consequent"))
    split = split.select(F.array_remove("itemset", F.col("consequent")).alias("antecedent"), "consequent", "support")
    rules = split.join(antecedents, "antecedent").where(F.col("support") * whole >= F.col("_with_antecedent") * least)
    share = F.col("support") / F.col("_with_antecedent")
    return rules.join(consequents, "consequent").select(
        "antecedent", "consequent", "support", share.alias("confidence"), (share / (F.col("_with_consequent") / F.lit(n))).alias("lift")
    )


def support_in(baskets: DataFrame, itemsets: DataFrame, group: str) -> DataFrame:
    """Exact support of given ``(_group, itemset)`` rows within the baskets of their group, 0 included."""
    wanted = cut_lineage(itemsets.select(GROUP, "itemset").distinct())
    b = with_group(baskets, group).select("basket_id", GROUP, "items")
    trimmed = cut_lineage(_trim_to_frequent(b, "items", wanted.select(GROUP, F.explode("itemset").alias("item")).distinct()))
    return count_candidates(trimmed, wanted)
