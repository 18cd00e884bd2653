"""Frequent itemset queries over store baskets, categories and order brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import trim_ws
from lodestone.operators import itemsets as its
from lodestone.operators.joins import broadcast_if_small
from lodestone.session import cut_lineage, load_table, work_dir
from lodestone.sources import readers, writers

DEFAULT_SUPPORT = 0.01


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_basket_lines(spark, data_dir).rows


def _frequent(baskets: DataFrame, support: float, items: str = "items", max_size: int | None = None) -> DataFrame:
    """Frequent itemsets, level by level if only small ones are wanted, or else by FP-growth."""
    baskets = cut_lineage(baskets.select("basket_id", items))  # counted and mined, so parsed or joined once
    thresholds = its.Thresholds(constant=its.min_count_for(support, baskets.count()))
    return its.apriori(baskets, thresholds, items, max_size=max_size) if max_size else its.fp_growth(baskets, thresholds, items)


def read_basket_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid baskets of distinct sorted item ids, one row per basket id.

    Rejected lines are written to ``quarantine/`` under ``out_dir``.
    """
    out = out_dir or work_dir(spark, "read_basket_lines")
    return readers.read_basket_lines(spark, data_dir).keep_quarantine(f"{out}/quarantine").select("basket_id", "items", "n_items", "closed_at")


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets containing each item, and that count's share of all valid baskets."""
    baskets = _baskets(spark, data_dir)
    n = baskets.count()
    sup = its.item_support(baskets)
    return sup.select(
        F.col("item").alias("item_id"), F.col("support").alias("baskets"), (F.col("support") / F.lit(n)).alias("share")
    )


def frequent_pairs(spark: SparkSession, data_dir: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Item pairs contained in at least ``support`` of the valid baskets."""
    f = _frequent(_baskets(spark, data_dir), support, max_size=2).where(F.col("size") == 2)
    return f.select(
        F.element_at("itemset", 1).alias("item_a"), F.element_at("itemset", 2).alias("item_b"), "support"
    )


def apriori_level(spark: SparkSession, data_dir: str, support: float = DEFAULT_SUPPORT, k: int = 3) -> DataFrame:
    """Frequent itemsets of exactly size ``k``, built from the frequent ``k-1``-sets."""
    f = _frequent(_baskets(spark, data_dir), support, max_size=k).where(F.col("size") == k)
    return f.select("itemset", "support")


def son_candidates(spark: SparkSession, data_dir: str, support: float = DEFAULT_SUPPORT, chunks: int = 2) -> DataFrame:
    """SON pass one: itemsets frequent within some chunk at the chunk-scaled threshold.

    Baskets are split into chunks by ``basket_id mod chunks``; every chunk is
    mined in the same Spark job with its own minimum count.
    """
    baskets = _baskets(spark, data_dir).withColumn("_chunk", F.pmod(F.col("basket_id"), F.lit(chunks)))
    n = baskets.count()
    min_count = its.min_count_for(support, n)
    table = its.son_chunk_thresholds(baskets, "_chunk", min_count, n)
    local = its.apriori(baskets, its.Thresholds(table=table), group="_chunk")
    return local.groupBy("itemset").agg(F.count("*").cast("int").alias("chunks_frequent"))


def count_candidate_itemsets(
    spark: SparkSession, data_dir: str, support: float = DEFAULT_SUPPORT, chunks: int = 2
) -> DataFrame:
    """SON pass two: exact support over all baskets of every pass-one candidate."""
    baskets = its.with_group(_baskets(spark, data_dir), None)
    n = baskets.count()
    min_count = its.min_count_for(support, n)
    cands = son_candidates(spark, data_dir, support, chunks).select(F.lit(0).alias(its.GROUP), "itemset")
    counted = its.count_candidates(baskets, cands)
    return counted.select("itemset", "support", (F.col("support") >= F.lit(min_count)).alias("frequent"))


def frequent_itemsets(spark: SparkSession, data_dir: str, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Every frequent itemset of any size ``(itemset, size, support)``."""
    return _frequent(_baskets(spark, data_dir), support).select("itemset", "size", "support")


def frequent_itemsets_job(
    spark: SparkSession, data_dir: str, support: float = DEFAULT_SUPPORT, out_dir: str | None = None
) -> DataFrame:
    """Parse basket lines, mine all frequent itemsets and write them as text.

    Writes ``quarantine/``, ``itemsets/`` and ``text/`` (comma-joined sorted
    ids, no counts) under ``out_dir``.
    """
    out = out_dir or work_dir(spark, "frequent_itemsets_job")
    parsed = readers.read_basket_lines(spark, data_dir)
    parsed.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    _frequent(parsed.rows, support).select("itemset", "size", "support").write.mode("overwrite").parquet(
        f"{out}/itemsets"
    )
    result = spark.read.parquet(f"{out}/itemsets")
    writers.write_itemsets(result, f"{out}/text")
    return result


def write_itemsets_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of the frequent-itemsets job at support 0.01, read back."""
    out = work_dir(spark, "write_itemsets_text")
    frequent_itemsets_job(spark, data_dir, DEFAULT_SUPPORT, out)
    return writers.read_lines(spark, f"{out}/text")


def frequent_itemsets_per_store(
    spark: SparkSession, data_dir: str, support: float = 0.02, floor: int = 10
) -> DataFrame:
    """Frequent itemsets of each store, each store with its own minimum count."""
    baskets = cut_lineage(_baskets(spark, data_dir).where(F.col("store_id").isNotNull()).select("basket_id", "store_id", "items"))
    table = baskets.groupBy(F.col("store_id").alias(its.GROUP)).agg(
        its.min_count_column(support, F.count("*"), floor).alias("min_count")
    )
    f = its.fp_growth(baskets, its.Thresholds(table=table), group="store_id")
    return f.select(F.col(its.GROUP).cast("int").alias("store_id"), "itemset", "support")


def frequent_category_sets(spark: SparkSession, data_dir: str, support: float = 0.05) -> DataFrame:
    """Frequent sets of item categories (trimmed, lower-cased) over the baskets."""
    baskets = _baskets(spark, data_dir)
    catalog = load_table(spark, data_dir, "catalog_items").select(
        F.col("item_id").alias("item"), F.lower(trim_ws(F.col("category"))).alias("category")
    ).where(F.col("category").isNotNull())
    cats = (
        baskets.select("basket_id", F.explode("items").alias("item"))
        .join(broadcast_if_small(catalog), "item")
        .groupBy("basket_id")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"))
    )
    f = _frequent(cats, support, "categories")
    return f.select(F.col("itemset").alias("categories"), "support")


def brand_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per order: the distinct brands of its parts."""
    li = load_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    part = load_table(spark, data_dir, "part").select("p_partkey", "p_brand").where(F.col("p_brand").isNotNull())
    return (
        li.join(part, li.l_partkey == part.p_partkey)
        .groupBy(F.col("l_orderkey").alias("basket_id"))
        .agg(F.array_sort(F.collect_set("p_brand")).alias("brands"))
    )


def brand_basket_itemsets(spark: SparkSession, data_dir: str, support: float = 0.004) -> DataFrame:
    """Frequent brand sets over orders."""
    f = _frequent(brand_baskets(spark, data_dir), support, "brands")
    return f.select(F.col("itemset").alias("brands"), "support")


def association_rules_job(
    spark: SparkSession, data_dir: str, support: float = DEFAULT_SUPPORT, confidence: tuple[int, int] = (3, 10), out_dir: str | None = None
) -> DataFrame:
    """Rules between items that are bought together, with confidence and lift.

    Rejected basket lines are written to ``quarantine/`` under ``out_dir``.
    """
    out = out_dir or work_dir(spark, "association_rules_job")
    baskets = cut_lineage(readers.read_basket_lines(spark, data_dir).keep_quarantine(f"{out}/quarantine").select("basket_id", "items"))
    return its.association_rules(cut_lineage(_frequent(baskets, support)), baskets.count(), confidence)


def itemset_trends_job(
    spark: SparkSession, data_dir: str, support: float = 0.02, floor: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Frequent itemsets of each month with their share of baskets then and a month earlier.

    All months are mined in one job, each with its own minimum count.  The earlier
    share is counted exactly, also where the itemset was not frequent; it is NULL
    when the month before has no baskets.  Rejected lines are written to
    ``quarantine/`` under ``out_dir``.
    """
    out = out_dir or work_dir(spark, "itemset_trends_job")
    rows = readers.read_basket_lines(spark, data_dir).keep_quarantine(f"{out}/quarantine")
    baskets = cut_lineage(rows.select("basket_id", "items", F.trunc("closed_at", "month").alias("month")))
    months = cut_lineage(baskets.groupBy("month").agg(F.count("*").alias("n")))
    table = months.select(F.col("month").alias(its.GROUP), its.min_count_column(support, F.col("n"), floor).alias("min_count"))
    found = its.fp_growth(baskets, its.Thresholds(table=table), group="month")
    frequent = cut_lineage(found.select(F.col(its.GROUP).alias("month"), "itemset", "support"))
    before = F.add_months("month", -1)
    earlier = its.support_in(baskets, frequent.select(before.alias(its.GROUP), "itemset"), "month").select(
        F.col(its.GROUP).alias("previous"), "itemset", F.col("support").alias("_earlier")
    )
    sizes = F.broadcast(months)  # one row a month
    return (
        frequent.join(sizes, "month")
        .withColumn("previous", before)
        .join(earlier, ["previous", "itemset"])
        .join(sizes.toDF("previous", "_n_earlier"), "previous", "left")
        .select("month", "itemset", "support", (F.col("support") / F.col("n")).alias("share"),
                (F.col("_earlier") / F.col("_n_earlier")).alias("previous_share"))
    )
