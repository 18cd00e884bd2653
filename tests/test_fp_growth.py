"""FP-growth and candidate trees find exactly what trying all itemsets finds."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lodestone.operators import itemsets as its
from lodestone.plans import itemset_jobs
from lodestone.sources import readers


def supports(baskets):
    return Counter(c for b in baskets for n in range(1, len(b) + 1) for c in combinations(sorted(b), n))


def found(df):
    return {(r[its.GROUP], tuple(r.itemset)): r.support for r in df.collect()}


@pytest.mark.parametrize("part_items", [5, its.PART_ITEMS])
def test_groups_with_thresholds_of_their_own(spark, part_items):
    r = random.Random(part_items)
    baskets = [(i, r.choice("xyz"), r.sample("abcdefgh", r.choices(range(9), range(9, 0, -1))[0])) for i in range(300)]
    baskets += [(300, None, ["a"]), (301, "x", ["a", "a", "b"])]
    df = spark.createDataFrame(baskets, "basket_id long, store string, items array<string>")
    least = {"x": 3, "y": 9, "z": 1000}
    table = spark.createDataFrame(list(least.items()), f"{its.GROUP} string, min_count long")
    expected = {
        (store, itemset): n for store in least for itemset, n in supports(set(b) for _, s, b in baskets if s == store).items() if n >= least[store]
    }
    assert found(its.fp_growth(df, its.Thresholds(table=table), group="store", part_items=part_items)) == expected
    assert found(its.apriori(df, its.Thresholds(table=table), group="store")) == expected
    assert found(its.fp_growth(df.limit(0), its.Thresholds(constant=1))) == {}


def test_long_baskets_at_low_support(spark):
    r = random.Random(7)
    baskets = [(i, sorted({int(r.paretovariate(0.6)) for _ in range(60)})) for i in range(400)]
    df = spark.createDataFrame(baskets, "basket_id long, items array<long>")
    constant = its.Thresholds(constant=60)
    assert found(its.fp_growth(df, constant)) == found(its.apriori(df, constant)) != {}


@pytest.mark.parametrize("tree_items", [3, its.TREE_ITEMS])
def test_candidate_counts(spark, monkeypatch, tree_items):
    monkeypatch.setattr(its, "TREE_ITEMS", tree_items)
    baskets = [(i, list(b)) for i, b in enumerate(["abc", "ab", "b", "", "cab", "acd"])]
    df = its.with_group(spark.createDataFrame(baskets, "basket_id long, items array<string>"), None)
    candidates = ["a", "ab", "abc", "ac", "bd", "cd"]
    wanted = spark.createDataFrame([(0, list(c)) for c in candidates], f"{its.GROUP} int, itemset array<string>")
    every = supports(set(b) for _, b in baskets)
    assert found(its.count_candidates(df, wanted)) == {(0, tuple(c)): every[tuple(c)] for c in candidates}


def test_real_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    baskets = readers.read_basket_lines(spark, folder).rows
    constant = its.Thresholds(constant=its.min_count_for(0.005, baskets.count()))
    assert found(its.fp_growth(baskets, constant)) == found(its.apriori(baskets, constant))
    brands = itemset_jobs.brand_baskets(spark, folder)
    constant = its.Thresholds(constant=its.min_count_for(0.004, brands.count()))
    assert found(its.fp_growth(brands, constant, "brands")) == found(its.apriori(brands, constant, "brands"))
    stores = baskets.where("store_id is not null")
    table = stores.groupBy(F.col("store_id").alias(its.GROUP)).agg(its.min_count_column(0.02, F.count("*"), 10).alias("min_count"))
    assert found(its.fp_growth(stores, its.Thresholds(table=table), group="store_id")) == found(its.apriori(stores, its.Thresholds(table=table), group="store_id"))
