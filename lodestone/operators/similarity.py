"""Set similarity: MinHash signatures, LSH banding, exact Jaccard, top-k.

Input sets are rows ``(id, items array<bigint>)``.  Signatures and bands are
per-row array expressions (no shuffle).  Candidate pairs come from a salted
self-join on ``(band, bucket)`` and are scored by exact Jaccard on the full
sets.  The search for each set's nearest ones makes no rows of pairs: the sets of
a bucket meet in one task, or in pairs of blocks if the bucket is large, and only
each set's best partners leave it.  The exact search compares all sets that way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations
from math import comb
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import minhash_signature
from lodestone.operators import partners
from lodestone.operators.joins import DEFAULT_HOT_ROWS, hot_keys, pairs_within_groups
from lodestone.operators.partners import SLICE_ITEMS
from lodestone.session import cut_lineage, ship_package

# Rows of buckets that one group of the nearest-sets search takes together.
GROUP_ROWS = 4096


@dataclass(frozen=True)
class MinHashScheme:
    """The hash family ``h_i(x) = (a*x + b*i) mod modulus`` and its banding."""

    n_hashes: int = 20
    a: int = 3
    b: int = 13
    modulus: int = 100
    bands: int = 5

    @property
    def rows_per_band(self) -> int:
        if self.n_hashes % self.bands:
            raise ValueError("the number of hashes must be a multiple of the number of bands")
        return self.n_hashes // self.bands


DEFAULT_SCHEME = MinHashScheme()


def invert_sets(sets: DataFrame, id_col: str = "user_id", items: str = "movies", item_col: str = "movie_id") -> DataFrame:
    """For each item, the ids whose set holds it: ``(item, ids asc, n)``."""
    return (
        sets.select(id_col, F.explode(items).alias(item_col))
        .groupBy(item_col)
        .agg(F.array_sort(F.collect_list(id_col)).alias("users"))
        .withColumn("n_users", F.size("users"))
    )


def minhash(sets: DataFrame, id_col: str, items: str, scheme: MinHashScheme = DEFAULT_SCHEME) -> DataFrame:
    """``(id, signature)`` for every non-empty set."""
    sig = minhash_signature(F.col(items), scheme.n_hashes, scheme.a, scheme.b, scheme.modulus)
    return sets.where(F.size(items) > 0).select(id_col, sig.alias("signature"))


def band_buckets(
    signatures: DataFrame, id_col: str, scheme: MinHashScheme = DEFAULT_SCHEME, payload: Sequence[str] = ()
) -> DataFrame:
    """``(id, band, bucket)`` and the payload: band ``b`` holds positions ``r*b .. r*b+r-1``."""
    r = scheme.rows_per_band
    bands = F.array(*[F.slice("signature", 1 + r * b, r) for b in range(scheme.bands)])
    return signatures.select(id_col, *payload, F.posexplode(bands).alias("band", "bucket")).select(
        id_col, F.col("band").cast("int").alias("band"), "bucket", *payload
    )


def candidate_pairs(buckets: DataFrame, id_col: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Distinct pairs ``a < b`` sharing a bucket, with the number of bands."""
    pairs = pairs_within_groups(buckets, ["band", "bucket"], id_col, hot_rows=hot_rows)
    return pairs.groupBy("a", "b").agg(F.count("*").cast("int").alias("bands"))


def banded_pairs(
    signatures: DataFrame,
    id_col: str,
    scheme: MinHashScheme = DEFAULT_SCHEME,
    payload: Sequence[str] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Distinct pairs ``a < b`` sharing a bucket, with ``bands`` and the payload of both.

    All buckets of a set travel with each of them, so a pair that shares several is kept only in
    the first of them, and no pair is shuffled.
    """
    r = scheme.rows_per_band
    names = [f"_band{b}" for b in range(scheme.bands)]
    texts = [F.array_join(F.slice("signature", 1 + r * b, r), ",").alias(name) for b, name in enumerate(names)]
    rows = signatures.select(id_col, *payload, *texts, F.explode(F.sequence(F.lit(0), F.lit(scheme.bands - 1))).alias("band"))
    bucket = F.element_at(F.array(*names), F.col("band") + 1).alias("bucket")
    pairs = pairs_within_groups(rows.select("*", bucket), ["band", "bucket"], id_col, [*names, *payload], hot_rows)
    shared = [F.col(f"{name}_a") == F.col(f"{name}_b") for name in names]
    first = F.coalesce(*[F.when(same, F.lit(b)) for b, same in enumerate(shared)])
    carried = [f"{name}_{side}" for name in payload for side in "ab"]
    return pairs.where(first == F.col("band")).select("a", "b", reduce(add, [same.cast("int") for same in shared]).alias("bands"), *carried)


def partners_by_bands(signatures: DataFrame, id_col: str, scheme: MinHashScheme = DEFAULT_SCHEME) -> DataFrame:
    """How many other sets share a bucket with each set, without making their pairs.

    Returns ``(id, class_id, partners, by_bands)``: the smallest id with the same signature, the
    number of sets that share at least one bucket, and an array of those that share exactly 1, 2, ...
    of them.  Sets are counted by each combination of bands, and those that share further bands
    are taken out by inclusion and exclusion.  A signature has ``2^bands - 1`` combinations, so
    the work grows with the sets and not with their pairs, but suits few bands only.
    """
    r, n = scheme.rows_per_band, scheme.bands
    texts = [F.array_join(F.slice("signature", 1 + r * b, r), ",") for b in range(n)]
    chosen = [s for m in range(1, n + 1) for s in combinations(range(n), m)]
    keys = [F.struct(F.lit(len(s)).alias("_m"), F.concat_ws("|", *[texts[b] if b in s else F.lit("") for b in range(n)]).alias("_key")) for s in chosen]
    classes = cut_lineage(signatures.groupBy("signature").agg(F.min(id_col).alias("class_id"), F.count("*").alias("_n")))
    shared = classes.select("class_id", "_n", F.inline(F.array(*keys)))
    sizes = shared.groupBy("_m", "_key").agg(F.sum("_n").alias("_size"))
    sums = shared.join(sizes, ["_m", "_key"]).groupBy("class_id").agg(
        *[F.sum(F.when(F.col("_m") == m, F.col("_size") - 1)).alias(f"_sum{m}") for m in range(1, n + 1)]
    )
    exactly = [reduce(add, [F.col(f"_sum{m}") * (comb(m, j) * (-1) ** (m - j)) for m in range(j, n + 1)]) for j in range(1, n + 1)]
    counted = sums.select("class_id", reduce(add, exactly).alias("partners"), F.array(*exactly).alias("by_bands"))
    return signatures.join(classes.select("signature", "class_id"), "signature").join(counted, "class_id").select(id_col, "class_id", "partners", "by_bands")


def score_banded(pairs: DataFrame, items: str) -> DataFrame:
    """Exact Jaccard and the fraction of equal signature positions of pairs that carry both sets and signatures."""
    common = F.size(F.array_intersect(f"{items}_a", f"{items}_b")).cast("bigint")
    equal = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    union = F.size(f"{items}_a") + F.size(f"{items}_b") - F.col("common")
    return (
        pairs.withColumn("common", common)
        .withColumn("union_size", union)
        .withColumn("jaccard", F.col("common") / F.col("union_size"))
        .withColumn("signature_agreement", equal / F.size("signature_a"))
        .drop(f"{items}_a", f"{items}_b", "signature_a", "signature_b")
    )


def score_pairs(pairs: DataFrame, sets: DataFrame, id_col: str, items: str) -> DataFrame:
    """Exact Jaccard of given pairs ``(a, b, ...)`` on the full sets."""
    sa = sets.select(F.col(id_col).alias("a"), F.col(items).alias("_sa"))
    sb = sets.select(F.col(id_col).alias("b"), F.col(items).alias("_sb"))
    scored = pairs.join(sa, "a").join(sb, "b")
    common = F.size(F.array_intersect("_sa", "_sb")).cast("bigint")
    union = F.size(F.array_union("_sa", "_sb")).cast("bigint")
    return (
        scored.withColumn("common", common)
        .withColumn("union_size", union)
        .withColumn("jaccard", F.col("common") / F.col("union_size"))
        .drop("_sa", "_sb")
    )


def _cells(buckets: DataFrame, blocks: Column, groups: int, payload: Sequence[str] = ()) -> DataFrame:
    """Rows ``(_id, band, bucket)`` laid out in cells, and these in ``groups``.

    A bucket is cut into ``blocks``, of which every two meet in a cell.
    """
    dealt = buckets.select(
        "*", F.pmod(F.xxhash64("_id"), blocks).cast("int").alias("_own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other")
    )
    cell = F.concat_ws(",", "band", F.array_join("bucket", ","), F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.select(
        cell.alias("_cell"), F.signum(F.col("_other") - F.col("_own")).cast("int").alias("_side"), "_id", *payload
    ).withColumn("_group", F.pmod(F.xxhash64("_cell"), F.lit(groups)))


def _meetings(pdf: pd.DataFrame) -> Iterator[tuple[list, list | None]]:
    """Tiles of the two blocks of each cell; None stands for the second if the cell is a whole block."""
    cell, side = pd.factorize(pdf["_cell"])[0], pdf["_side"].to_numpy()
    ids, held = pdf["_id"].to_numpy(np.int64), pdf["_items"].to_numpy()
    order = np.argsort(cell, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
        if len(rows) > 1:
            left, right = rows[side[rows] >= 0], rows[side[rows] < 0]
            left, right = (partners.tiles(partners.SetTile, ids[r], held[r]) for r in (left, right))
            yield left, None if side[rows[0]] == 0 else right


def nearest_in_buckets(
    sets: DataFrame,
    id_col: str,
    items: str,
    k: int = 5,
    scheme: MinHashScheme = DEFAULT_SCHEME,
    id_out: str | None = None,
    block_rows: int = partners.BLOCK_ROWS,
) -> DataFrame:
    """Each set's ``k`` best partners by exact Jaccard among those sharing a bucket.

    Returns ``(id_out, rank, neighbor_id, jaccard)``, ties going to the smaller id.
    A set travels once per band, or once per block of a bucket with more than
    ``block_rows`` sets; its best partners of each bucket are then ranked together.
    """
    ship_package(sets.sparkSession)
    signature = minhash_signature(F.col(items), scheme.n_hashes, scheme.a, scheme.b, scheme.modulus)
    signed = cut_lineage(
        sets.where(F.size(items) > 0).select(F.col(id_col).alias("_id"), F.array_distinct(items).alias("_items"), signature.alias("signature"))
    )
    groups = signed.count() * scheme.bands // GROUP_ROWS + 1
    buckets = band_buckets(signed, "_id", scheme, ["_items"])
    split = F.broadcast(hot_keys(buckets, ["band", "bucket"], block_rows))
    cells = _cells(buckets.join(split, ["band", "bucket"], "left"), F.coalesce("_salts", F.lit(1)), groups, ["_items"])

    def nearest(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        found += [partners.best_partners(left, right, partners.jaccard, k) for left, right in _meetings(pdf)]
        return pd.DataFrame(dict(zip(("_id", "neighbor_id", "jaccard"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    near = cells.groupBy("_group").applyInPandas(nearest, "_id long, neighbor_id long, jaccard double")
    best = Window.partitionBy("_id").orderBy(F.col("jaccard").desc(), F.col("neighbor_id").asc())
    ranked = near.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("_id").alias(id_out or id_col), "rank", "neighbor_id", "jaccard").distinct()


@dataclass
class LshResult:
    """Every stage of the similar-sets pipeline, for inspection and reuse."""

    sets: DataFrame
    id_col: str
    items: str
    k: int
    scheme: MinHashScheme
    id_out: str
    hot_rows: int
    signatures: DataFrame
    buckets: DataFrame
    candidates: DataFrame

    @cached_property
    def scored(self) -> DataFrame:
        """Every candidate pair with its exact Jaccard; the sets are stored when this is first read."""
        s = self.scheme
        signature = minhash_signature(F.col(self.items), s.n_hashes, s.a, s.b, s.modulus)
        held = cut_lineage(self.sets.select(self.id_col, F.array_distinct(self.items).alias("_items"), signature.alias("signature")))
        return score_banded(banded_pairs(held, self.id_col, s, ["signature", "_items"], self.hot_rows), "_items")

    @cached_property
    def neighbors(self) -> DataFrame:
        """Each id's best ``k`` candidates; the sets are stored when this is first read."""
        return nearest_in_buckets(self.sets, self.id_col, self.items, self.k, self.scheme, self.id_out)


def similar_sets(
    sets: DataFrame,
    id_col: str,
    items: str,
    k: int = 5,
    scheme: MinHashScheme = DEFAULT_SCHEME,
    id_out: str | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> LshResult:
    """MinHash-LSH similar sets: signatures, bands, candidates, exact Jaccard, top-k.

    Candidates are pairs that agree in at least one band; they are
    scored on the full sets and each id keeps its best ``k`` (no cutoff).
    Ids without a candidate get no neighbour rows.  The neighbours are found
    without making the rows of ``candidates`` and ``scored``.
    """
    sets = sets.where(F.size(items) > 0)
    sigs = minhash(sets, id_col, items, scheme)
    buckets = band_buckets(sigs, id_col, scheme)
    cands = banded_pairs(sigs, id_col, scheme, hot_rows=hot_rows).select("a", "b", "bands")
    return LshResult(sets, id_col, items, k, scheme, id_out or id_col, hot_rows, sigs, buckets, cands)


def threshold_pairs(
    sets: DataFrame,
    id_col: str,
    items: str,
    threshold: float,
    bands: int,
    rows_per_band: int,
    seed: int = 17,
    block_rows: int = partners.BLOCK_ROWS,
) -> DataFrame:
    """Pairs ``a < b`` whose exact Jaccard is at least ``threshold``, found by LSH.

    Signatures use a seeded universal hash family, ``bands`` bands of
    ``rows_per_band`` rows each.  A pair with Jaccard s becomes a candidate
    with probability ``1 − (1 − s^r)^b``; every candidate is scored exactly
    and kept only if it reaches the threshold, so there are no false
    positives and recall follows from the banding curve.  The sets of a bucket meet
    in one task, or in pairs of blocks of ``block_rows``, and only pairs that
    reach the threshold leave it.  Rows with the same id count on their own.
    """
    from lodestone.functions.columns import hash_family, minhash_universal

    ship_package(sets.sparkSession)
    a, b = hash_family(bands * rows_per_band, seed)
    usable = cut_lineage(sets.where(F.size(items) > 0).select(F.col(id_col).alias("_key"), F.array_distinct(items).alias("_items")))
    signed = cut_lineage(usable.select(F.monotonically_increasing_id().alias("_id"), "_key", "_items", minhash_universal(F.col("_items"), a, b).alias("signature")))

    def reaching(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, first = np.unique(pdf["_id"].to_numpy(), return_index=True)
        keys = pdf["_key"].to_numpy(np.int64)[first]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for left, right in _meetings(pdf):
            for i, p in enumerate(left):
                for q in left[i:] if right is None else right:
                    scores = partners.jaccard(p, q)
                    row, column = np.nonzero(scores >= threshold)
                    x, y = p.ids[row], q.ids[column]
                    once = x < y if p is q else x != y
                    found.append((np.minimum(x, y)[once], np.maximum(x, y)[once], scores[row, column][once]))
        x, y, jaccard = map(np.concatenate, zip(*found, strict=True))
        a, b = (keys[np.searchsorted(rows, of)] for of in (x, y))
        pairs = pd.DataFrame({"x": x, "y": y, "a": np.minimum(a, b), "b": np.maximum(a, b), "jaccard": jaccard})
        return pairs[a != b].drop_duplicates()

    buckets = band_buckets(signed, "_id", MinHashScheme(n_hashes=bands * rows_per_band, bands=bands))
    blocks = F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("_blocks")
    shared = buckets.groupBy("band", "bucket").agg(F.count("*").alias("_n"), blocks).where("_n > 1")
    cells = _cells(buckets.join(shared, ["band", "bucket"]), F.col("_blocks"), signed.count() * bands // GROUP_ROWS + 1)
    # A set joins its buckets last, so that one without company doesn't travel.
    pairs = cells.join(signed.select("_id", "_key", "_items"), "_id").groupBy("_group").applyInPandas(reaching, "x long, y long, a long, b long, jaccard double")
    return pairs.distinct().select("a", "b", "jaccard")


def exact_top_jaccard(sets: DataFrame, id_col: str, items: str, k: int = 5, block_rows: int | None = None) -> DataFrame:
    """Each id's ``k`` best partners by exact Jaccard among ids sharing an item.

    Sets are split into row blocks and every pair of blocks meets in one
    bounded group, where the common items of all its pairs are counted tile by
    tile.  Only a partial top-k per id leaves each group, so no pair row is
    shuffled; a window over at most ``k × blocks`` rows per id picks the final top-k.
    """
    from lodestone.operators.agglomerative import block_groups

    ship_package(sets.sparkSession)
    usable = cut_lineage(sets.where(F.size(items) > 0).select(F.col(id_col).alias("_id"), F.col(items).alias("_items")))
    slice_items = SLICE_ITEMS

    def sharing(left: partners.SetTile, right: partners.SetTile) -> np.ndarray:
        scores = partners.jaccard(left, right, slice_items)
        scores[scores == 0] = -np.inf
        return scores

    def partial_top(pdf: pd.DataFrame) -> pd.DataFrame:
        p, q = int(pdf["_p"].iloc[0]), int(pdf["_q"].iloc[0])
        left, right = (
            partners.tiles(partners.SetTile, b["_id"].to_numpy(np.int64), b["_items"].to_numpy()) for b in (pdf[pdf["_blk"] == p], pdf[pdf["_blk"] == q])
        )
        best = partners.best_partners(left, None if p == q else right, sharing, k)
        return pd.DataFrame(dict(zip(("_id", "neighbor_id", "jaccard"), best, strict=True)))

    groups = block_groups(usable, "_id", block_rows or partners.block_size(usable.count()))
    cands = groups.groupBy("_p", "_q").applyInPandas(partial_top, "_id long, neighbor_id long, jaccard double")
    w = Window.partitionBy("_id").orderBy(F.col("jaccard").desc(), F.col("neighbor_id").asc())
    return cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        F.col("_id").alias(id_col), F.col("rank").cast("int").alias("rank"), "neighbor_id", "jaccard"
    )
