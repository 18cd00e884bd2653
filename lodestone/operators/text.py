"""Bag-of-words vectors: term counts, document frequency, TF-IDF, unit length,
and cosine neighbours.

Vectors are long-form rows ``(doc_id, term, weight)`` holding non-zero
entries only.  Term counts are hash-partitioned by document once; the idf
table (one row per term) is broadcast when its size allows, so weighting and
normalizing keep that partitioning and need no further shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.functions.columns import round_distance
from lodestone.operators.agglomerative import block_groups
from lodestone.operators.joins import DEFAULT_HOT_ROWS, broadcast_if_small, pairs_within_groups
from lodestone.session import cut_lineage, ship_package

# Share of all documents that a term must be in to be multiplied in dense blocks.
COMMON_SHARE = 0.05
# Common terms multiplied at once within a pair of blocks.
SLICE_TERMS = 1024
# Heaviest terms of a document by which the first search for the closest pair looks.
HEAVY_TERMS = 3
# Terms of text: maximal runs of the letters a-z after lower-casing.
LETTER_RUN = "[a-z]+"


def term_counts_from_text(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, term, tf)``: occurrences of each lower-case letter run.

    Every other character, accented letters included, separates terms.
    Documents with NULL or term-free text produce no rows.
    """
    runs = F.regexp_extract_all(F.lower(F.col(text)), F.lit(LETTER_RUN), F.lit(0))
    return (
        docs.where(F.col(text).isNotNull())
        .select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("term"))
        .groupBy("doc_id", "term")
        .agg(F.count("*").cast("double").alias("tf"))
    )


def by_document(counts: DataFrame, doc: str = "doc_id") -> DataFrame:
    """Hash-partition rows by document, the layout every later step reuses."""
    return counts.repartition(doc)


def document_frequency(
    counts: DataFrame, doc: str = "doc_id", term: str = "term", tf: str = "tf", n_docs: int | None = None
) -> DataFrame:
    """``(term, df, idf)`` with ``idf = log2((N+1)/(df+1))``.

    ``N`` is ``n_docs``, by default the number of documents with a positive
    count; ``df`` the number of such documents holding the term.
    """
    positive = counts.where(F.col(tf) > 0)
    n_docs = positive.select(doc).distinct().count() if n_docs is None else n_docs
    return (
        positive.groupBy(term)
        .agg(F.count("*").alias("df"))
        .withColumn("idf", F.log2((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)))
    )


def tfidf(
    counts: DataFrame, idf: DataFrame | None = None, doc: str = "doc_id", term: str = "term", tf: str = "tf"
) -> DataFrame:
    """``(doc_id, term, weight = tf × idf)``, zero weights dropped."""
    idf = document_frequency(counts, doc, term, tf) if idf is None else idf
    table = broadcast_if_small(idf.select(term, "idf", "df"))
    return (
        counts.where(F.col(tf) > 0)
        .join(table, term)
        .select(doc, term, (F.col(tf) * F.col("idf")).alias("weight"), "df")
        .where(F.col("weight") != 0)
    )


def l2_normalize(vectors: DataFrame, doc: str = "doc_id", weight: str = "weight") -> DataFrame:
    """Scale each document's vector to length 1; zero vectors are dropped.

    The norm is a window sum per document, so rows already partitioned by
    document are not shuffled again.  Each document is scaled on its own.
    """
    w = Window.partitionBy(doc)
    norm = F.sqrt(F.sum(F.col(weight) * F.col(weight)).over(w))
    return (
        vectors.withColumn("_norm", norm)
        .where(F.col("_norm") > 0)
        .withColumn(weight, F.col(weight) / F.col("_norm"))
        .drop("_norm")
    )


def unit_tfidf(counts: DataFrame, doc: str = "doc_id", term: str = "term", tf: str = "tf") -> DataFrame:
    """Unit-length TF-IDF vectors ``(doc_id, term, weight, df)``."""
    return l2_normalize(tfidf(by_document(counts, doc), None, doc, term, tf), doc)


def _prefix_entries(vectors: DataFrame, threshold: float, doc: str, term: str) -> DataFrame:
    """Entries of each document before its longest suffix of norm < threshold.

    Entries are ordered globally by (df, term), rare terms first.  Two unit
    vectors with dot product ≥ threshold share a term that lies in both
    prefixes, so candidates only need the prefixes (prefix filtering).
    """
    order = Window.partitionBy(doc).orderBy(F.col("df").desc(), F.col(term).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix = F.sum(F.col("weight") * F.col("weight")).over(order)
    bound = threshold * threshold - 1e-9
    return vectors.withColumn("_suffix", suffix).where(F.col("_suffix") >= F.lit(bound)).drop("_suffix")


def _common_dots(entries: DataFrame, doc: str, term: str, block_rows: int = 1024) -> DataFrame:
    """``(a, b, dot)`` over common terms: one row for each pair that shares any of them.

    Every pair of document blocks meets in one bounded group, which multiplies
    them as dense matrices, a slice of the terms at a time.
    """
    ship_package(entries.sparkSession)
    bag = F.collect_list(F.struct(F.col(term).alias("term"), "weight"))
    documents = cut_lineage(
        entries.where(F.col(doc).isNotNull()).groupBy(F.col(doc).alias("_id")).agg(bag.alias("_bag")).select(
            "_id", F.col("_bag.term").alias("_terms"), F.col("_bag.weight").alias("_weights")
        )
    )

    def products(pdf: pd.DataFrame) -> pd.DataFrame:
        p, q = pdf["_p"].iloc[0], pdf["_q"].iloc[0]
        ids, block = pdf["_id"].to_numpy(), pdf["_blk"].to_numpy()
        left, right = np.flatnonzero(block == p), np.flatnonzero(block == q)
        row = np.repeat(np.arange(len(pdf)), pdf["_terms"].map(len))
        terms, column = np.unique(np.concatenate(pdf["_terms"].to_numpy()), return_inverse=True)
        weights = np.concatenate(pdf["_weights"].to_numpy())
        dots, shared = np.zeros((len(left), len(right))), np.zeros((len(left), len(right)), np.float32)
        for at in range(0, len(terms), SLICE_TERMS):
            here = (column >= at) & (column < at + SLICE_TERMS)
            weight = np.zeros((len(pdf), min(SLICE_TERMS, len(terms) - at)))
            held = np.zeros(weight.shape, np.float32)
            weight[row[here], column[here] - at] = weights[here]
            held[row[here], column[here] - at] = 1
            dots += weight[left] @ weight[right].T
            shared += held[left] @ held[right].T
        i, j = np.nonzero(shared)
        a, b, dot = ids[left[i]], ids[right[j]], dots[i, j]
        if p == q:
            once = a < b
            a, b, dot = a[once], b[once], dot[once]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "dot": dot})

    id_type = documents.schema["_id"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("dot", T.DoubleType())])
    return block_groups(documents, "_id", block_rows).groupBy("_p", "_q").applyInPandas(products, schema)


def _all_dots(vectors: DataFrame, doc: str, term: str, hot_rows: int, common_share: float) -> DataFrame:
    """``(a, b, dot)`` of every pair that shares a term: common terms by dense blocks, rare ones by a join."""
    v = cut_lineage(vectors)
    least = common_share * v.select(doc).distinct().count()
    pairs = pairs_within_groups(v.where(F.col("df") < least), [term], doc, payload=["weight"], hot_rows=hot_rows)
    rare = pairs.select("a", "b", (F.col("weight_a") * F.col("weight_b")).alias("dot"))
    common = _common_dots(v.where(F.col("df") >= least), doc, term)
    return rare.unionByName(common).groupBy("a", "b").agg(F.sum("dot").alias("dot"))


def _dots_of(pairs: DataFrame, vectors: DataFrame, doc: str, term: str) -> DataFrame:
    """``(a, b, dot)`` of given pairs ``(a, b)`` that share a term, on full vectors."""
    va = vectors.select(F.col(doc).alias("a"), term, F.col("weight").alias("wa"))
    vb = vectors.select(F.col(doc).alias("b"), term, F.col("weight").alias("wb"))
    return pairs.join(va, "a").join(vb, ["b", term]).groupBy("a", "b").agg(F.sum(F.col("wa") * F.col("wb")).alias("dot"))


def cosine_pairs(
    vectors: DataFrame,
    max_distance: float | None = None,
    doc: str = "doc_id",
    term: str = "term",
    hot_rows: int = DEFAULT_HOT_ROWS,
    common_share: float = COMMON_SHARE,
) -> DataFrame:
    """``(doc_a, doc_b, distance)`` for unit vectors, ``doc_a < doc_b``.

    ``distance = 1 − dot`` rounded to 12 decimals.  Without ``max_distance``
    every pair sharing a term is returned (pairs sharing none are at 1 and
    are implicit); terms in at least ``common_share`` of the documents are
    multiplied as dense blocks, so that they add one row a pair and not one a
    pair and term.  With it, candidates come from prefix filtering and only
    pairs within the distance are returned, scored exactly on full vectors.
    """
    v = vectors.select(doc, term, "weight", "df")
    if max_distance is None:
        dots = _all_dots(v, doc, term, hot_rows, common_share)
    else:
        prefix = _prefix_entries(v, 1.0 - max_distance, doc, term)
        dots = _dots_of(pairs_within_groups(prefix, [term], doc, hot_rows=hot_rows).select("a", "b").distinct(), v, doc, term)
    out = dots.select(F.col("a").alias("doc_a"), F.col("b").alias("doc_b"), round_distance(1 - F.col("dot")).alias("distance"))
    if max_distance is not None:
        out = out.where(F.col("distance") <= F.lit(max_distance))
    return out


def closest_pair(vectors: DataFrame, doc: str = "doc_id", term: str = "term") -> Row | None:
    """``(distance, doc_a, doc_b)`` of the nearest unit vectors, ties to the smaller ids.

    None when no two documents share a term.  Of equal vectors only the two
    smallest ids take part, as no other can win.  A first search compares each
    document with the next one by weight under each of its heaviest terms, a
    number of pairs in proportion to the documents.  Its best distance bounds
    the one exact search that follows.  ``vectors`` are read twice.
    """
    v = vectors.select(doc, term, "weight", "df")
    bags = v.groupBy(doc).agg(F.array_sort(F.collect_list(F.struct(term, "weight"))).alias("_bag"))
    copies = Window.partitionBy("_bag").orderBy(doc)
    kept = bags.withColumn("_n", F.row_number().over(copies)).where("_n <= 2").select(doc)
    v = cut_lineage(v.join(kept, doc, "left_semi"))

    heaviest = Window.partitionBy(doc).orderBy(F.col("weight").desc(), term)
    by_weight = Window.partitionBy(term).orderBy("weight", doc)
    beside = (
        v.withColumn("_n", F.row_number().over(heaviest))
        .where(F.col("_n") <= HEAVY_TERMS)
        .select(F.col(doc).alias("_x"), F.lead(doc).over(by_weight).alias("_y"))
        .where("_y is not null")
        .select(F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b"))
        .distinct()
    )
    bound = _dots_of(beside, v, doc, term).agg(F.min(round_distance(1 - F.col("dot")))).first()[0]
    pairs = cosine_pairs(v, bound, doc, term)
    return pairs.agg(F.min(F.struct("distance", "doc_a", "doc_b")).alias("m")).first()["m"]


def duplicate_bags(counts: DataFrame, doc: str = "doc_id", term: str = "word_id", count: str = "count") -> DataFrame:
    """Documents whose bags of (term, count) are identical to another's.

    Each bag becomes a sorted array (bounded by the document's length) that
    serves as a grouping key; group sizes and names are aggregated per bag
    and joined back.  Output ``(doc_id, group_id, group_size)``.
    """
    bags = counts.groupBy(doc).agg(F.array_sort(F.collect_list(F.struct(term, count))).alias("_bag"))
    keyed = bags.withColumn("_h", F.xxhash64("_bag"))
    groups = keyed.groupBy("_h", "_bag").agg(F.min(doc).alias("group_id"), F.count("*").alias("group_size"))
    return (
        keyed.join(groups.where(F.col("group_size") >= 2), ["_h", "_bag"])
        .select(doc, "group_id", "group_size")
    )
