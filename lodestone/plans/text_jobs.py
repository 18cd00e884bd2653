"""Bag-of-words queries: counts, idf, TF-IDF vectors, near neighbours, copies."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.operators import text as tx
from lodestone.operators.joins import broadcast_if_small
from lodestone.session import load_table, ship_package, work_dir
from lodestone.sources import readers


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, term, tf)`` from the bag-of-words table (term = word id)."""
    counts = readers.read_word_counts(spark, data_dir).rows
    return counts.select("doc_id", F.col("word_id").alias("term"), F.col("count").alias("tf"))


def unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit TF-IDF vectors ``(doc_id, term, weight, df)`` of the bag-of-words table."""
    return tx.unit_tfidf(word_counts(spark, data_dir))


def read_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One positive count per (document, word) with the corpus header figures.

    Negative totals are written to ``quarantine/`` under ``out_dir``.
    """
    out = out_dir or work_dir(spark, "read_word_counts")
    counts = readers.read_word_counts(spark, data_dir).keep_quarantine(f"{out}/quarantine")
    figures = counts.agg(F.countDistinct("doc_id").alias("d"), F.countDistinct("word_id").alias("w")).first()
    return counts.select(
        "doc_id", "word_id", "count", F.lit(figures["d"]).cast("bigint").alias("n_docs"),
        F.lit(figures["w"]).cast("bigint").alias("n_words"),
    )


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and smoothed base-2 idf of every word."""
    return tx.document_frequency(word_counts(spark, data_dir)).select(
        F.col("term").alias("word_id"), "df", "idf"
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse TF-IDF weights: raw count times smoothed base-2 idf, zeros dropped."""
    return tx.tfidf(word_counts(spark, data_dir)).select("doc_id", F.col("term").alias("word_id"), "weight")


def unit_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors scaled to unit length, each document on its own."""
    return unit_vectors(spark, data_dir).select("doc_id", F.col("term").alias("word_id"), "weight")


def cosine_distance_pairs(spark: SparkSession, data_dir: str, max_distance: float = 0.2) -> DataFrame:
    """Document pairs within cosine distance ``max_distance`` (prefix-filtered)."""
    return tx.cosine_pairs(unit_vectors(spark, data_dir), max_distance)


def document_word_counts_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each lower-case letter run per shared document."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return tx.term_counts_from_text(docs)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose bags of words are identical to another document's."""
    counts = readers.read_word_counts(spark, data_dir).rows
    return tx.duplicate_bags(counts, "doc_id", "word_id", "count")


@F.pandas_udf(T.StringType())
def fold_word(words: pd.Series) -> pd.Series:
    """Trim white space, NFC-normalize and fully lower-case vocabulary text."""
    return words.map(lambda w: None if w is None else unicodedata.normalize("NFC", w.strip()).lower())


def folded_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per document with case and white-space variants merged.

    Folding runs once per vocabulary entry (a dimension table) in an
    Arrow-batched pandas function; the counts join to it and aggregate.
    """
    ship_package(spark)
    vocab = load_table(spark, data_dir, "vocabulary").select("word_id", fold_word(F.col("word")).alias("word"))
    counts = load_table(spark, data_dir, "word_counts").select("doc_id", "word_id", "count")
    return (
        counts.join(broadcast_if_small(vocab.where(F.col("word").isNotNull())), "word_id")
        .groupBy("doc_id", "word")
        .agg(F.sum("count").cast("bigint").alias("count"))
        .where(F.col("count") != 0)
    )
