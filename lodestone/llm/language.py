"""Predict a text's language by the rank order of its n-grams.

A language's profile is its ``PROFILE`` most frequent letter n-grams (one to
three letters, with word ends) over all training documents.  A document's own
most frequent n-grams are ranked the same way; the distance to a profile is the
sum over them of how far each is out of place, with ``PROFILE`` for one that
the profile lacks.  The nearest language wins, the first in alphabetical order
among equals.

* N-grams are counted over whole texts, lower-cased.
* A null text, or one without a letter, is ``und`` with score 0; so is every
  text if there is nothing to learn from.
* Rows without a language teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.words import map_arrow, pieces
from lodestone.session import load_table

PROFILE = 300
UNKNOWN = "und"

_PART = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point's lower-case letter, 1 for what is no letter."""
    table = np.ones(0x110000, np.int64)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as numbers of up to 63 bits, and how often each occurs."""
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = f" {text} "
    found = [_part_counts(text[max(0, at - 2) : at + _PART], min(at, 2)) for at in range(0, len(text), _PART)]
    if len(found) == 1:
        return found[0]
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)


def _part_counts(text: str, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the n-grams that end after the first ``known`` characters."""
    c = _letters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    one, two, three = c[known:], c[max(known, 1) - 1 :], c[max(known, 2) - 2 :]
    pairs, triples = two[1:] | two[:-1] << 21, three[2:] | three[1:-1] << 21 | three[:-2] << 42
    grams = np.concatenate([one[one > 1], pairs[pairs > (1 << 21 | 1)], triples[three[1:-1] > 1]])
    return np.unique(grams, return_counts=True)


def _most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``PROFILE`` most frequent n-grams in rank order, the smaller number first among equals."""
    if len(grams) > PROFILE:
        least = np.partition(counts, len(counts) - PROFILE)[len(counts) - PROFILE]
        at = np.flatnonzero(counts >= least)
        grams, counts = grams[at], counts[at]
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def language_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Each language's n-grams in rank order, learned from ``(text, lang)``; at most ``PROFILE`` for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            by: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for lang, text in zip(rows.column("lang").to_pylist(), texts.to_pylist(), strict=True):
                by.setdefault(lang, []).append(ngram_counts(text))
            for lang, found in by.items():
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n for _, n in found]), minlength=len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    counts = map_arrow(docs.where("lang is not null").select("lang", "text"), count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for r in counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect():
        profiles.setdefault(r.lang, []).append(r.gram)
    return profiles


class _Judge:
    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.langs), len(self.grams)), -1, np.int64)
        for k, lang in enumerate(self.langs):
            self.ranks[k, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language, and 1 less its share of the largest possible distance."""
        own = _most_frequent(*ngram_counts(text))
        if not len(own) or not self.langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], -1)
        distance = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(distance))
        return self.langs[best], float(1 - distance[best] / (PROFILE * len(own)))


def predict_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(shared.value)
        for rows, texts in pieces(batches):
            lang, score = zip(*map(judge.predict, texts.to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return map_arrow(docs.select("doc_id", "text"), predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids, by checksum, is held out of the training."""
    docs = load_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = predict_language(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
