"""Find benchmark passages in training documents, verbatim and with their places.

The corpus is cut into shards of a few megabytes, and each gets a suffix array
over its words.  Every suffix of the benchmark is looked up in every array by
binary search, each distinct window once; matches that go on from word to word join
into the longest verbatim match.  Only words that the benchmark has can start a match, so the
arrays hold no other suffixes, which leaves out most of a corpus.

The benchmark goes to the tasks in blocks of at most ``BLOCK_BYTES`` of text
(an item is never cut), one pass over the documents for each.

* Words are runs of digits, letters a-z (after lower-casing A-Z) and characters
  above ASCII.
* A window is ``window`` words of one item; an item with fewer words is one window.
* A null or empty text has no words; an item without words matches nothing.
* An item without an id counts under the empty id; equal items all match.
* Repeated documents are repeated in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.words import ALPHANUMERIC, Words, map_arrow, pieces
from lodestone.session import load_table

WINDOW = 10
BLOCK_BYTES = 4_000_000


class _Block:
    """Benchmark items as word codes, with the places where their windows start."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        words = Words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
        self.ids = np.array(ids, dtype=object)
        self.vocabulary = np.unique(words.hash)
        self.code = np.searchsorted(self.vocabulary, words.hash).astype(np.int64) + 1
        self.item = words.doc.astype(np.int64)
        self.left = words.count[words.doc] - words.place
        length = np.minimum(words.count, window)[words.doc]
        starts = np.flatnonzero(self.left >= length)

        # Of each distinct window one start is kept, and the items that have it as the number of a set.
        order, numbers = _SuffixOrder(self.code, self.left), {}
        start, size, sets = ([np.zeros(0, np.int64)] for _ in range(3))
        for n in np.unique(length[starts]).tolist():
            at = starts[length[starts] == n]
            pairs, first = np.unique(np.stack([order.of(at, n), self.item[at]]), axis=1, return_index=True)
            new = np.flatnonzero(np.diff(pairs[0], prepend=-1))
            start.append(at[first[new]])
            size.append(np.full(len(new), n))
            sets.append(np.array([numbers.setdefault(items.tobytes(), len(numbers)) for items in np.split(pairs[1], new[1:])]))
        self.start, self.length, self.set = (np.concatenate(x) for x in (start, size, sets))
        self.sets = [np.frombuffer(items, np.int64) for items in numbers]


def _runs(doc: np.ndarray, known: np.ndarray) -> np.ndarray:
    """For each word, how many known words of its document follow without a gap, itself included."""
    n = len(doc)
    stop = ~known | np.append(doc[1:] != doc[:-1], True) if n else known
    last = np.where(stop, np.arange(n), n)
    last = np.minimum.accumulate(last[::-1])[::-1]
    return np.where(known, last - np.arange(n) + known[np.minimum(last, n - 1)], 0)


class _SuffixOrder:
    """Ranks of all suffixes by their first words, in lexicographic order, by doubling."""

    def __init__(self, code: np.ndarray, left: np.ndarray):
        self.left, self.ranks = left, {1: code}

    def _pairs(self, first: np.ndarray, then: np.ndarray) -> np.ndarray:
        return np.unique(first * (int(then.max(initial=0)) + 1) + then, return_inverse=True)[1]

    def _power(self, n: int) -> np.ndarray:
        if n not in self.ranks:
            half, at = self._power(n // 2), np.flatnonzero(self.left >= n)
            self.ranks[n] = np.zeros(len(self.left), np.int64)
            self.ranks[n][at] = self._pairs(half[at], half[at + n // 2])
        return self.ranks[n]

    def of(self, at: np.ndarray, length: int) -> np.ndarray:
        """Ranks of the suffixes ``at`` by exactly ``length`` words."""
        rank, done = None, 0
        for n in (1 << b for b in reversed(range(length.bit_length())) if length >> b & 1):
            more = self._power(n)[at + done]
            rank, done = more if rank is None else self._pairs(rank, more), done + n
        return rank


def _search(block: _Block, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each length of windows, the words of the piece where one starts, and the set of items that have it."""
    found = np.searchsorted(block.vocabulary, words.hash)
    found = np.minimum(found, max(0, len(block.vocabulary) - 1))
    known = block.vocabulary[found] == words.hash if len(block.vocabulary) else np.zeros(len(words.hash), bool)
    left, n = _runs(words.doc, known), len(block.code)
    order = _SuffixOrder(np.concatenate([block.code, np.where(known, found + 1, 0)]), np.concatenate([block.left, left]))
    for length in np.unique(block.length).tolist():
        chosen, suffixes = block.length == length, np.flatnonzero(left >= length)
        tests, sets = block.start[chosen], block.set[chosen]
        rank = order.of(np.concatenate([tests, suffixes + n]), length)
        array = np.argsort(rank[len(tests) :], kind="stable")
        ranked = rank[len(tests) :][array]
        low, high = (np.searchsorted(ranked, rank[: len(tests)], side) for side in ("left", "right"))
        count = high - low  # windows are distinct, so no suffix is counted twice
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        yield suffixes[array[at]], np.repeat(sets, count), length


def _stretches(doc: np.ndarray, owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join spans of the same document and owner that overlap or touch."""
    order = np.lexsort((start, owner, doc))
    doc, owner, start, stop = (x[order] for x in (doc, owner, start, stop))
    group = np.cumsum(np.append(True, (np.diff(doc) != 0) | (np.diff(owner) != 0))) if len(doc) else doc
    wide = int(stop.max(initial=0)) + 1
    reach = np.maximum.accumulate(group * wide + stop) - group * wide  # the furthest stop so far, within the group
    first = np.flatnonzero(np.append(True, (np.diff(group) != 0) | (start[1:] > reach[:-1]))) if len(doc) else doc
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return doc[first], owner[first], start[first], reach[last]


def _matches(block: _Block, words: Words) -> dict[int, list[tuple[str, int, int]]]:
    """For each row, ``(item, first word, words)`` of every stretch that windows of the item cover."""
    parts = [(words.doc[at].astype(np.int64), sets, words.place[at].astype(np.int64), words.place[at].astype(np.int64) + length) for at, sets, length in _search(block, words)]
    if not parts:
        return {}
    # Windows with the same items join first, so that a passage that many items share is taken apart only once.
    doc, sets, start, stop = _stretches(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    items = [block.sets[i] for i in sets.tolist()]
    size = np.array([len(i) for i in items], np.int64)
    doc, start, stop = (np.repeat(x, size) for x in (doc, start, stop))
    doc, item, start, stop = _stretches(doc, np.concatenate([np.zeros(0, np.int64), *items]), start, stop)
    found: dict[int, list[tuple[str, int, int]]] = {}
    for d, i, first, n in zip(doc.tolist(), block.ids[item], start.tolist(), (stop - start).tolist(), strict=True):
        found.setdefault(d, []).append((i, first, n))
    return found


def _blocks(benchmark: DataFrame, window: int) -> Iterator[_Block]:
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES) or 1
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        yield _Block([r.item_id for r in rows], [r.text for r in rows], window)


_SCHEMA = "doc_id long, text_key long, n_words long, matches array<struct<item_id:string,start:int,length:int>>"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every document ``doc_id``, ``text_key`` (the text's ``xxhash64``), ``n_words``, ``n_hit`` and ``matches``.

    ``matches`` holds ``(item_id, start, length)``, in words, for every stretch that
    windows of an item cover without a gap; ``n_hit`` counts the words that matches cover.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
    passes = []
    for block in _blocks(benchmark, window):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, piece in pieces(batches):
                words = Words(piece, ALPHANUMERIC)
                found = _matches(shared.value, words)
                matches = pa.array([[dict(zip(("item_id", "start", "length"), m, strict=True)) for m in found.get(i, ())] for i in range(len(piece))], kind)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_key"), pa.array(words.count), matches], ["doc_id", "text_key", "n_words", "matches"])

        passes.append(map_arrow(texts, search, _SCHEMA).withColumn("block", F.lit(len(passes))))
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    if len(passes) > 1:
        found = (
            found.groupBy("doc_id", "text_key")
            .agg(F.first("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("matches"))).alias("matches"), F.count("*").alias("n"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / len(passes)).cast("int"))))
        )
    covered = """aggregate(array_sort(transform(matches, m -> struct(m.start as a, m.start + m.length as b))),
        struct(0L as n, 0 as done), (s, m) -> struct(s.n + greatest(0, m.b - greatest(m.a, s.done)) as n, greatest(s.done, m.b) as done), s -> s.n)"""
    return found.select("doc_id", "text_key", "n_words", F.expr(covered).alias("n_hit"), "matches")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    hit = benchmark_matches(docs, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("_hit_id"), F.col("text_key").alias("_hit_key")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("_hit_id")) & (F.xxhash64(docs["text"]) == F.col("_hit_key"))
    return docs.join(hit, same, "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a 10-word passage of the benchmark, and in which items."""
    found = benchmark_matches(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches",
    )
