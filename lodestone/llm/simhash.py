"""Group near-duplicate documents by the bit distance of their SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most three have a half that
differs in at most one.  The words of a covering code serve as anchors for the
halves: a Hamming code on 31 bits and the last bit as it is, so that every half
lies within one bit of an anchor.  A fingerprint goes to every anchor within
that radius plus one, about 33 in all, and then meets each of its partners at
the partner's nearest anchor.

Equal fingerprints count once from the start, so a text with any number of
copies is one row of the search.  At an anchor, a search outwards from one
fingerprint after the other gives just enough links to hold its groups
together, not all pairs.

* Bit distances up to three are found in full; larger ones are not allowed.
* A text of fewer words than a shingle has is one shingle; no words or a null
  text give fingerprint zero, which links like any other.
* Rows without an id take part in no link and get the group of their fingerprint.
* Rows with the same id count as linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.tables import stored
from lodestone.llm.words import LOWER, map_arrow, pieces
from lodestone.operators.joins import connected_components
from lodestone.session import load_table

SHINGLE = 3
DISTANCE = 3

_RADIUS = 1  # of the covering code
#: The syndrome that each of the low 31 bits adds, and for each syndrome the flips of up to two bits that undo it.
_FLIPS = [[0] if s == 0 else [1 << (s - 1)] + [1 << (a - 1) | 1 << (b - 1) for a, b in combinations(range(1, 32), 2) if a ^ b == s] for s in range(32)]


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a lower-cased text: bit i is set if over half the shingles' hashes have it."""
    import xxhash

    words = text.split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    hashed = xxhash.xxh64_intdigest
    values = [hashed(joined[a:b], 42) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(values), 100_000):
        part = np.array(values[at : at + 100_000], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(values)).tobytes())


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, fingerprint)`` for every document, the fingerprint as a signed 64-bit number."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            found = [simhash(t.as_py().translate(LOWER), shingle) for t in texts.view(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), of, "doc_id long, fingerprint long")


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, anchor)`` for every anchor within two bits of each 32-bit value; the nearest comes first."""
    syndrome = np.zeros(len(half), np.int64)
    for bit in range(31):
        syndrome ^= np.where(half >> bit & 1, bit + 1, 0)
    rows, found = [], []
    for s, flips in enumerate(_FLIPS):
        at = np.flatnonzero(syndrome == s)
        for flip in [*flips, flips[0] | 1 << 31]:
            rows.append(at)
            found.append(half[at] ^ flip)
    return np.concatenate(rows), np.concatenate(found)


def _at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        for part in (0, 1):
            row, anchor = anchors(prints >> 32 * part & 0xFFFFFFFF)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor | part << 32), pa.array(prints[row]), batch.column("node").take(pa.array(row))], ["anchor", "fingerprint", "node"]
            )


def _forest(prints: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join exactly the fingerprints which chains of near ones join."""
    waiting: list[int] = []
    prints = prints.view(np.uint64)  # bits of a signed number are counted without its sign
    rest = np.arange(len(prints))
    while len(rest):
        if not waiting:
            waiting.append(rest[0])
            rest = rest[1:]
        at = waiting.pop()
        near = np.bitwise_count(prints[rest] ^ prints[at]) <= distance
        if near.any():
            yield np.full(near.sum(), nodes[at]), nodes[rest[near]]
            waiting.extend(rest[near].tolist())
            rest = rest[~near]


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between nodes of ``(fingerprint, node)`` that join all within ``distance`` bits, directly or by a chain."""
    if not 0 <= distance <= DISTANCE:
        raise ValueError(f"distance must be 0 to {DISTANCE}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            anchor, found, node = (np.concatenate([b.column(i).to_numpy() for b in rows]) for i in range(3))
            edge = np.flatnonzero(np.concatenate([[True], np.diff(anchor) != 0, [True]]))
            several = np.flatnonzero(np.diff(edge) > 1)
            out = [x for k in several.tolist() for x in _forest(found[edge[k] : edge[k + 1]], node[edge[k] : edge[k + 1]], distance)]
            if out:
                a, b = (np.concatenate(x) for x in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

        for batch in batches:  # an anchor's rows may go on in the next batch
            if not batch.num_rows:
                continue
            anchor = batch.column(0).to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut or (held and held[-1].column(0)[-1].as_py() != anchor[0]):
                done = [*held, batch.slice(0, cut)]
                yield from links(done)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from links(held)

    placed = map_arrow(prints.select("fingerprint", "node"), _at_anchors, "anchor long, fingerprint long, node long")
    return map_arrow(placed.repartition("anchor").sortWithinPartitions("anchor"), compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the smallest id that near fingerprints link each document to."""
    found = stored(fingerprints(docs, shingle), "simhash")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash")
    same_id = found.where("doc_id is not null").groupBy("doc_id").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a != b")
    by_print = distinct.select(F.col("fingerprint").alias("a"), F.col("node").alias("node_a"))
    repeated = found.join(same_id.select("doc_id"), "doc_id").join(by_print, F.col("fingerprint") == F.col("a")).select(F.col("doc_id").alias("a"), F.col("node_a").alias("b"))
    links = near_links(distinct.where("node is not null"), distance).unionByName(repeated)
    groups = connected_components(links, "a", "b")
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id, with all its columns.

    Rows without an id stay, and so do all rows that share a group's smallest id.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    extra = groups.where("doc_id is not null and doc_id != component_id").select(F.col("doc_id").alias("_extra")).distinct()
    return docs.join(extra, docs["doc_id"] == F.col("_extra"), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, fingerprints at most three bits apart."""
    found = near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
