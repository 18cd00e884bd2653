"""Fingerprints of documents that add up from their paragraphs.

Every paragraph (line) hashes to a wide vector, and a document's fingerprint is
the sum of these vectors, lane by lane, modulo a power of two.  The order of
paragraphs therefore does not matter, and inserting or deleting one is an
addition or subtraction (``plus``, ``minus``) without the rest of the text.

The vector has two parts.  Eight lanes of 64 bits from the paragraph's digest
decide equality.  128 lanes of 32 bits, more than any text can fill, count the
paragraph's 16-byte grams with random signs; the squared distance of two such sums estimates how many grams
differ, which gives the ``likeness`` of two fingerprints.

* A null text counts as empty.  Empty paragraphs count too, so texts are equal
  up to the order of lines only.
* Documents follow one another by id, then text; a null id comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.words import map_arrow, mix, pieces
from lodestone.session import load_table

DIGEST_LANES, SKETCH_LANES, GRAM = 8, 128, 16
#: Text that goes to one range of ids.
RANGE_BYTES = 16_000_000

_NO_ID = np.iinfo(np.int64).min
_PART = 4_000_000


def _grams(data: np.ndarray) -> np.ndarray:
    """The hash of every gram that lies within a line."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    padded = np.append(data, np.zeros(16, np.uint8))
    eight = np.empty(len(data) + 1, np.uint64)
    for k in range(8):
        part = eight[k::8]
        part[:] = padded[k : k + 8 * len(part)].view(np.uint64)
    line = np.cumsum(np.append(0, data == 10), dtype=np.int32)
    start = np.flatnonzero(line[GRAM:] == line[:n])
    return mix(eight[start] * np.uint64(0x9E3779B97F4A7C15) + eight[start + 8])


def fingerprints(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The digest lanes and sketch lanes of every text."""
    import xxhash

    digest, sketch = np.zeros((len(texts), DIGEST_LANES), np.uint64), np.zeros((len(texts), SKETCH_LANES), np.uint32)
    odd = np.arange(1, 2 * DIGEST_LANES, 2).astype(np.uint64)
    for i, text in enumerate(texts):
        found = np.frombuffer(b"".join(xxhash.xxh3_128_digest(p) for p in text.split(b"\n")), np.uint64).reshape(-1, 2)
        digest[i] = mix(found[:, :1] + found[:, 1:] * odd).sum(axis=0)
        counts = _signed(found[:, 0])
        for at in range(0, len(text), _PART):
            counts += _signed(_grams(np.frombuffer(text, np.uint8)[at : at + _PART + GRAM - 1]))
        sketch[i] = counts.astype(np.uint32)
    return digest, sketch


def _signed(hashed: np.ndarray) -> np.ndarray:
    """How often each lane is added to, less how often it is subtracted from."""
    counts = np.bincount((hashed >> np.uint64(56)).astype(np.int64), minlength=2 * SKETCH_LANES)
    return counts[::2] - counts[1::2]


def to_text(digest: np.ndarray, sketch: np.ndarray) -> str:
    """A fingerprint in hexadecimal digits."""
    return digest.astype(">u8").tobytes().hex() + sketch.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """What ``to_text`` has written."""
    raw = bytes.fromhex(fingerprint)
    return np.frombuffer(raw, ">u8", DIGEST_LANES).astype(np.uint64), np.frombuffer(raw, ">u4", SKETCH_LANES, 8 * DIGEST_LANES).astype(np.uint32)


def plus(a: str, b: str) -> str:
    """The fingerprint of the paragraphs of both."""
    return to_text(*(x + y for x, y in zip(from_text(a), from_text(b), strict=True)))


def minus(a: str, b: str) -> str:
    """The fingerprint of ``a`` once the paragraphs of ``b`` are deleted from it."""
    return to_text(*(x - y for x, y in zip(from_text(a), from_text(b), strict=True)))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """About the share of grams, 0 to 1, that each row of ``a`` and ``b`` has in common; 1 for equal fingerprints."""
    x, y = (s.view(np.int32).astype(float) for s in (a[1], b[1]))
    apart, size = ((x - y) ** 2).sum(axis=-1), (x**2).sum(axis=-1) + (y**2).sum(axis=-1)
    found = np.clip(1 - apart / np.maximum(size, 1), 0, 1)
    return np.where((a[0] == b[0]).all(axis=-1), 1.0, found)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by the start of the document that follows."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_next(docs: DataFrame) -> DataFrame:
    """Rows ``(part, borrowed, doc_id, text)``, dealt and sorted so that each document stands before the next.

    Ids are cut into ranges of bounded text.  The first document of each range
    also goes, as ``borrowed``, to the end of the range before it, and the very
    first one to the end of the last.
    """
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = -(-(ids.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES) or 1
    bounds = np.unique(np.array(ids.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts), np.int64)) if parts > 1 else np.zeros(0, np.int64)

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            part = np.searchsorted(bounds, b.column(0).to_numpy(), "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(part), *b.columns], ["part", *b.schema.names])

    found = map_arrow(ids.select("doc_id"), ranged, "part int, doc_id long").groupBy("part").agg(F.min("doc_id").alias("id")).orderBy("part").collect()
    first = np.array([r.id for r in found], np.int64)
    before = np.roll(np.array([r.part for r in found], np.int32), 1)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in ranged(batches):
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(np.zeros(len(b), bool)), *b.columns[1:]], ["part", "borrowed", "doc_id", "text"])
            own = b.column("doc_id").to_numpy()
            at = np.flatnonzero(np.isin(own, first))
            lent = b.take(pa.array(at))
            yield pa.RecordBatch.from_arrays([pa.array(before[np.searchsorted(first, own[at])]), pa.array(np.ones(len(at), bool)), *lent.columns[1:]], ["part", "borrowed", "doc_id", "text"])

    rows = map_arrow(ids, dealt, "part int, borrowed boolean, doc_id long, text string")
    return rows.repartition("part").sortWithinPartitions("part", "borrowed", "doc_id", "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its text with the last half replaced, and compare it with that and the next document."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bool, int, str]] = []
        for rows, texts in pieces(batches):
            held += zip(rows.column("part").to_pylist(), rows.column("borrowed").to_pylist(), rows.column("doc_id").to_pylist(), texts.to_pylist(), strict=True)
            plain = [t for _, _, _, t in held]
            changed = [edited(a, b) for a, b in zip(plain, plain[1:], strict=False)]
            own = fingerprints([t.encode() for t in plain])
            new = fingerprints([t.encode() for t in changed])
            here, after = tuple(x[:-1] for x in own), tuple(x[1:] for x in own)
            near = likeness(here, new).tolist(), likeness(here, after).tolist()
            out = [
                (None if i == _NO_ID else i, len(t), hashlib.sha256(changed[k].encode()).hexdigest(), to_text(own[0][k], own[1][k]), to_text(new[0][k], new[1][k]), near[0][k], near[1][k])
                for k, (_, borrowed, i, t) in enumerate(held[:-1])
                if not borrowed
            ]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) if n else pa.array(c, pa.int64()) for n, c in enumerate(zip(*out, strict=True))], _COLUMNS)
            held = held[-1:]

    return map_arrow(with_next(docs), compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how far replacing half a text moves them."""
    return fingerprint_edits(load_table(spark, data_dir, "documents"))
