"""Whole texts as NumPy arrays of word hashes, a bounded piece at a time.

The operators of this package meet the same two needs: to split UTF-8 texts
into words far faster than a Python loop can, and to hold only a bounded
amount of text at once however many rows an Arrow batch has.  ``pieces``
bounds the text; ``Words`` splits it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lodestone.session import ship_package

#: Text that one piece holds, in bytes; a longer text is a piece of its own.
PIECE_BYTES = 8_000_000

#: Every byte as it is.  Words are then runs of bytes other than ASCII white space.
VERBATIM = bytes(range(256))
#: A-Z lower-cased, the rest as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Words are runs of digits, letters a-z and bytes above ASCII; A-Z are lower-cased.
ALPHANUMERIC = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in LOWER)


def map_arrow(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable by the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def pieces(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """``(rows, their texts)`` in row order, each with about ``limit`` bytes of text.

    A null text becomes an empty one.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start), pa.concat_arrays([texts.slice(start, stop - start)])
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finalizer)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a piece.

    ``hash`` holds a 64-bit hash for each word, ``doc`` the row it stands in,
    ``place`` its position there, and ``count`` the number of words per row.
    """

    def __init__(self, texts: pa.LargeStringArray, table: bytes = VERBATIM):
        import xxhash

        if table is not VERBATIM:
            _, offsets, data = texts.buffers()
            data = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
            texts = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets, data], offset=texts.offset)
        else:
            texts = texts.view(pa.large_binary())
        split = pc.ascii_split_whitespace(texts.view(pa.large_string()))
        words = split.flatten()
        full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
        rows = np.repeat(np.arange(len(texts), dtype=np.int32), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        coded = words.filter(pa.array(full)).dictionary_encode()
        unique = [xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.view(pa.large_binary()).to_pylist()]
        self.hash = np.array(unique, np.uint64)[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
        self.doc = rows[full]
        self.count = np.bincount(self.doc, minlength=len(texts))
        self.first = np.cumsum(self.count) - self.count
        self.place = (np.arange(len(self.doc)) - self.first[self.doc]).astype(np.int32)

    def labels(self, length: int, start: np.ndarray) -> np.ndarray:
        """A 64-bit label of the ``length`` words from each ``start`` on; equal runs have equal labels."""
        label = np.zeros(len(start), np.uint64)
        for j in range(length):
            label *= np.uint64(0x9E3779B97F4A7C15)
            label += self.hash[start + j]
        return mix(label)


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0
