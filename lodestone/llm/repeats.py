"""Remove passages that already stand in an earlier document.

Every run of ``window`` words of every document is the start of a suffix.
Suffixes that begin alike belong to one subtree, and the subtrees are built
apart: a counting pass finds, for every short prefix, how many suffixes have
it, and lengthens the prefixes that are too common, until every group of
prefixes fits into the memory of one task.  In a group's subtree the nodes of
``window`` or more words are the repeats; overlapping windows of one document
join into its maximal repeats, the spans that are cut out.

A suffix travels as an 80-bit label of its first ``window`` words, since only
nodes of that depth decide what goes.  Each piece of text first merges its own
repeats.  Places that are known to be repeats by then don't go to a subtree, so that
even a passage that stands in every document costs its subtree one row a piece.

* A document is cut only where an earlier one, with a smaller id, has the
  passage; a document that repeats itself keeps all its copies.
* Rows with equal ids are separate documents that don't cut each other; a null
  id counts as smaller than any other.
* A null, empty or short text loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.tables import stored
from lodestone.llm.words import Words, covered, map_arrow, mix, pieces
from lodestone.session import load_table, ship_package

WINDOW = 13
#: Suffixes in one subtree group; about 40 bytes each in the task that builds it.
GROUP_SUFFIXES = 2_000_000
#: Words of text in one bucket of the last join, where spans meet their texts.
BUCKET_WORDS = 2_000_000
#: Prefixes are counted in so many cells for each group, and in 2**14 at least.
CELLS_A_GROUP = 32

_NO_ID = np.iinfo(np.int64).min


def _prefix_lengths(window: int) -> list[int]:
    return sorted({1, min(3, window), window})


def _cell_bits(docs: DataFrame, group_suffixes: int) -> int:
    """Bits of a cell's number, by the size of the corpus; a word with its space takes five bytes or more on average."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(14, (size // 5 * CELLS_A_GROUP // group_suffixes).bit_length())


def _suffixes(words: Words, window: int, cell_bits: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Start and label of every suffix, and its prefix's cell for every prefix length."""
    start = np.flatnonzero(words.place + window <= words.count[words.doc])
    labels = [words.labels(n, start) for n in _prefix_lengths(window)]
    return start, labels[-1], [(x >> np.uint64(64 - cell_bits)).astype(np.int64) for x in labels]


def subtree_groups(docs: DataFrame, window: int, group_suffixes: int, cell_bits: int) -> tuple[np.ndarray, int]:
    """``(group of each cell of each prefix length, words in all)``; -1 where a longer prefix decides."""
    levels, cells = len(_prefix_lengths(window)), 1 << cell_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(levels * cells, np.int64), 0
        for _, texts in pieces(batches):
            words = Words(texts)
            n += len(words.hash)
            for level, cell in enumerate(_suffixes(words, window, cell_bits)[2]):
                found[level * cells : (level + 1) * cells] += np.bincount(cell, minlength=cells)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(found[some], n))], ["cell", "n"])

    rows = map_arrow(docs.select("text"), count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    total = {r.cell: r.n for r in rows}
    n_words = total.pop(-1, 0)
    size = np.zeros(levels * cells, np.int64)
    size[list(total)] = list(total.values())
    short = (size <= group_suffixes) | (np.arange(levels * cells) >= (levels - 1) * cells)
    groups = max(1, -(-n_words // group_suffixes))
    # The largest prefixes go round the groups first, then the smaller ones backwards, and so on.
    order = np.argsort(-size, kind="stable")
    order = order[short[order]]
    turn, at = np.divmod(np.arange(len(order)), groups)
    table = np.full(levels * cells, -1, np.int32)
    table[order] = np.where(turn % 2, groups - 1 - at, at)
    return table.reshape(levels, cells), n_words


def _pack(doc: np.ndarray, tag: np.ndarray, place: np.ndarray) -> bytes:
    """Places in documents, small because neighbours differ little."""
    parts = (np.diff(x, prepend=x.dtype.type(0)).tobytes() for x in (doc, tag, place))
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def _unpack(blobs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``_pack`` has packed, one blob after the other."""
    docs, tags, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for blob in blobs:
        raw = zstandard.ZstdDecompressor().decompress(blob)
        n = len(raw) // 16
        docs.append(np.cumsum(np.frombuffer(raw, np.int64, n), dtype=np.int64))
        tags.append(np.cumsum(np.frombuffer(raw, np.int32, n, 8 * n), dtype=np.int32))
        places.append(np.cumsum(np.frombuffer(raw, np.int32, n, 12 * n), dtype=np.int32))
    return np.concatenate(docs), np.concatenate(tags), np.concatenate(places)


def _ids(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _tags(texts: pa.LargeStringArray) -> np.ndarray:
    """Tells rows with equal ids and different texts apart."""
    import xxhash

    return np.array([xxhash.xxh32_intdigest(t) for t in texts.view(pa.large_binary()).to_pylist()], np.uint32).view(np.int32)


def repeated_windows(
    docs: DataFrame, window: int = WINDOW, group_suffixes: int = GROUP_SUFFIXES, cell_bits: int | None = None, buckets: int | None = None
) -> tuple[DataFrame, int]:
    """``((bucket, places), buckets)``: where windows start that an earlier document has, packed by bucket of ids."""
    cell_bits = cell_bits or _cell_bits(docs, group_suffixes)
    table, n_words = subtree_groups(docs, window, group_suffixes, cell_bits)
    groups = int(table.max()) + 1
    buckets = buckets or max(1, -(-n_words // BUCKET_WORDS))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            words, ids, tags = Words(texts), _ids(rows), _tags(texts)
            start, label, cells = _suffixes(words, window, cell_bits)
            group = np.full(len(start), -1, np.int32)
            for level, cell in enumerate(cells):
                group = np.where(group < 0, table[level][cell], group)
            # Of a repeat within the piece only the earliest document goes to a subtree; the other places go to their
            # bucket, by way of a part of their own.
            doc, more = ids[words.doc[start]], _more_bits(words, window, start)
            first, run = _earliest(label, more, doc)
            part = np.where(doc > first[run], groups + _bucket(doc, buckets), group)
            order = np.argsort(part, kind="stable")
            for x in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(x):
                    labels = b"" if part[x[0]] >= groups else label[x].tobytes() + more[x].tobytes()
                    places = _pack(doc[x], tags[words.doc[start[x]]], words.place[start[x]])
                    yield pa.RecordBatch.from_pylist([{"part": int(part[x[0]]), "labels": labels, "places": places}], _SPLIT)

    def subtree(rows: pa.Table) -> pa.Table:
        doc, tag, place = _unpack(rows["places"].to_pylist())
        if rows["part"][0].as_py() < groups:
            labels = rows["labels"].to_pylist()
            label = np.concatenate([np.frombuffer(x, np.uint64, len(x) // 10) for x in labels])
            more = np.concatenate([np.frombuffer(x, np.uint16, len(x) // 10, len(x) // 10 * 8) for x in labels])
            first, run = _earliest(label, more, doc)
            cut = doc > first[run]
            doc, tag, place = doc[cut], tag[cut], place[cut]
        order = np.lexsort((place, tag, doc))
        doc, tag, place = doc[order], tag[order], place[order]
        bucket = _bucket(doc, buckets)
        out = [(b, np.flatnonzero(bucket == b)) for b in np.unique(bucket)]
        return pa.table({"bucket": pa.array([int(b) for b, _ in out], pa.int32()), "places": pa.array([_pack(doc[x], tag[x], place[x]) for _, x in out], pa.binary())})

    parts = map_arrow(docs.select("doc_id", "text"), split, "part int, labels binary, places binary")
    return parts.groupBy("part").applyInArrow(subtree, "bucket int, places binary"), buckets


_SPLIT = pa.schema([("part", pa.int32()), ("labels", pa.binary()), ("places", pa.binary())])


def _more_bits(words: Words, window: int, start: np.ndarray) -> np.ndarray:
    """16 further bits of each label, from other products of the words' hashes."""
    more = np.zeros(len(start), np.uint64)
    for j in range(window):
        more = more * np.uint64(0xD6E8FEB86659FD93) + (words.hash[start + j] >> np.uint64(7))
    return (mix(more) >> np.uint64(48)).astype(np.uint16)


def _earliest(label: np.ndarray, more: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id for each distinct label, and which of these each row has."""
    if not len(label):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(label)
    same, differ = np.diff(label[order]) == 0, np.diff(more[order]) != 0
    if (same & differ).any():  # rare enough to sort again
        order = np.lexsort((more, label))
        same, differ = np.diff(label[order]) == 0, np.diff(more[order]) != 0
    new = np.append(True, ~same | differ)
    run = np.empty(len(label), np.int64)
    run[order] = np.cumsum(new) - 1
    return np.minimum.reduceat(doc[order], np.flatnonzero(new)), run


def _bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)


def remove_repeats(docs: DataFrame, window: int = WINDOW, **sizes: int) -> DataFrame:
    """Every document without the words that a ``window``-word passage of an earlier one covers.

    Takes ``(doc_id, text)``; further columns are ignored.  Returns ``doc_id``,
    ``n_words``, ``n_removed``, ``spans`` (the maximal repeats as ``[start, end)``
    word places) and ``kept``, the other words joined by single spaces.
    """
    found, buckets = repeated_windows(docs, window, **sizes)
    ship_package(docs.sparkSession)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_bucket(_ids(rows), buckets)), rows.column("doc_id"), texts.cast(pa.string())], ["bucket", "doc_id", "text"])

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        doc, tag, place = _unpack(found["places"].to_pylist())
        order = np.lexsort((tag, doc))
        doc, tag, place = doc[order], tag[order], place[order]
        texts = texts.cast(pa.schema([("bucket", pa.int32()), ("doc_id", pa.int64()), ("text", pa.large_string())]))
        rows = pa.RecordBatch.from_arrays([pa.concat_arrays([*x.chunks, pa.array([], x.type)]) for x in texts.columns], schema=texts.schema)
        column = rows.column("text")
        own, own_tag = _ids(rows), _tags(column)
        low, high = np.searchsorted(doc, own), np.searchsorted(doc, own, "right")
        out = []
        for i, text in enumerate(column.view(pa.large_binary())):
            words = text.as_py().split()
            starts = place[low[i] : high[i]][tag[low[i] : high[i]] == own_tag[i]]
            gone = covered(starts, window, len(words))
            edge = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
            kept = b" ".join(w for w, x in zip(words, gone.tolist(), strict=True) if not x) if len(edge) else b" ".join(words)
            out.append((len(words), int(gone.sum()), edge.reshape(-1, 2).tolist(), kept.decode()))
        n, removed, spans, kept = zip(*out, strict=True) if out else ((), (), (), ())
        return pa.table({"doc_id": rows.column("doc_id"), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))), "kept": pa.array(kept, pa.string())})

    places = stored(found, "repeats")
    texts = map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), dealt, "bucket int, doc_id long, text string")
    return texts.groupBy("bucket").cogroup(places.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, spans array<array<long>>, kept string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once 13-word passages of earlier ones are cut, with a digest of the kept text."""
    found = remove_repeats(load_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"), "spans")
