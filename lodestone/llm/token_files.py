"""Write a corpus as compressed files of token ids, and read it back.

``write_token_files`` turns every whole text into ids, ends it with an end id,
and writes the ids in ascending order of documents.  Files are Parquet with one
row a block: the documents of the block with their lengths, and their ids as coded
by ``range_coder``.  Blocks hold whole documents and are coded on their own, so any
of them can be read or lost without the others.

The tokenizer drops white space, so that a word has the same ids wherever it stands.
Texts are therefore split into words, and words into the parts within which tokens are
merged; only parts not met before are encoded.

* A null text counts as empty; an empty text has only its end id.
* Documents follow one another by id, null first; repeated ids by text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm import range_coder
from lodestone.llm.words import map_arrow, pieces
from lodestone.operators.joins import broadcast_if_small
from lodestone.operators.ordering import total_before
from lodestone.session import load_table, work_dir

END_ID = 2
BLOCK_IDS = 1 << 20
TEXT_BYTES = 16_000_000
#: Parts of words whose ids an encoder remembers before it starts anew.
REMEMBERED = 1_000_000
_TOGETHER = 5_000  # parts that the tokenizer gets as one text

# Latin words, which are known to stay as they are but for their case, and where they fall into parts.
_LATIN = "^[!-~À-ÖØ-öø-ÿ]*$"
_BREAKS = "('s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^a-zß-öø-ÿ0-9]+)"


class Encoder:
    """Encodes texts as the tokenizers library does, without added special tokens.

    The tokenizer must drop white space and mark the ends of words with ``</w>``.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole, self.plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        vocabulary = self.whole.get_vocab()
        self.size = max(vocabulary.values()) + 1
        if self.whole.encode(" a \n b ", add_special_tokens=False).tokens != ["a</w>", "b</w>"]:
            raise ValueError("this tokenizer keeps white space, or doesn't mark the ends of words")
        self.ends = np.zeros(self.size, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        # For parts of Latin words the slow steps before merging have nothing left to do.
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends_at = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _is_latin(self, words: pa.LargeStringArray) -> pa.BooleanArray:
        latin = pc.match_substring_regex(words, _LATIN)
        for special in self.special:
            latin = pc.and_not(latin, pc.match_substring(words, special))
        return latin

    def _learn(self, parts: pa.LargeStringArray) -> None:
        """Encode parts of words that are not known yet."""
        latin = self._is_latin(parts)
        plain, other = parts.filter(latin), parts.filter(pc.invert(latin))
        texts = [" ".join(plain.slice(i, _TOGETHER).to_pylist()) for i in range(0, len(plain), _TOGETHER)]
        found = [np.array(e.ids, np.uint32) for e in self.plain.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        rest = [np.array(e.ids, np.uint32) for e in self.whole.encode_batch_fast(other.to_pylist(), add_special_tokens=False)]
        ends = np.concatenate([np.flatnonzero(self.ends[ids]) + 1, len(ids) + np.cumsum([len(r) for r in rest], dtype=np.int64)])
        self.known = pa.concat_arrays([self.known, plain, other])
        self.ends_at = np.append(self.ends_at, len(self.ids) + ends)
        self.ids = np.concatenate([self.ids, ids, *rest])

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by the end id, and how many each text has with it."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        broken = pc.replace_substring_regex(pc.utf8_lower(words.dictionary), _BREAKS, r" \1 ")
        parts = pc.ascii_split_whitespace(pc.if_else(self._is_latin(words.dictionary), broken, words.dictionary))
        coded = parts.flatten().dictionary_encode()  # with the empty parts around white space
        if len(self.known) > REMEMBERED:
            self._forget()
        self._learn(coded.dictionary.filter(pc.invert(pc.is_in(coded.dictionary, value_set=pa.concat_arrays([self.known, pa.array([""], pa.large_string())])))))

        ids = pa.LargeListArray.from_arrays(self.ends_at, self.ids)  # none for an empty part, whose place is null
        found = ids.take(pc.index_in(coded.dictionary, value_set=self.known).take(coded.indices))
        word_ends = np.append(0, np.cumsum(_sizes(found)))[np.append(0, np.cumsum(_sizes(parts)))]
        each = pa.LargeListArray.from_arrays(word_ends, found.flatten()).take(words.indices)
        ends = np.append(0, np.cumsum(_sizes(each)))[np.cumsum(_sizes(split))]
        return np.insert(each.flatten().to_numpy(), ends, END_ID), np.diff(ends, prepend=0) + 1


def _sizes(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)


@cache
def _encoder(definition: str) -> Encoder:
    """One encoder a worker, which remembers words from task to task."""
    return Encoder(definition)


def write_token_files(docs: DataFrame, tokenizer_path: str, out_dir: str) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) to the new folder ``out_dir``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        names: list[pa.Array] = []
        lengths, ids, held = [], [], 0

        def block() -> pa.RecordBatch:
            docs, sizes = pa.concat_arrays(names), pa.array(np.concatenate(lengths))
            data = range_coder.encode(np.concatenate(ids), encoder.size)
            columns = [pa.ListArray.from_arrays([0, len(docs)], docs), pa.ListArray.from_arrays([0, len(docs)], sizes)]
            return pa.RecordBatch.from_arrays([*columns, pa.array([held]), pa.array([data], pa.binary())], ["docs", "lengths", "n_ids", "data"])

        for rows, texts in pieces(batches, limit=TEXT_BYTES):
            flat, sizes = encoder.encode(texts)
            ends, start = np.cumsum(sizes), 0
            while start < len(sizes):
                before = ends[start - 1] if start else 0
                stop = max(start + 1 if not held else start, int(np.searchsorted(ends, before + BLOCK_IDS - held, "right")))
                names.append(rows.column("doc_id").slice(start, stop - start))
                lengths.append(sizes[start:stop])
                ids.append(flat[before : ends[stop - 1] if stop else 0])
                held += len(ids[-1])
                if stop < len(sizes):
                    yield block()
                    names, lengths, ids, held = [], [], [], 0
                start = stop
        if names:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"docs array<{id_type}>, lengths array<bigint>, n_ids bigint, data binary"
    coded = map_arrow(ordered, blocks, schema).withColumn("block", F.monotonically_increasing_id())
    coded.write.option("compression", "none").parquet(out_dir)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in the token files of ``path``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit numbers.  A damaged block is an error.
    """
    blocks = spark.read.parquet(path)
    starts = total_before(blocks.select("block", "n_ids"), "block", "n_ids", "before").drop("n_ids")
    id_type = blocks.schema["docs"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                n = row.column("lengths").flatten()
                ids = range_coder.decode(row.column("data")[0].as_py())
                ends = np.append(0, np.cumsum(n.to_numpy()))
                if ends[-1] != len(ids):
                    raise ValueError("the lengths of a block's documents don't sum to its ids")
                texts = pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
                starts = pa.array(row.column("before")[0].as_py() + ends[:-1])
                yield pa.RecordBatch.from_arrays([row.column("docs").flatten(), starts, n, texts.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(broadcast_if_small(starts), "block")
    return map_arrow(placed, documents, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report what is read back: start, length and CRC-32 of each one's ids.

    ``tokenizers`` is the folder of ``word_bpe_49k.json``, by default the one that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = out_dir or work_dir(spark, "token_files")
    write_token_files(load_table(spark, data_dir, "documents"), path, out)
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
