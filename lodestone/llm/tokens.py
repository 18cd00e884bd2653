"""Count tokens without encoding every text.

A SentencePiece model that never joins a word's last character with the space
after it encodes every pre-token, a word with the spaces before it, on its
own.  ``whole_tokens`` proves once, before any text is read, which vocabulary
strings encode alone as one token.  A pre-token among them counts as one; of
the others, each piece of text has every distinct one merged once.

* Counts are those of the library without begin or end tokens.
* A null text counts as empty; an empty text has no tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.words import map_arrow, pieces
from lodestone.session import load_table

SPACE = "▁"  # how the vocabulary writes a space
LIMIT = 4096


def whole_tokens(model: bytes) -> list[str]:
    """The words that, after one space, encode as exactly one token.

    Raises ``ValueError`` for a model whose pre-tokens don't encode on their own.
    """
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    if any(SPACE in v.lstrip(SPACE) for v in vocabulary) or encoder.encode("a  b ", out_type=str)[0][0] != SPACE:
        raise ValueError("this model joins words, or changes white space")
    words = [v[1:] for v in vocabulary if v[0] == SPACE and v[1:] and SPACE not in v[1:]]
    return [w for w, ids in zip(words, encoder.encode(words), strict=True) if len(ids) == 1]


class _Counter:
    def __init__(self, model: bytes, whole: list[str]):
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = pa.array(whole, pa.large_string())

    def _merge(self, tokens: list[str]) -> np.ndarray:
        """Tokens of each pre-token, given without the space that the encoder puts first."""
        return np.array([len(ids) for ids in self.encoder.encode(tokens, num_threads=1)], np.int64)

    def count(self, texts: pa.LargeStringArray) -> np.ndarray:
        """The number of tokens of every text."""
        split = pc.split_pattern(pc.replace_substring(texts, SPACE, " "), " ")
        words, size = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(texts)), size)
        full = np.flatnonzero(pc.binary_length(words).to_numpy(zero_copy_only=False))
        first = (np.cumsum(size) - size)[text[full]]
        before = np.append(-1, full[:-1]) if len(full) else full
        spaces = full - np.maximum(before + 1, first)  # beyond the one before every word
        total = np.zeros(len(texts), np.int64)

        plain = words.take(pa.array(full[spaces == 0])).dictionary_encode()
        each = np.ones(len(plain.dictionary), np.int64)
        rest = np.flatnonzero(pc.is_null(pc.index_in(plain.dictionary, value_set=self.whole)).to_numpy(zero_copy_only=False))
        each[rest] = self._merge(plain.dictionary.take(pa.array(rest)).to_pylist())
        np.add.at(total, text[full[spaces == 0]], each[plain.indices.to_numpy()])

        spaced = full[spaces > 0]
        after = [" " * n + w for n, w in zip(spaces[spaces > 0].tolist(), words.take(pa.array(spaced)).to_pylist(), strict=True)]
        np.add.at(total, text[spaced], self._merge(after))

        last = np.full(len(texts), -1)
        np.maximum.at(last, text[full], full)
        end = np.cumsum(size)
        left = end - np.maximum(last + 1, end - size)  # spaces after the last word
        left[pc.binary_length(texts).to_numpy(zero_copy_only=False) == 0] = 0
        lengths, at = np.unique(left, return_inverse=True)
        return total + np.array([min(n, 1) if n < 2 else len(self.encoder.encode(" " * (n - 1))) for n in lengths.tolist()], np.int64)[at]


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document's whole text under the model in ``model_path``."""
    with open(model_path, "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, whole_tokens(model)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(*shared.value)
        for rows, texts in pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pc.binary_length(texts), pa.array(counter.count(texts))], ["doc_id", "n_bytes", "n_tokens"]
            )

    return map_arrow(docs.select("doc_id", "text"), count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 4,096.

    ``tokenizers`` is the folder of ``piece_bpe_32k.model``, by default the one that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(load_table(spark, data_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > LIMIT)
