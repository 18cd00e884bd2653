"""Score texts for toxicity after undoing obfuscation.

Writers hide words from filters by look-alike symbols (``1d10t``), spacing
(``i d i o t``, ``i.d.i.o.t``) and repetition (``idiooot``, ``iddiot``).  A word with
a doubled letter, or a look-alike beside a letter, becomes a lattice of what each
symbol may stand for, and Viterbi decoding finds the most likely letters under a
character language model, with a price for every change.  The model counts runs
of four letters over the whole corpus.  As it leans to short words, such a word is
also read letter by letter, which keeps the doubled letters of ``hell`` and ``a$$``.

The classifier reads the restored text.  Its features are words and their first
four to six letters, which catch stems with changing endings.  It is fitted on
at most ``SAMPLE`` labelled documents: step by step it takes the feature that
explains most of the toxic documents not explained so far and hardly occurs in
clean ones.  A text's score combines the markers found in it.

* A null, empty or clean text scores the share of toxic documents left without a marker.
* Without toxic examples every score is 0.
* Rows without a label, and labels without a text, teach nothing.
* Tokens of any length are decoded, in time that grows with their length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from os.path import commonprefix
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.words import map_arrow, mix, pieces
from lodestone.session import load_table

SAMPLE = 20_000
REMEMBERED = 1_000_000
THRESHOLD = 0.7

#: Letters that a symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
_SYMBOL = "[" + re.escape("".join(LOOKALIKES)) + "]"
_JUNK = re.compile(r"([^\w\s])\1\1+")
_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(rf"([a-z])\1|[a-z]{_SYMBOL}|{_SYMBOL}[a-z]|(?<![^\W_])(?:(?:[a-z]|{_SYMBOL})[.\-_*~ ]{{1,2}}){{2}}(?:[a-z]|{_SYMBOL})(?![^\W_])")
_STRETCHED = re.compile(r"([a-z])\1\1+")
#: Each symbol as a letter, once for each letter that 1 and | may be.
_LETTERS = [str.maketrans({s: x[k % len(x)] for s, x in LOOKALIKES.items()}) for k in range(2)]
_CHANGE, _DROP = 1.0, 0.5  # prices, in the model's negative logarithms

_SIZE = 28  # a gap, a-z, any other letter
_CODES = np.zeros(256, np.int64)
_CODES[97:123] = np.arange(1, 27)
_CODES[65:91] = np.arange(1, 27)
_CODES[128:] = 27


def letter_model(docs: DataFrame) -> np.ndarray:
    """The price of each letter after the three before it, from all texts; 28**4 numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(_SIZE**4, np.int64)
        for _, texts in pieces(batches):
            c = _CODES[np.frombuffer("\n".join(["", *texts.to_pylist(), ""]).encode(), np.uint8)]
            c = np.concatenate([[0, 0], c[np.append(True, (c[1:] > 0) | (c[:-1] > 0))]])
            found += np.bincount(((c[:-3] * _SIZE + c[1:-2]) * _SIZE + c[2:-1]) * _SIZE + c[3:], minlength=_SIZE**4)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["run", "n"])

    n = np.zeros(_SIZE**4)
    for r in map_arrow(docs.select("text"), count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toLocalIterator():
        n[r.run] = r.n
    chance = np.full((1, _SIZE), 1 / _SIZE)
    for order in range(1, 5):  # each order leans on the one below where it has seen little
        seen = n.reshape(-1, _SIZE ** (order - 1), _SIZE).sum(axis=0)
        chance = (seen + 3 * np.tile(chance, (len(seen) // len(chance), 1))) / (seen.sum(axis=1, keepdims=True) + 3)
    return -np.log(chance).astype(np.float32).ravel()


def _lattice(token: str) -> Iterator[list[tuple[str, float]]]:
    """For each run of a symbol, what it may stand for and at which price."""
    for run in re.finditer(r"(.)\1*", token, re.DOTALL):
        symbol, n = run[1], len(run[0])
        if "a" <= symbol <= "z":
            yield [(symbol * min(n, 2), 0.0 if n <= 2 else _DROP), *([(symbol, _DROP)] if n > 1 else [])]
        elif symbol in LOOKALIKES:
            yield [(" ", 0.0), *((x * k, _CHANGE * k) for x in LOOKALIKES[symbol] for k in range(1, min(n, 2) + 1))]
        elif symbol in ".-_*~ ":
            yield [(" ", 0.0), ("", _DROP)]
        else:
            yield [(symbol, 0.0)]


def restore(token: str, price: np.ndarray) -> str:
    """The most likely letters behind a lower-case token."""
    paths = {0: (0.0, "")}  # by the last three letters
    done = []
    for k, options in enumerate(chain(_lattice(token), [[(" ", 0.0)]]), 1):
        following: dict[int, tuple[float, str]] = {}
        for last, (cost, text) in paths.items():
            for letters, extra in options:
                at, total = last, cost + extra
                for x in letters:
                    code = int(_CODES[ord(x)]) if x < "\x80" else 27
                    if code or at % _SIZE:  # gaps in a row count as one
                        run = at * _SIZE + code
                        total += float(price[run])
                        at = run % _SIZE**3
                if at not in following or total < following[at][0]:
                    following[at] = (total, text + letters)
        paths = following
        if k % 64 == 0:  # what all paths agree on is settled
            done.append(commonprefix([text for _, text in paths.values()]))
            paths = {at: (cost, text[len(done[-1]) :]) for at, (cost, text) in paths.items()}
    return "".join([*done, min(paths.values())[1]]).strip()


def _features(text: str) -> Iterator[int]:
    """Hashes of the words and word beginnings; the last two bits tell how general they are."""
    import xxhash

    for word in _WORD.findall(text):
        if len(word) > 2:
            yield xxhash.xxh64_intdigest(word.encode()) >> 1 & ~3
            for n in (4, 5, 6):
                if len(word) > n:
                    yield xxhash.xxh64_intdigest(word[:n].encode(), 1) >> 1 & ~3 | 7 - n


def _read(token: str, price: np.ndarray) -> str:
    """What a lower-case token may say."""
    if not _OBFUSCATED.search(token):
        return token
    readings = {restore(_JUNK.sub(" ", token).strip(), price)}
    readings.update(_STRETCHED.sub(r"\1\1", token.translate(letters)) for letters in _LETTERS)
    return " ".join(sorted(readings))


class _Reader:
    """What ``read`` makes of the tokens of texts, each distinct one worked out once per piece."""

    def __init__(self, texts: pa.LargeStringArray, read: Callable[[str], Any]):
        split = pc.ascii_split_whitespace(pc.utf8_lower(texts))
        tokens, size = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
        self.doc, coded = np.repeat(np.arange(len(texts)), size), tokens.dictionary_encode()
        self.code, self.tokens = coded.indices.to_numpy(), [read(t) for t in coded.dictionary.to_pylist()]
        # Letters one by one stand in several tokens; each such row of them is a further token.
        single = (pc.utf8_length(tokens).to_numpy(zero_copy_only=False) == 1) & (pc.binary_length(tokens).to_numpy(zero_copy_only=False) == 1)
        edge = np.flatnonzero(np.diff(np.concatenate([[False], single, [False]]).astype(np.int8)))
        doc, code = [], []
        for a, b in edge.reshape(-1, 2).tolist():
            for part in np.split(np.arange(a, b), np.flatnonzero(np.diff(self.doc[a:b])) + 1):
                if len(part) >= 3:
                    doc.append(self.doc[part[0]])
                    code.append(len(self.tokens))
                    self.tokens.append(read(" ".join(tokens.take(pa.array(part)).to_pylist())))
        self.doc, self.code = np.append(self.doc, doc).astype(np.int64), np.append(self.code, code).astype(np.int64)


class Classifier(NamedTuple):
    """What scoring needs: letter prices, each marker's chance of a toxic text, and that of a text without any."""

    price: np.ndarray
    markers: dict[int, float]
    base: float
    known: dict[str, float]  # chances of short tokens that this worker has met before

    def chance(self, token: str) -> float:
        """The chance that a text is toxic because of a lower-case token."""
        found = self.known.get(token)
        if found is None:
            found = max((self.markers.get(f, 0.0) for f in _features(_read(token, self.price))), default=0.0)
            if len(token) < 50:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[token] = found
        return found

    def scores(self, texts: pa.LargeStringArray) -> np.ndarray:
        """The chance, 0 to 1, that each text is toxic."""
        clean = np.full(len(texts), 1 - self.base)
        if self.markers:
            reader = _Reader(texts, self.chance)
            chance = np.array(reader.tokens, float)
            hit = np.flatnonzero(chance[reader.code])
            pairs = np.unique(reader.doc[hit] * len(chance) + reader.code[hit])
            np.multiply.at(clean, pairs // len(chance), 1 - chance[pairs % len(chance)])
        return 1 - clean


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Fit a classifier on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    The language model is counted over all documents; of the labels, the
    ``sample`` rows with the smallest id hashes are used.
    """
    price = letter_model(docs)
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    shared = docs.sparkSession.sparkContext.broadcast(price)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, piece in pieces(batches):
            reader = _Reader(piece, lambda token: np.fromiter(_features(_read(token, shared.value)), np.int64))
            found = reader.tokens
            order = np.argsort(reader.doc, kind="stable")
            ends = np.searchsorted(reader.doc[order], np.arange(1, len(piece)))
            each = [np.unique(np.concatenate([found[c] for c in set(codes.tolist())] or [np.zeros(0, np.int64)])) for codes in np.split(reader.code[order], ends)]
            yield pa.RecordBatch.from_arrays([rows.column("toxic").cast(pa.int32()), pa.array(each, pa.list_(pa.int64()))], ["toxic", "features"])

    toxic = [np.array(r.features, np.int64) for r in map_arrow(texts.where("toxic = 1").distinct(), read, "toxic int, features array<long>").toLocalIterator()]
    toxic = _without_copies(toxic)
    names, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *toxic]), return_counts=True)
    names = names[counts >= 3]
    candidates = docs.sparkSession.sparkContext.broadcast(names)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(len(candidates.value) + 1, np.int64), 0
        for batch in read(batches):
            own = batch.column("features").flatten().to_numpy()
            found += np.bincount(np.searchsorted(candidates.value, own[np.isin(own, candidates.value)]), minlength=len(found))
            n += len(batch)
        found[-1] = n
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["feature", "n"])

    occurs = np.zeros(len(names) + 1, np.int64)
    for r in map_arrow(texts.where("toxic = 0").distinct(), clean, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toLocalIterator():
        occurs[r.feature] = r.n
    return Classifier(price, *choose_markers(toxic, names, occurs[:-1], int(occurs[-1])), {})


def _without_copies(found: list[np.ndarray]) -> list[np.ndarray]:
    """One feature set of each group of near copies, whose rare words would else pass for markers."""
    marks = np.array([[mix(f.view(np.uint64) ^ np.uint64(seed)).min() for seed in range(16)] for f in found if len(f)], np.uint64).reshape(-1, 16)
    kept: list[int] = []
    for i in range(len(marks)):
        if not ((marks[kept] == marks[i]).sum(axis=1) >= 8).any():
            kept.append(i)
    full = [f for f in found if len(f)]
    return [full[i] for i in kept]


def choose_markers(toxic: list[np.ndarray], names: np.ndarray, clean: np.ndarray, n_clean: int) -> tuple[dict[int, float], float]:
    """The features that explain the toxic documents, each with its chance, and the chance without any.

    One feature in ten million is taken to be a marker beforehand, and a marker's
    documents to be toxic in 97 of 100 cases; chance alone must explain the
    counts less well than that.  Word beginnings are only taken where they
    explain documents that no other marker does; of features that explain about
    as much, the most specific is taken.
    """
    if not toxic:
        return {}, 0.0
    rate = min(0.5, len(toxic) / (len(toxic) + n_clean))
    within = [np.flatnonzero(np.isin(names, t, assume_unique=True)) for t in toxic]
    left = np.bincount(np.concatenate([np.zeros(0, np.int64), *within]), minlength=len(names))
    total, open_, markers = left.copy(), set(range(len(toxic))), {}
    evidence = np.log(1e-7) + total * np.log(0.97 / rate) + clean * np.log(0.03 / (1 - rate))
    while len(good := np.flatnonzero((evidence > 0) & (left >= 3))):
        near = good[left[good] >= 0.9 * left[good].max()]
        best = near[np.lexsort((-left[near], names[near] & 3))[0]]
        markers[int(names[best])] = float((total[best] + rate) / (total[best] + clean[best] + 1))
        for k in [k for k in open_ if (within[k] == best).any()]:
            open_.remove(k)
            left[within[k]] -= 1
    for k in np.flatnonzero((evidence > 0) & (names & 3 == 0)):
        markers[int(names[k])] = float((total[k] + rate) / (total[k] + clean[k] + 1))
    return markers, len(open_) / (len(toxic) + n_clean + 1)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(shared.value.scores(texts))], ["doc_id", "score"])

    return map_arrow(docs.select("doc_id", "text"), judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            yield rows.filter(pa.array(shared.value.scores(texts) < threshold))

    return map_arrow(docs, keep, docs.schema)


def held_out(doc_id: Column | str) -> Column:
    """A third of the ids, by checksum, whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned(spark: SparkSession, data_dir: str, docs: DataFrame) -> Classifier:
    """A classifier for ``docs`` from the stored labels that aren't held out."""
    return fit(docs, load_table(spark, data_dir, "labels").where(~held_out("doc_id")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it reaches 0.7."""
    docs = load_table(spark, data_dir, "documents")
    found = score(docs, learned(spark, data_dir, docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
