"""Benchmark matches equal those of a plain search; documents with matches go."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from lodestone.llm import decontamination
from lodestone.llm.decontamination import benchmark_matches, without_benchmark
from lodestone.llm.words import ALPHANUMERIC, Words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size):
    windows = {}
    for i, text in items:
        ws = words(text)
        n = min(size, len(ws))
        for j in range(len(ws) - n + 1) if n else ():
            windows.setdefault(tuple(ws[j : j + n]), set()).add("" if i is None else str(i))
    out = []
    for i, text in docs:
        ws, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(ws) - n + 1):
                if (key := tuple(ws[j : j + n])) in windows:
                    found |= windows[key]
                    hit |= set(range(j, j + n))
        out.append((str(i), len(ws), len(hit), sorted(found)))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 100])
def test_equals_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    r = random.Random(3)
    text = lambda n, letters="aBcé": "-".join(r.choice(letters) for _ in range(n))
    docs = [(i, text(r.randrange(40), "aBcéxyz")) for i in range(60)] + [(7, None), (8, ""), (None, "a b c"), (9, "c c c"), (9, "c c c")]
    items = [(i, text(r.randrange(12))) for i in range(20)] + [(3, "x y"), (None, "y z x y"), (5, None), (6, "..."), (21, "q r")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(*frames, 5).collect()
    assert sorted((str(f.doc_id), f.n_words, f.n_hit, sorted({m.item_id for m in f.matches})) for f in found) == plain(docs, items, 5)
    assert without_benchmark(*frames, 5).count() == sum(not hit for _, _, hit, _ in plain(docs, items, 5))


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([(1, "x One two, three four y", "keep")], "doc_id long, text string, n_hit string")
    items = spark.createDataFrame([(9, "zero one two three four five")], "item_id long, text string")
    assert [tuple(m) for m in benchmark_matches(docs, items, 3).first().matches] == [("9", 1, 4)]
    empty = items.limit(0)
    assert without_benchmark(docs, empty, 3).collect() == docs.collect()
    assert benchmark_matches(docs.limit(0), items, 3).count() == 0


def test_long_repeated_text_takes_little_memory():
    def block(*texts):
        return decontamination._Block([str(i) for i in range(len(texts))], list(texts), 10)

    text = "again " * 50_000 + "something else " + "again " * 50_000
    words = Words(pa.array([text, "again " * 9], pa.large_string()), ALPHANUMERIC)
    tracemalloc.start()
    found = decontamination._matches(block("again " * 2_000, "once " + "again " * 2_000), words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {0: [("0", 0, 50_000), ("0", 50_002, 50_000), ("1", 0, 50_000), ("1", 50_002, 50_000)]}
    assert peak < 200_000_000
