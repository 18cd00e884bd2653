"""Cuts are minimax and shards keep equal texts together."""

import random
from collections import defaultdict
from functools import lru_cache

import pytest

from lodestone.llm import sharding
from lodestone.llm.sharding import assign_shards, assign_slots, minimax_cuts


def smallest_largest(sizes, shards):
    @lru_cache(None)
    def best(start, left):
        if left == 1:
            return sum(sizes[start:])
        return min(max(sum(sizes[start:cut]), best(cut, left - 1)) for cut in range(start, len(sizes) + 1))

    return best(0, shards)


def test_largest_shard_is_as_small_as_possible():
    r = random.Random(6)
    for _ in range(200):
        sizes = tuple(r.choice([0, 1, 2, 5, 30]) for _ in range(r.randrange(1, 12)))
        shards = r.randrange(1, 5)
        cuts = minimax_cuts(list(sizes), shards)
        assert len(cuts) == shards
        assert cuts == sorted(cuts)
        assert cuts[-1] == len(sizes)
        assert max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts, strict=False)) == smallest_largest(sizes, shards)


@pytest.mark.parametrize("cell_rows", [sharding.CELL_ROWS, 20])
def test_shards_and_slots(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(sharding, "CELL_ROWS", cell_rows)
    r = random.Random(7)
    rows = [(i, f"text {r.randrange(400)} " * r.randrange(1, 4), "s") for i in range(900)]
    rows += [(None, None, "s"), (1000, None, None), (1001, "", "s"), (1002, "", "s"), (5, "é" * 9, "s"), (5, "é" * 9, "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = assign_slots(df, 6).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for f in found:
        slots[f.shard].append(f.slot)
        sizes[f.shard] += f.size
    assert sum(sizes.values()) == sum(len((t or "").encode()) + 8 for _, t, _ in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    by_text = defaultdict(set)
    for row in assign_shards(df, 6).collect():
        by_text[row.text].add(row.shard)
    assert all(len(s) == 1 for s in by_text.values())


def test_no_rows_and_one_hot_text(spark):
    df = spark.createDataFrame([(i, "same", "") for i in range(50)] + [(99, "other", "")], "doc_id long, text string, slot string")
    assert assign_slots(df.limit(0), 4).count() == 0
    assert len({(f.shard, f.slot) for f in assign_slots(df, 4).collect()}) == 51
