"""Sums over the ids that share two dimensions, against adding them up one by one."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from lodestone.operators import matrix


@pytest.fixture(scope="module")
def cells():
    """Made-up cells: most ids have few dimensions, one has all of them, and some lack an id or a dimension."""
    rng = np.random.default_rng(11)
    rows = {(int(u), int(d)) for u, d in zip(rng.integers(0, 60, 300), rng.integers(-20, 20, 300))} | {(99, d) for d in range(-20, 20)}
    return [(u, d, float(rng.integers(1, 6))) for u, d in sorted(rows)] + [(5, None, 2.0), (6, None, 3.0), (None, 4, 1.0), (None, 5, 1.0)]


def expected(cells, ordered):
    by_id, sums = defaultdict(list), defaultdict(lambda: [0.0, 0])
    for u, d, v in cells:
        if u is not None:
            by_id[u].append((d, v))
    for held in by_id.values():
        for a, x in held:
            for b, y in held:
                if not ordered or (a is not None and b is not None and a < b):
                    sums[a, b][0] += x * y
                    sums[a, b][1] += 1
    return {pair: tuple(s) for pair, s in sums.items()}


@pytest.mark.parametrize("ordered", [False, True])
@pytest.mark.parametrize("setting", [{}, {"BLOCK_CELLS": 40}, {"BLOCK_DIMS": 3}, {"max_blocks": 1}])
def test_gram_adds_up_every_pair(spark, monkeypatch, cells, ordered, setting):
    limit = {k: v for k, v in setting.items() if k == "max_blocks"}
    for name in setting.keys() - limit.keys():
        monkeypatch.setattr(matrix, name, setting[name])
    frame = spark.createDataFrame(cells, "u long, d long, v double")
    rows = matrix.gram(frame, "u", "d", "v", ordered, **limit).collect()
    got = {(r.dim_a, r.dim_b): (r.value, r.n) for r in rows}
    assert len(rows) == len(got)
    assert got == expected(cells, ordered)
    counts = matrix.gram(frame, "u", "d", ordered=ordered, **limit).collect()
    assert {(r.dim_a, r.dim_b): r.n for r in counts} == {pair: n for pair, (_, n) in got.items()}


def test_pairs_are_shuffled_as_sums(spark, cells):
    plan = matrix.gram(spark.createDataFrame(cells, "u long, d long, v double"), "u", "d", "v")._jdf.queryExecution().toString()
    assert "Join" not in plan
