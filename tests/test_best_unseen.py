"""The best unseen items of many users, found in bounded memory."""

import tracemalloc

import numpy as np
import pytest

from lodestone.plans.factorization_jobs import best_unseen


def model(users: int, items: int, seed: int = 3):
    rng = np.random.default_rng(seed)
    u, v = rng.normal(size=(users, 4)), rng.normal(size=(items, 4)) * rng.exponential(size=(items, 1))
    v[items // 2 :: 7] = v[0]  # equal items tie
    ids = rng.permutation(items * 3)[:items].astype(np.int64)
    norms = np.sqrt((v * v).sum(axis=1))
    order = np.lexsort((ids, -norms))
    seen = [None if i % 5 == 0 else np.sort(rng.choice(items * 3, min(40, items), replace=False)) for i in range(users)]
    return u, seen, v[order], ids[order], norms[order]


@pytest.mark.parametrize("decimals", [None, 2])
@pytest.mark.parametrize("items", [4, 5000])
def test_same_as_all_scores(items, decimals):
    u, seen, v, ids, norms = model(300, items)
    row, item, score = best_unseen(u, seen, v, ids, norms, 10, decimals)
    for i in range(len(u)):
        scores = sum(u[i, p] * v[:, p] for p in range(4))
        scores = scores if decimals is None else np.round(scores, decimals)
        free = np.flatnonzero(~np.isin(ids, [] if seen[i] is None else seen[i]))
        best = free[np.lexsort((ids[free], -scores[free]))][:10]
        assert item[row == i].tolist() == ids[best].tolist()
        assert score[row == i].tolist() == scores[best].tolist()


def test_memory_does_not_grow_with_users_times_items():
    args = model(2000, 20000)
    tracemalloc.start()
    best_unseen(*args, 10, None)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6  # all scores take 320 MB
