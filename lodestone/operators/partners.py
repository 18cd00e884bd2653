"""Best partners of each row among two blocks of sets or vectors.

Blocks are cut into tiles of ``TILE_ROWS`` rows in ascending order of id, and each
pair of tiles is scored as one matrix.  Of every row only the ``k`` best partners so
far are held, so memory is bounded by the blocks and one matrix, however many pairs
they have.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

TILE_ROWS = 1024
# Rows of a block at most, and blocks that rows are dealt over before blocks grow beyond a tile.
BLOCK_ROWS = 1 << 15
BLOCKS = 24
# Items multiplied at once as columns of binary matrices.
SLICE_ITEMS = 4096
# An item that more than one pair in so many shares is multiplied; pairs of rarer items are counted one by one.
PAIRS_PER_PRODUCT = 256
# Pairs of rows counted at once for rare items.
COUNTED_PAIRS = 1 << 22


def block_size(rows: int) -> int:
    """Rows of a block where every two blocks meet: enough blocks to share the work, few copies of each row."""
    return min(BLOCK_ROWS, max(TILE_ROWS, -(-rows // BLOCKS)))


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start … start + count − 1``, one after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class SetTile:
    """Some rows' sets of distinct items, inverted: for each item the rows that hold it, with their weights if there are any."""

    def __init__(self, ids: np.ndarray, sets: Sequence[np.ndarray], weights: np.ndarray | None = None):
        self.ids = ids
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        flat = np.concatenate([np.zeros(0, np.int64), *sets])
        order = np.argsort(flat, kind="stable")
        self.rows = np.repeat(np.arange(len(ids)), self.sizes)[order]
        self.weights = None if weights is None else weights[order]
        self.items, self.starts, self.counts = np.unique(flat[order], return_index=True, return_counts=True)

    def columns(self, items: np.ndarray) -> np.ndarray:
        """Row × item matrix of the items at these positions, binary unless they have weights."""
        held = np.zeros((len(self.ids), len(items)), np.float32 if self.weights is None else np.float64)
        counts = self.counts[items]
        at = _spans(self.starts[items], counts)
        held[self.rows[at], np.repeat(np.arange(len(items)), counts)] = 1 if self.weights is None else self.weights[at]
        return held


def common_items(left: SetTile, right: SetTile, slice_items: int = SLICE_ITEMS) -> np.ndarray:
    """Number of items that each left row shares with each right row, or the sum of their weights' products."""
    shape = len(left.ids), len(right.ids)
    common = np.zeros(shape)
    _, l, r = np.intersect1d(left.items, right.items, assume_unique=True, return_indices=True)
    frequent = left.counts[l] * right.counts[r] * PAIRS_PER_PRODUCT > shape[0] * shape[1]
    for at in range(0, np.count_nonzero(frequent), slice_items):
        part = slice(at, at + slice_items)
        common += left.columns(l[frequent][part]) @ right.columns(r[frequent][part]).T
    l, r = l[~frequent], r[~frequent]
    held = _spans(left.starts[l], left.counts[l])
    holders = left.rows[held] * shape[1]
    starts, counts = (np.repeat(of[r], left.counts[l]) for of in (right.starts, right.counts))
    ends = np.cumsum(counts)
    at = 0
    while at < len(holders):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + COUNTED_PAIRS)))
        met = _spans(starts[at:to], counts[at:to])
        cells = np.repeat(holders[at:to], counts[at:to]) + right.rows[met]
        products = None if left.weights is None else np.repeat(left.weights[held[at:to]], counts[at:to]) * right.weights[met]
        common += np.bincount(cells, products, common.size).reshape(shape)
        at = to
    return common


def jaccard(left: SetTile, right: SetTile, slice_items: int = SLICE_ITEMS) -> np.ndarray:
    """Jaccard similarity of each left set with each right set, none of them empty."""
    common = common_items(left, right, slice_items)
    return common / (left.sizes[:, None] + right.sizes - common)


class VectorTile:
    """Some rows' dense vectors."""

    def __init__(self, ids: np.ndarray, vectors: Sequence[np.ndarray]):
        self.ids, self.vectors = ids, np.vstack(vectors)


def dot(left: VectorTile, right: VectorTile) -> np.ndarray:
    """Dot product of each left vector with each right vector."""
    return left.vectors @ right.vectors.T


class _Best:
    """The ``k`` best partners so far of a tile's rows, best first."""

    def __init__(self, ids: np.ndarray, k: int):
        self.own = ids
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.zeros((len(ids), k), np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray, decimals: int | None) -> None:
        """Take the better ones of partners whose ids are above all that were offered before.

        A tie therefore never displaces a partner that is held.
        """
        k = self.scores.shape[1]
        least = self.scores[:, -1:]
        better = scores > (least if decimals is None else least - 10.0**-decimals)
        if scores.shape[1] > k and np.count_nonzero(better) > 4 * k * len(scores):
            scores = scores if decimals is None else np.round(scores, decimals)
            least = np.partition(scores, -k, axis=1)[:, -k, None]
            ties = scores == least
            better &= (scores > least) | (ties & (np.cumsum(ties, axis=1, dtype=np.int32) <= k))
        row, column = np.nonzero(better)
        if not len(row):
            return
        found = scores[row, column] if decimals is None else np.round(scores[row, column], decimals)
        order = np.lexsort((-found, row))
        row, column, found = row[order], column[order], found[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top = rank < k
        new_scores, new_ids = np.full(self.scores.shape, -np.inf), np.zeros(self.ids.shape, np.int64)
        new_scores[row[top], rank[top]], new_ids[row[top], rank[top]] = found[top], ids[column[top]]
        both = np.hstack([self.scores, new_scores])
        order = np.argsort(-both, axis=1, kind="stable")[:, :k]
        self.scores = np.take_along_axis(both, order, axis=1)
        self.ids = np.take_along_axis(np.hstack([self.ids, new_ids]), order, axis=1)


def tiles(make: Callable, ids: np.ndarray, values: np.ndarray) -> list:
    """Tiles ``make(ids, values)`` of the rows in ascending order of id."""
    order = np.argsort(ids, kind="stable")
    cuts = [order[at : at + TILE_ROWS] for at in range(0, len(order), TILE_ROWS)]
    return [make(ids[cut], values[cut]) for cut in cuts]


def best_partners(left: list, right: list | None, score: Callable, k: int, decimals: int | None = None) -> tuple[np.ndarray, ...]:
    """Arrays of id, partner's id and score: each row's ``k`` best partners in the other block.

    Without ``right``, partners are the other rows of ``left``.  Scores are rounded
    to ``decimals`` if given; ties go to the smaller id, and -inf marks pairs that
    don't count.
    """
    best = [_Best(tile.ids, k) for tile in left]
    others = best if right is None else [_Best(tile.ids, k) for tile in right]
    for i, a in enumerate(left):
        for j, b in enumerate(left if right is None else right):
            if right is None and j < i:
                continue
            scores = score(a, b)
            if right is None and b.ids[0] <= a.ids[-1]:
                scores[a.ids[:, None] == b.ids] = -np.inf
            best[i].offer(b.ids, scores, decimals)
            if right is not None or i != j:
                others[j].offer(a.ids, scores.T, decimals)
    held = best if right is None else best + others
    own = np.concatenate([np.zeros(0, np.int64), *(np.repeat(h.own, k) for h in held)])
    ids = np.concatenate([np.zeros(0, np.int64), *(h.ids.ravel() for h in held)])
    scores = np.concatenate([np.zeros(0), *(h.scores.ravel() for h in held)])
    real = scores > -np.inf
    return own[real], ids[real], scores[real]
