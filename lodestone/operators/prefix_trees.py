"""Prefix trees that count itemsets within one task.

``CandidateTree`` holds itemsets that are to be counted and is walked once per basket.
``BasketTree`` holds baskets and grows every frequent itemset from them (FP-growth).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator


class CandidateTree:
    """Candidates by their groups and ascending items."""

    def __init__(self, candidates: Iterable[tuple[object, list]]):
        self.candidates = list(candidates)
        self.roots: dict = {}
        for number, (group, itemset) in enumerate(self.candidates):
            children = self.roots.setdefault(group, {})
            for item in itemset:
                node = children.setdefault(item, [None, {}])
                children = node[1]
            node[0] = number

    def count(self, group: object, items: list, found: Counter) -> None:
        """Add one to ``found`` for each candidate that a basket with ascending ``items`` holds."""
        waiting = [(self.roots.get(group, {}), 0)]
        while waiting:
            children, start = waiting.pop()
            for i in range(start, len(items) if children else 0):
                node = children.get(items[i])
                if node:
                    if node[0] is not None:
                        found[node[0]] += 1
                    waiting.append((node[1], i + 1))


class BasketTree:
    """Baskets as paths from the root, the most frequent item first; equal beginnings share their nodes."""

    def __init__(self, paths: Iterable[tuple[list, int]]):
        self.item, self.parent, self.count = [None], [0], [0]
        self.nodes: dict = defaultdict(list)  # by item
        children: dict = {}
        for path, n in paths:
            at = 0
            for item in path:
                below = children.get((at, item))
                if below is None:
                    below = children[at, item] = len(self.item)
                    self.item.append(item)
                    self.parent.append(at)
                    self.count.append(0)
                    self.nodes[item].append(below)
                at = below
                self.count[at] += n

    def _above(self, item: object, least: int) -> BasketTree:
        """The conditional tree of ``item``: what stands above it in at least ``least`` baskets with it."""
        paths, support = [], Counter()
        for node in self.nodes[item]:
            path, n, at = [], self.count[node], self.parent[node]
            while at:
                path.append(self.item[at])
                at = self.parent[at]
            paths.append((path[::-1], n))
            for other in path:
                support[other] += n
        return BasketTree(([x for x in path if support[x] >= least], n) for path, n in paths)

    def grow(self, least: int, ends: set | None = None) -> Iterator[tuple[list, int]]:
        """Every itemset in at least ``least`` baskets, with their number; with ``ends``, those whose rarest item is one of them."""
        waiting: list[tuple] = [(self, None, [])]
        while waiting:
            tree, end, suffix = waiting.pop()
            if end is not None:
                tree = tree._above(end, least)
            for item, nodes in tree.nodes.items():
                support = sum(tree.count[node] for node in nodes)
                if support >= least and (suffix or ends is None or item in ends):
                    yield [item, *suffix], support
                    waiting.append((tree, item, [item, *suffix]))
