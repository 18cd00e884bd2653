"""A Merkle manifest of a dataset whose versions share what they don't change.

Each row is a leaf, the SHA-256 of its columns.  The leaves of a part of the data
(a language, say) form a tree, and the roots of all parts form the tree above them.
Two nodes in a row become the digest of both; a node left over at the end of its
level is hashed alone.  Digests are lowercase hex text.

A changed leaf makes a new version of the tree.  Only the nodes on its path to the
root are copied; all others are shared with the original.

Trees are cut into aligned blocks of ``2**height`` nodes, each worked out by one
task.  The roots of the blocks are the leaves of the next, far smaller tier, and so
on up to the root.  What stands above a block comes back to it as one row, so that
versions go on to the root in the task that owns their leaf.

* The order of parts and of rows is ascending with null first; rows with equal ids
  follow each other by digest.
* No rows give no manifest.  A tree of a single leaf has that leaf as its root.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.tables import stored
from lodestone.operators.joins import broadcast_if_small
from lodestone.operators.ordering import number_rows
from lodestone.session import ship_package

HEIGHT = 10  # levels of a block: 1,024 leaves
_NODE = "tree bigint, no bigint, digest string, n bigint"
_PATH = "siblings array<string>, before bigint, subroot string, root string"


def row_digest(*columns: Column) -> Column:
    """The leaf of a row: SHA-256 over every value's length in bytes, a colon and the value; ``-`` for null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def parent(*children: str) -> str:
    """The node above one or two nodes."""
    return sha256("".join(children).encode()).hexdigest()


def levels(digests: list[str], n: int, height: int) -> list[list[str]]:
    """All levels of a block, leaves first, in a tree that has ``n`` nodes side by side."""
    out = [digests]
    while len(out) <= height if n > 1 << height else len(out[-1]) > 1:
        below = out[-1]
        out.append([parent(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return out


def siblings(tree: list[list[str]], place: int) -> list[str]:
    """The other child of every node between a leaf and the root, empty if there is none."""
    others = []
    for level in tree[:-1]:
        other = place ^ 1
        others.append(level[other] if other < len(level) else "")
        place >>= 1
    return others


def version(leaf: str, others: list[str], before: int) -> list[str]:
    """The nodes that a version with this ``leaf`` has of its own, from the leaf to its root."""
    copied = [leaf]
    for i, other in enumerate(others):
        copied.append(parent(other, copied[-1]) if before >> i & 1 else parent(copied[-1], other))
    return copied


def _sorted_block(nodes: pa.Table, height: int) -> tuple[pa.Table, list[list[str]]]:
    nodes = nodes.sort_by("no")
    return nodes, levels(nodes["digest"].to_pylist(), nodes["n"][0].as_py(), height)


def _block(height: int) -> list[Column]:
    return [F.col("tree"), F.shiftright("no", height).alias("block")]


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the tiers above them, up to the one where every tree has a single node."""

    def root(nodes: pa.Table) -> pa.Table:
        nodes, tree = _sorted_block(nodes, height)
        first = nodes.slice(0, 1).to_pylist()[0]
        return pa.Table.from_pylist([first | {"no": first["no"] >> height, "digest": tree[-1][0], "n": -(-first["n"] >> height)}])

    tiers = [nodes]
    while not tiers[-1].where("n > 1").isEmpty():
        blocks = tiers[-1].select("tree", "no", "digest", "n").groupBy(*_block(height))
        tiers.append(stored(blocks.applyInArrow(root, _NODE), "manifest_tier"))
    return tiers


def _paths(nodes: DataFrame, above: DataFrame, height: int, keep: str = "") -> DataFrame:
    """What stands above each of the ``nodes``, given what stands above their blocks.

    With ``keep``, further columns that stay, one is ``claimed``, and its version is added.
    """
    names = [name.split()[0] for name in keep.split(", ") if name]

    def paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, tree = _sorted_block(nodes, height)
        upper, upper_before = above["siblings"][0].as_py(), above["before"][0].as_py() << len(tree) - 1
        mask = (1 << len(tree) - 1) - 1
        first = nodes["no"][0].as_py()
        found, sides = [], []
        for no in nodes["no"].to_pylist():
            found.append(siblings(tree, no - first) + upper)
            sides.append(no & mask | upper_before)
        n = len(found)
        columns = {name: nodes[name] for name in ("tree", "no", *names)}
        columns |= {"siblings": pa.array(found, pa.list_(pa.string())), "before": pa.array(sides, pa.int64())}
        columns |= {name: pa.array([above[name][0].as_py()] * n, pa.string()) for name in ("subroot", "root")}
        if names:
            own = map(version, nodes["claimed"].to_pylist(), found, sides)
            columns["version"] = pa.array(list(own), pa.list_(pa.string()))
        return pa.table(columns)

    schema = ", ".join(filter(None, ["tree bigint, no bigint", keep, _PATH, "version array<string>" if keep else ""]))
    return nodes.groupBy(*_block(height)).cogroup(above.groupBy("tree", "no")).applyInArrow(paths, schema)


def manifest(rows: DataFrame, part: str, key: str, height: int = HEIGHT) -> DataFrame:
    """The place of every row in the manifest, and the version that its claimed leaf makes.

    ``rows`` has the columns ``part`` and ``key``, which order the leaves, ``leaf``, and
    ``claimed``, the leaf as it is now, equal to ``leaf`` where nothing changed.  Returns
    ``key``, ``leaf``, ``claimed``, and

    * ``siblings``, ``before``: the inclusion proof, the other child of every node on the
      way to the root (empty if there is none) and, as bits, whether it stands before;
    * ``subroot``, ``root``: the roots of the part and of all data;
    * ``version``: the nodes that the claimed leaf's version copies, the last being its root.
    """
    ship_package(rows.sparkSession)
    ordered = number_rows(rows.select(F.col(part).alias("part"), F.col(key).alias("key"), "leaf", "claimed"), ["part", "key", "leaf"])
    parts = number_rows(ordered.groupBy("part").agg(F.min("position").alias("first"), F.count("*").alias("n")), ["part"], "tree")
    leaves = ordered.join(broadcast_if_small(parts), ordered["part"].eqNullSafe(parts["part"])).select(
        "tree", (F.col("position") - F.col("first")).alias("no"), F.col("leaf").alias("digest"), "n", "key", "claimed"
    )
    lower = _tiers(leaves, height)
    roots = lower[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("no"), "digest", F.lit(parts.count()).cast("bigint").alias("n"))
    upper = _tiers(roots, height)

    above = upper[-1].select("tree", "no", F.array().cast("array<string>").alias("siblings"), F.lit(0).cast("bigint").alias("before"),
                             F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for tier in reversed(upper[:-1]):
        above = _paths(tier, above, height)
    above = above.select(F.col("no").alias("tree"), "siblings", "before", "root").join(
        lower[-1].select("tree", "no", F.col("digest").alias("subroot")), "tree"
    )
    above = stored(above.select("tree", "no", "siblings", "before", "subroot", "root"), "manifest_paths")
    for tier in reversed(lower[1:-1]):
        above = _paths(tier, above, height)
    key_type = rows.schema[key].dataType.simpleString()
    found = _paths(leaves, above, height, f"key {key_type}, digest string, claimed string")
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "claimed", "siblings", "before", "subroot", "root", "version")
