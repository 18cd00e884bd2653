"""Manifests equal trees hashed level by level, and versions equal trees built anew."""

from hashlib import sha256

import pytest

from lodestone.llm import manifest as m


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_and_proofs(nodes):
    """The root over ``nodes``, and each one's siblings from below."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at, members in enumerate(groups):
            for i in members:
                proofs[i].append(nodes[at ^ 1] if at ^ 1 < len(nodes) else "")
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [[1], [1, 1], [2, 5, 1], [37, 64, 3, 9, 65], [1] * 9 + [300]])
def test_tiers_of_small_blocks(spark, sizes):
    parts = [None, *"abcdefghijk"][: len(sizes)]
    rows = [(part, i, h(str(part), str(i))) for part, size in zip(parts, sizes) for i in range(size)]
    changed = {(part, i): h("new") for part, i, _ in rows if i % 3 == 0}
    df = spark.createDataFrame([(*r, changed.get(r[:2], r[2])) for r in rows], "part string, id long, leaf string, claimed string")
    got = {(r.subroot, r.id): r for r in m.manifest(df.repartition(5), "part", "id", height=2).collect()}

    trees = {part: [leaf for p, _, leaf in rows if p == part] for part in parts}
    subroots = {part: root_and_proofs(leaves) for part, leaves in trees.items()}
    root, above = root_and_proofs([subroots[part][0] for part in parts])
    assert len(got) == len(rows)
    for part, i, leaf in rows:
        r = got[subroots[part][0], i]
        assert (r.leaf, r.root, r.siblings) == (leaf, root, subroots[part][1][i] + above[parts.index(part)])
        assert (r.version[-1] == root) == ((part, i) not in changed)
        leaves = [*trees[part]]
        leaves[i] = changed.get((part, i), leaf)
        again = [root_and_proofs(leaves)[0] if p == part else subroots[p][0] for p in parts]
        assert r.version[-1] == root_and_proofs(again)[0]
        assert len(r.version) == len(r.siblings) + 1


def test_row_digests(spark):
    df = spark.createDataFrame([(1, "é:", None), (None, "", 5)], "a long, b string, c int")
    got = [r[0] for r in df.select(m.row_digest(df.a, df.b, df.c)).collect()]
    assert got == [h("1:13:é:-"), h("-0:1:5")]


def test_repeated_ids_and_no_rows(spark):
    rows = [("a", None, "x", "x"), ("a", 1, "z", "z"), ("a", 1, "y", "y"), ("a", 1, "y", "y")]
    df = spark.createDataFrame(rows, "part string, no long, leaf string, claimed string")
    found = m.manifest(df, "part", "no").collect()
    assert len(found) == 4
    assert {r.root for r in found} == {h(h("x", "y"), h("y", "z"))}
    assert all(r.version[-1] == r.root for r in found)
    assert m.manifest(df.limit(0), "part", "no").count() == 0
