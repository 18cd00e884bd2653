"""Fingerprints and groups equal those of a plain search over all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from lodestone.llm.simhash import near_duplicate_groups, near_links, one_of_each

SCHEMA = "doc_id long, text string, component_id string"


def plain_print(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_documents(spark):
    r = random.Random(5)
    base = [" ".join(r.choice("Abcdefghijklmné") for _ in range(60)) for _ in range(8)]
    rows = [(i, base[i % 8] + " end" * (i // 16), "x") for i in range(40)]
    rows += [(50, None, "x"), (51, "", "x"), (52, " \n ", None), (53, "one", "x"), (54, "ONE", "x"), (55, "two words", "x"), (56, "z " * 30000, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    prints = {i: plain_print(t) for i, t, _ in rows}
    groups = plain_groups(prints)
    found = near_duplicate_groups(df).collect()
    assert {f.doc_id: (f.fingerprint % 2**64, f.component_id) for f in found} == {i: (prints[i], groups[i]) for i in prints}
    kept = one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(k.doc_id for k in kept.collect()) == sorted(set(groups.values()))


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d", ""), (1, "e f g h", ""), (2, "e f g h", ""), (None, "a b c d", ""), (None, "i j k l", "")]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(f.doc_id), str(f.component_id)) for f in found) == [("1", "1"), ("1", "1"), ("2", "1"), ("None", "1"), ("None", "None")]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_all_near_fingerprints_are_linked(spark, distance):
    r = random.Random(distance)
    prints = [r.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        flips = r.sample(range(64), r.randrange(1, 5))
        prints.append(r.choice(prints) ^ sum(1 << f for f in flips))
    prints = sorted(set(prints))
    rows = [(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(prints)]
    links = near_links(spark.createDataFrame(rows, "fingerprint long, node long"), distance).collect()
    assert all((prints[x.a] ^ prints[x.b]).bit_count() <= distance for x in links)
    near = lambda pairs: _joined(len(prints), pairs)
    every = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= distance]
    assert near([(x.a, x.b) for x in links]) == near(every)


def _joined(n, pairs):
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def test_distance_beyond_the_code_is_refused(spark):
    with pytest.raises(ValueError):
        near_links(spark.createDataFrame([], "fingerprint long, node long"), 4)
