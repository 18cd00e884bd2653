"""Weights reach the target marginals, and the sample follows them."""

import random

import pytest

from lodestone.llm.mixing import mix_to_targets, rake, sampling

CELLS = "_source string, _lang string, _topic string, tokens long"
TARGETS = "marginal string, category string, share double"


def test_marginals_reach_their_targets(spark):
    cells = [(s, lang, t, 1000 + 700 * i) for i, (s, lang, t) in enumerate((s, lang, t) for s in "ab" for lang in "xy" for t in "pq")]
    targets = [("source", "a", 0.5), ("source", "b", 0.5), ("lang", "x", 0.4), ("lang", "y", 0.6), ("topic", "p", 0.45), ("topic", "q", 0.55)]
    found = rake(spark.createDataFrame(cells, CELLS), spark.createDataFrame(targets, TARGETS), 0.4).collect()
    total = sum(f.weight for f in found)
    assert total == pytest.approx(0.4 * sum(c[3] for c in cells), rel=0.01)
    for marginal, category, share in targets:
        assert sum(f.weight for f in found if f[f"_{marginal}"] == category) / total == pytest.approx(share, abs=0.01)
    assert all(0 <= f.weight <= f.tokens for f in found)


def test_sample_follows_the_weights(spark):
    r = random.Random(8)
    rows = [(i, "word " * r.randrange(20, 60), r.choice("aaab"), r.choice("xxy"), "t") for i in range(4000)]
    rows += [(None, None, None, None, None), (1, "", "a", "x", "t")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens string")
    found = sampling(df).collect()
    assert len(found) == len(rows)
    expected = sum(f._tokens * f._probability for f in found)
    assert sum(f._tokens for f in found if f._sampled) == pytest.approx(expected, rel=0.05)
    kept = mix_to_targets(df)
    assert kept.columns == df.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, mix_to_targets(df).collect()))
    assert mix_to_targets(df.limit(0)).count() == 0
