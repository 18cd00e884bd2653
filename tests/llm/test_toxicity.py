"""Obfuscated words are restored, and toxic texts found by words learned from labels.

All texts are made up for the tests; mild insults stand for toxic language.
"""

import random

import pytest

from lodestone.llm import toxicity
from lodestone.llm.toxicity import fit, restore, without_toxic

INSULTS = "idiot moron stupid".split()


@pytest.fixture(scope="module")
def corpus(spark):
    r = random.Random(4)
    words = ["".join(r.choice("bcfglmnprtv") + r.choice("aeou") for _ in range(r.randrange(1, 4))) for _ in range(3000)]
    plain = lambda: " ".join(r.choice(words) for _ in range(40))
    rows = [(i, plain() + (f" {INSULTS[i % 3]} {INSULTS[i % 2]}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", None), (None, plain(), "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(900, 1), (7777, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    return docs, labels, plain


@pytest.fixture(scope="module")
def classifier(corpus):
    return fit(corpus[0], corpus[1])


@pytest.mark.parametrize("hidden", ["1d10t", "i.d.i.o.t", "idiooot", "i-d-i-o-t", "iiddiioott", "!d!ot"])
def test_restores_obfuscated_words(classifier, hidden):
    assert restore(hidden, classifier.price) == "idiot"


def test_finds_toxic_texts_and_leaves_clean_ones(spark, corpus, classifier):
    _, _, plain = corpus
    toxic = [f"{plain()} {w} {plain()}" for w in ("m0r0n", "s t u p i d", "STUPID!!", "idiooooot", "Idiot,", "moron.\nand")]
    clean = [plain() for _ in range(30)] + [None, "", "a b c d", "x" * 200_000, "1 2 3", "o" * 50]
    rows = [(i, t, 1) for i, t in enumerate(toxic)] + [(100 + i, t, 0) for i, t in enumerate(clean)] + [(None, "moron", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = {r.doc_id: r.score for r in toxicity.score(df, classifier).collect()}
    assert all(0 <= s <= 1 for s in found.values())
    assert {i for i, s in found.items() if s >= 0.7} == {*range(len(toxic)), None}
    kept = without_toxic(df, classifier)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [100 + i for i in range(len(clean))]


def test_decodes_tokens_of_any_length(spark, corpus, classifier):
    plain = corpus[2]
    toxic = [
        " ".join(plain().replace(" ", "")[:80] + "idiot" + plain().replace(" ", "")[:40]),
        "_".join([*plain().split(), "1d10t", *plain().split()]),
        "idi" + "o" * 100 + "t",
        ".".join([*plain().split()[:20], "m0r0n"]),
    ]
    clean = ["_".join((plain() + " x0x " + plain()).split()), "a$@" * 100_000, "a.b" * 100_000, "ab" + "$@" * 100_000 + "x"]
    df = spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string")
    assert sorted(r.doc_id for r in toxicity.score(df, classifier).where("score >= 0.7").collect()) == [*range(len(toxic))]


@pytest.mark.parametrize("hidden", ["stuupid", "iddiot", "moronn", "a$$", "a55", "a$$,", "ass"])
def test_reads_plain_disguises(spark, corpus, hidden):
    docs, labels, plain = corpus
    insulted = docs.selectExpr("doc_id", "replace(text, 'moron', 'moron ass') as text")
    df = spark.createDataFrame([(1, f"{plain()} {hidden} {plain()}"), (2, plain())], "doc_id long, text string")
    assert [r.doc_id for r in toxicity.score(df, fit(insulted, labels)).where("score >= 0.7").collect()] == [1]


def test_nothing_to_learn_from(corpus):
    docs, labels, _ = corpus
    empty = fit(docs.limit(0), labels.limit(0))
    assert {r.score for r in toxicity.score(docs, empty).collect()} == {0.0}


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = toxicity.toxic_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    hits = sum(f.predicted and f.toxic for f in found)
    assert hits / sum(f.toxic for f in found) > 0.8
    assert hits / sum(f.predicted for f in found) > 0.85
