"""Languages are told apart on held-out texts; n-grams equal a plain count."""

import random
from collections import Counter

import numpy as np
import pytest

from lodestone.llm import language
from lodestone.llm.language import language_profiles, ngram_counts, predict_language


def plain(text):
    c = [ch.lower() if ch.isalpha() else " " for ch in f" {text} "]
    found = Counter()
    for i in range(len(c)):
        for n in (1, 2, 3):
            gram = "".join(c[i : i + n])
            if len(gram) == n and (gram.strip() if n < 3 else gram[1] != " "):
                found[gram] += 1
    return sorted(found.values())


@pytest.mark.parametrize("part", [3, 5, 1_000_000])
def test_ngrams_equal_a_plain_count(monkeypatch, part):
    monkeypatch.setattr(language, "_PART", part)
    for text in ("", "a", "Ab  cd, éfg hij\nab" * 3, "日本語 text", "12 !"):
        grams, counts = ngram_counts(text)
        assert len(np.unique(grams)) == len(grams)
        assert sorted(counts.tolist()) == plain(text)


def test_held_out_texts(spark):
    r = random.Random(1)
    words = {"xx": "alo belu cami dofo".split(), "yy": "krst prnk strz vlkh".split(), "zz": "ooo uuu aaa eee".split()}
    text = lambda lang: " ".join(r.choice(words[lang]) for _ in range(30))
    train = [(text(lang), lang) for lang in words for _ in range(10)] + [("none", None), (None, "xx")]
    profiles = language_profiles(spark.createDataFrame(train, "text string, lang string"))
    assert sorted(profiles) == ["xx", "yy", "zz"]
    rows = [(i, text(lang), lang) for i, lang in enumerate([*words] * 5)]
    odd = [(97, None, ""), (98, "12 ?!", ""), (None, "", ""), (99, "krst " * 300_000, "yy")]
    found = {f.doc_id: f for f in predict_language(spark.createDataFrame(rows + odd, "doc_id long, text string, score string"), profiles).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [found[i].lang_pred for i in (97, 98, None, 99)] == ["und", "und", "und", "yy"]
    assert all(0 <= f.score <= 1 for f in found.values())
    nothing = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert predict_language(nothing, {}).first().lang_pred == "und"
    assert predict_language(nothing.limit(0), profiles).count() == 0


def test_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out").collect()
    assert np.mean([f.lang == f.lang_pred for f in found]) > 0.97
