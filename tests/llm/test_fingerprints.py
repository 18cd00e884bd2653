"""Fingerprints add up from paragraphs, and every document meets the next one."""

import hashlib

import pytest

from lodestone.llm import fingerprints as fp


def of(text):
    digest, sketch = fp.fingerprints([text.encode()])
    return fp.to_text(digest[0], sketch[0])


def test_paragraphs_add_up_in_any_order():
    a, b = "first line of text, long enough\nsecond", "third line, which is also rather long"
    assert of(f"{a}\n{b}") == fp.plus(of(a), of(b)) == of(f"{b}\n{a}")
    assert fp.minus(of(f"{a}\n{b}"), of(b)) == of(a)
    assert len({of(t) for t in ("", "\n", "a", "a\na", "aa", "a\nb", "ab")}) == 7


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "".join(chr(97 + i * i % 23) for i in range(5000))
    whole = of(text)
    monkeypatch.setattr(fp, "_PART", 100)
    assert of(text) == whole


def test_likeness_of_a_long_text_of_repeated_lines():
    line = "A line that a very long text repeats again and again, 60 B.\n"
    text = line * 40_000
    a, b = (fp.fingerprints([t.encode()]) for t in (text, fp.edited(text, "")))
    assert 0.75 < fp.likeness(a, b)[0] < 0.85
    assert fp.likeness(fp.from_text(fp.to_text(a[0][0], a[1][0])), fp.from_text(fp.to_text(b[0][0], b[1][0]))) == fp.likeness(a, b)[0]


@pytest.mark.parametrize("range_bytes", [fp.RANGE_BYTES, 200])
def test_edits_and_likeness(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(fp, "RANGE_BYTES", range_bytes)
    line = lambda i: " ".join(hashlib.md5(f"{i} {k}".encode()).hexdigest() for k in range(20)) + "é"
    rows = [(i * 7, line(i)) for i in range(30)] + [(1000, None), (1001, ""), (1002, "x"), (None, "before all"), (21, line(3))]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    ordered = sorted(((-1 if i is None else i, t or "") for i, t in rows))
    expected = [(i, len(t), hashlib.sha256(fp.edited(t, ordered[(k + 1) % len(ordered)][1]).encode()).hexdigest(), of(t)) for k, (i, t) in enumerate(ordered)]
    found = fp.fingerprint_edits(df).collect()
    assert sorted((-1 if f.doc_id is None else f.doc_id, f.n_chars, f.edited_sha256, f.fingerprint) for f in found) == sorted(expected)
    long = [f for f in found if f.n_chars > 100 and f.doc_id not in (21, 203)]
    assert all(0.3 < f.near_edited < 0.7 and f.near_next < 0.3 for f in long)
    assert fp.fingerprint_edits(df.limit(0)).count() == 0


def test_single_document_follows_itself(spark):
    found = fp.fingerprint_edits(spark.createDataFrame([(5, "abcd")], "doc_id long, text string")).collect()
    assert [(f.edited_sha256, f.near_next) for f in found] == [(hashlib.sha256(b"abab").hexdigest(), 1.0)]
