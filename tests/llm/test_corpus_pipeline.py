"""Every stage of the pipeline acts on what the one before it kept."""

from corpus_pipeline import STAGES, run
from lodestone.llm.tables import stored


def test_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids
        assert left == ids if name == "sharding" else 0.5 * len(ids) < len(left) < len(ids)
        assert docs.columns == columns + ["shard"] * (name == "sharding")
        ids = left
    assert {r.doc_id for r in run(spark, folder).select("doc_id").collect()} == ids


def test_documents_with_nulls_and_no_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "s", 0), (2, "a b", None, "s", None), (2, "a b", None, "s", None)], schema)
    for docs in (odd, odd.limit(0)):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, folder), name)
        assert docs.count() <= 4
