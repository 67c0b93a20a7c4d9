"""All stages in turn on the given documents, and on rows made up for the test."""

import corpus_pipeline
from chairside.llm import decontamination, near_dedup, toxicity


def test_stages_keep_the_right_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, sf001).cache()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns[:len(before.columns)] == before.columns
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf001}/labels.parquet").where("toxic = 1").collect()}
    assert len(kept["toxicity"] & toxic) < 0.3 * len(toxic)
    assert kept["toxicity"] > kept["near_duplicates"] > kept["decontamination"] >= kept["source_mix"] == kept["sharding"]
    assert docs.columns[-2:] == ["shard", "shard_bytes"]


def test_odd_rows_pass_all_stages(spark, tmp_path):
    rows = [(i % 7, t, None, s, 1, "x") for i, (t, s) in enumerate(
        [(None, None), ("", "a"), ("one two three", "a"), ("one two three", None), ("w " * 50_000, "b"), ("é", "b")] * 3)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, shard string"
    for n, own in (("full", rows), ("empty", [])):
        path = str(tmp_path / n)
        spark.createDataFrame(own, columns).write.parquet(f"{path}/documents.parquet")
        spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
        spark.createDataFrame([(1, "no such words")], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
        found = corpus_pipeline.run(spark, path).collect()
        assert bool(found) == bool(own)


def test_filters_keep_clean_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f"), (3, "g h"), (3, "g h")], "doc_id long, text string")
    assert sorted(r.doc_id for r in near_dedup.without_near_duplicates(docs).collect()) == [1, 3]
    items = spark.createDataFrame([(1, "g h")], "item_id int, text string")
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, items).collect()) == [1, 2]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(docs, labels).count() == 4
