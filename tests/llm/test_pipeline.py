"""The corpus pipeline's stages, run in order on a small table."""

from pyspark.sql import functions as F

import corpus_pipeline
from roadmart.llm.jobs import source_mixture, with_mixture_columns


def test_stages_keep_columns_and_take_effect(docs, prose, spark):
    copy = prose(120)
    texts = [prose(100 + i) for i in range(30)] + [copy, copy, None, "", "123 456"]
    table = docs(texts).withColumn("n_chars", F.char_length("text"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, "").checkpoint()
        assert out.columns == table.columns
        table, seen[name] = out, {r.doc_id for r in out.select("doc_id").collect()}
    assert set(range(31)) <= seen["language identification"] <= set(range(32))
    assert seen["near-duplicate removal"] == set(range(31))
    pieces = corpus_pipeline.pack(spark, table, "")
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == seen["source mixing"]


def test_near_duplicates_with_repeated_and_missing_ids(prose, spark):
    a, b, c, d = (prose(100) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, c), (3, d)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    out = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted(((r.doc_id or 0, r.text) for r in out)) == sorted([(1, a), (0, b), (0, c), (3, d)])


def test_a_tiny_source_does_not_starve_the_others(docs, spark, tmp_path):
    table = docs(["some words of text " * 20] * 5000 + ["x"], ["large"] * 5000 + ["tiny"])
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert source_mixture(spark, str(tmp_path)).where("selected").count() > 4000


def test_tokens_count_in_every_script(docs):
    rows = with_mixture_columns(docs(["道路" * 500, "a road\n" * 400, None])).orderBy("doc_id").collect()
    assert [r.tokens for r in rows] == [751, 701, 1]
