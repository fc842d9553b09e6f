"""The stages of the corpus pipeline, alone and together."""

import corpus_pipeline
from pyspark.sql import functions as F

from veritable.llm import secrets
from veritable.session import run_dir


def test_stages_keep_clean_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf01)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        path = run_dir(spark, f"test_{name}")
        kept.write.parquet(path)
        docs = spark.read.parquet(path)
    assert 0.6 * before < docs.count() < before
    assert docs.select("doc_id").distinct().count() == docs.count()
    assert docs.where("n_chars != length(text)").count() == 0
    left = secrets.find_secrets(docs, F.col("source"), F.col("source"))
    assert left.where(F.exists("spans", lambda x: ~x["copied"])).count() == 0
    packed = corpus_pipeline.STAGES[3][1](spark, docs, sf01)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_documents_pass_all_stages(spark):
    # Made-up rows: a repeated row, empty and null texts, a made-up password, and null columns.
    rows = [(1, "a b c d e f g", "s", None), (1, "a b c d e f g", "s", None), (2, None, None, 1), (3, "", None, 2), (4, "é password=hunter22 x", "s", 3),
            (5, "a B c d e f g", "t", 4)]
    docs, folder = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long"), run_dir(spark, "test_tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    stage = docs
    for _, apply in corpus_pipeline.STAGES[:3]:
        stage = apply(spark, stage, folder)
    assert sorted((row.doc_id, row.text) for row in stage.collect() if row.text) == [(1, "a b c d e f g"), (4, "é [secret] x")]
    assert stage.count() == 4
    assert corpus_pipeline.run(spark, folder).count() == 4
