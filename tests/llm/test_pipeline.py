"""The corpus pipeline on the smallest sample tables and on odd rows."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"),
                               "lang", F.lit(None).cast("string").alias("source"), "n_chars")
    docs, sizes = docs.unionByName(odd).unionByName(docs.limit(3)), [0]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        after = spark.read.parquet(str(tmp_path / name))
        assert after.count() > 0
        if name != "pack_sequences":
            assert after.columns == docs.columns
        if name == "drop_near_copies":
            assert after.groupBy("doc_id", "text").count().filter("count > 1").count() == 0
        docs = after
        sizes.append(after.count())
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 1024
