"""Corpus jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (collocations, exact_search, jaccard_join, mixing, nearest, packing, secrets, sentence_spans, toxicity,
                         url_filter)

# Which pages the corpus takes, by host and path.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    """Learn toxicity from the labelled documents that are not held out."""
    known = labels.filter(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(toxicity.labelled_texts(docs, known))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the source mix takes, with its source's size and target."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"), keep_unused=True)
    return mixed.filter("draw = 0").select("doc_id", "size", "source_size", "target", "taken", "shard")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), default_tokenizer(), with_ids=False)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies, number of exact copies and number of similar texts of each document."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding, by inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for each document; a fifth of the labels is held out."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model(docs, _table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts by pattern, a digest of the patterns' spans, all spans."""
    found = secrets.scan(_table(spark, data_dir, "documents"))
    counts = [secrets.count_of("findings", kind).alias(f"n_{kind}") for kind in secrets.PATTERNS]
    base = secrets.span_list(F.filter("findings", lambda f: f["kind"].isin(*secrets.PATTERNS)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        secrets.span_list(F.col("findings")).alias("spans"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages that an earlier document has."""
    return sentence_spans.drop_repeated_passages(_table(spark, data_dir, "documents"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the corpus takes each page, by the rules for its url or else by its host."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def exact_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings of highest integer inner product for every fiftieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return exact_search.exact_nearest(vectors, vectors.filter("vec_id % 50 = 0"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together most firmly."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
