"""Fingerprint likeness against the generalised Jaccard similarity of word counts."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.fingerprints import fingerprints, likeness


def test_likeness_estimates_the_similarity(spark):
    rng = random.Random(3)
    rows = []
    for i in range(150):
        a = rng.choices([f"w{k}" for k in range(60)], k=80)
        b = a[:rng.randrange(81)] + rng.choices([f"w{k}" for k in range(200)], k=40)
        rows.append((i, " ".join(a), " ".join(b)))
    prints = fingerprints(spark.createDataFrame(rows, "doc_id long, a string, b string"), {"a": "fa", "b": "fb"})
    got = {r["doc_id"]: r["near"] for r in prints.select("doc_id", likeness(F.col("fa"), F.col("fb")).alias("near")).collect()}
    errors = []
    for i, a, b in rows:
        a, b = Counter(a.split()), Counter(b.split())
        errors.append(got[i] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_odd_texts(spark):
    texts = ["same text", "same text", "same  text\n", "", None, "   ", "x " * 50_000, "other"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["fingerprint"] for r in fingerprints(docs).orderBy("doc_id").collect()]
    assert got[0] == got[1] == got[2] != got[7]
    assert got[3] == got[4] == got[5] == ""
    assert len(got[6]) == len(got[0])
    assert fingerprints(docs.limit(0)).count() == 0
    pair = spark.createDataFrame([("", ""), ("", got[0]), (got[0], got[0])], "a string, b string")
    assert [r[0] for r in pair.select(likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 1.0]
