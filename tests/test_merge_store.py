"""The merge store against a plain dictionary."""

import os
import random
import tempfile

from pyspark.sql import functions as F

from marquee.sources.merge_store import MergeStore

SCHEMA = "id long, part string, value long"


def folders(out):
    return {d for d, _, files in os.walk(os.path.join(out, "rows")) if any(f.endswith(".parquet") for f in files)}


def test_equals_a_dictionary(spark):
    draw, out, known = random.Random(2), tempfile.mkdtemp(prefix="marquee-store-"), {}
    store = MergeStore(spark, out, ["id", "part"], buckets=4)
    assert store.read() is None
    for step in range(3):
        before = dict(known)
        rows = {(draw.randrange(12), draw.choice("ab")): draw.randrange(1000) for _ in range((2, 0, 9)[step])}
        known |= rows
        for attempt in ({(99, "x"): 1}, rows):  # a step that runs again replaces its first result
            store.merge(spark.createDataFrame([(*k, v) for k, v in attempt.items()], SCHEMA), f"{step + 9:04}")
        kept = store.read()
        assert (set() if kept is None else {((r["id"], r["part"]), r["value"]) for r in kept.collect()}) == set(known.items())
        kept = store.read(before=f"{step + 9:04}")
        assert (set() if kept is None else {((r["id"], r["part"]), r["value"]) for r in kept.collect()}) == set(before.items())


def test_writes_only_what_changes(spark):
    out = tempfile.mkdtemp(prefix="marquee-store-")
    store = MergeStore(spark, out, ["id"], buckets=16)
    store.merge(spark.range(5000).withColumn("value", F.lit(0)), "s0")
    first = folders(out)
    assert len(first) == 16
    store.merge(spark.createDataFrame([(7, 1), (5001, 1)], "id long, value int"), "s1")
    assert len(folders(out) - first) <= 2
    base = spark.range(6000).withColumn("value", F.lit(5))
    assert {r["value"]: r["count"] for r in store.over(base).groupBy("value").count().collect()} == {0: 4999, 1: 2, 5: 999}


def test_rows_can_be_combined(spark):
    store = MergeStore(spark, tempfile.mkdtemp(prefix="marquee-store-"), ["id"], buckets=2)
    for step in "ab":
        store.merge(spark.createDataFrame([(1, 2), (ord(step), 1)], "id long, n long"), step,
                    lambda old, new: old.unionByName(new).groupBy("id").agg(F.sum("n").alias("n")))
    assert {tuple(r) for r in store.read().collect()} == {(1, 4), (97, 1), (98, 1)}
