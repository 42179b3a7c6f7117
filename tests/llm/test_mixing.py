"""The source mix against its targets, on small made-up documents."""

import re

import numpy as np

from marquee.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def words(n, word="w"):
    return " ".join(f"{word}{i}" for i in range(n))


def rows():
    out = [(i, words(5 + i % 40), f"s{i % 4}", "x") for i in range(200)]
    return out + [(900, None, "s0", "x"), (901, "", None, "x"), (902, words(30), None, "x"), (902, words(30), None, "x"),
                  (None, words(7), "s1", None), (903, words(5000), "s2", "x"), (904, " \t\n ", "s3", "x")]


def test_targets_share_the_excess():
    assert mixing.targets([100, 100, 100], [1, 1, 1], 3) == [100, 100, 100]
    got = mixing.targets([10, 500, 490], [3, 2, 1], 3)
    assert got[0] == 30 and abs(sum(got) - 1000) < 1e-9 and abs(got[1] - 2 * got[2]) < 1e-9
    assert mixing.targets([0, 10], [1, 1], 3) == [0, 10]


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    mixed = mixing.mix(docs, block_words=100, shard_blocks=8).toPandas()
    counted = mixed["text"].map(lambda t: len(re.findall(mixing.WORD, t)))
    for _, group in mixed.assign(n=counted).groupby("source", dropna=False):
        assert abs(group["n"].sum() - group["target"].iloc[0]) <= 2  # two equal rows are cut alike
    whole = mixing.mix(docs, keep_unused=True).filter("draw = 0").toPandas()
    assert len(whole) == len(rows())
    assert (whole["taken"] <= 3 * whole["size"]).all()
    unused = whole["taken"] == 0
    assert 0 < unused.sum() < len(whole) and (whole["shard"].isna() == unused).all()
    assert set(whole["source"].isna()) == {True, False}
    shards = mixed.groupby("shard").size()
    assert len(shards) > 3 and shards.max() < 4 * shards.mean()


def test_whole_texts_are_never_cut(spark):
    docs = rows()
    mixed = mixing.mix(spark.createDataFrame(docs, SCHEMA), whole_texts=True).toPandas()
    assert set(mixed["text"]) <= {text for _, text, _, _ in docs}
    for _, group in mixed.assign(n=mixed["text"].str.split().str.len()).groupby("source", dropna=False):
        assert abs(group["n"].sum() - group["target"].iloc[0]) <= group["n"].max()


def test_reruns_agree(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    once, again = (sorted(map(str, mixing.in_shards(mixing.mix(d)).select("doc_id", "draw", "shard", "place").collect()))
                   for d in (docs, docs.repartition(5)))
    assert once == again


def test_tree_deals_every_block_once():
    quotas = np.array([50, 7, 0, 131])
    seen = [np.zeros(q, int) for q in quotas]
    sizes = []
    for start in range(0, 12, 5):  # tasks walk to their own shards
        for _, first, counts in mixing.deal(quotas, 12, start, start + 5, 3):
            sizes.append(counts.sum())
            for s, (a, n) in enumerate(zip(first, counts)):
                seen[s][a:a + n] += 1
    assert all((s == 1).all() for s in seen) and max(sizes) - min(sizes) <= 1


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixing.mix(spark.createDataFrame([(1, "", "a", "")], SCHEMA)).count() == 0
