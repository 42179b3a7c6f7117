"""Nearest neighbours against brute force, on made-up vectors."""

import numpy as np

from marquee.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, leaf string"


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CHUNK", 300)
    monkeypatch.setattr(nearest, "ASKED", 40)
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(12, 16))[random.integers(0, 12, 3000)] + random.normal(size=(3000, 16)) * 0.5).astype(np.float32)
    vectors[1000:1900] = vectors[1000]  # a hot vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5020, [0.0] * 16, "x"), (5040, [float("nan")] * 16, "x"), (5060, [None] + [1.0] * 15, "x"),
           (5080, [float("inf")] * 16, "x"), (None, [9.0] * 16, "x")]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = nearest.nearest(df, df.filter("vec_id % 20 = 0"), k=10).toPandas()
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 3000, 20):
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        mine = got[got.query_id == q].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, 11))
        assert np.allclose(mine.score, scores[mine.vec_id], rtol=0, atol=1e-9)
        assert list(np.lexsort((mine.vec_id, -mine.score))) == list(range(10))
        hits += len(set(order) & set(mine.vec_id))
    assert hits / 1500 >= 0.9
    assert set(got.query_id) == set(range(0, 3000, 20))


def test_few_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest.nearest(none, none).count() == 0
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 0.0], ""), (2, [0.0, 2.0], "")], SCHEMA)
    got = nearest.nearest(few, few.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 1.0), (2, 0.0)]


def test_repeated_ids_count_once(spark):
    random = np.random.default_rng(6)
    rows = [(i, v.tolist(), "") for i, v in enumerate(random.normal(size=(60, 4)))]
    df = spark.createDataFrame(rows + rows[:30], SCHEMA)
    got = nearest.nearest(df, df.filter("vec_id % 20 = 0")).toPandas()
    assert len(got) == 60 and not got.duplicated(["query_id", "vec_id"]).any()


def test_small_leaves_are_not_enough():
    tree = nearest.Tree([np.array([[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]])], [np.array([-1, -2, -3])], 3, 3.0)
    sizes = np.array([50, 4, 2])
    assert len(tree.visits(np.array([3.0]), 1)) == 1
    assert tree.visits(np.array([3.0]), 1, sizes, 21) == [2, 1, 0]
