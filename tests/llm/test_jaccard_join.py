"""The similarity join against all pairs of made-up texts."""

import random
from itertools import combinations

from marquee.llm import jaccard_join


def texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    out = []
    for _ in range(40):
        base = [word() for _ in range(rng.randint(40, 150))]
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    return [*out, *[out[0]] * 30, "", None, "", "two words", "two words", "two  words", "one", " ".join(map(str, range(30_000)))]


def similar(a, b):
    a, b = (set(zip(*(t.split()[k:] for k in range(5)))) or ({tuple(t.split())} if t.split() else set()) for t in (a or "", b or ""))
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b)


def test_equals_all_pairs(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, root int")
    got = {r["doc_id"]: r for r in jaccard_join.similar_documents(docs).collect()}
    assert len(got) == len(rows)
    root = {i: i for i, _ in rows}
    links = {i: set() for i, _ in rows}
    for (i, a), (j, b) in combinations(rows, 2):
        if (a or "") == (b or "") or similar(a, b):
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
            if (a or "") != (b or ""):
                links[i].add(b)
                links[j].add(a)
    assert {i: r["class_id"] for i, r in got.items()} == root
    assert {i: r["links"] for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    assert got[0]["copies"] == 31
    kept = jaccard_join.one_of_each_class(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))
    assert kept.columns == docs.columns


def test_large_cluster_is_tiled(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE", 8)
    base = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join([*base, f"end{i}"])) for i in range(40)], "doc_id long, text string")
    got = jaccard_join.similar_documents(docs).collect()
    assert {(r["class_id"], r["links"]) for r in got} == {(0, 39)}


def test_odd_tables(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, None), (1, "x y"), (1, "x y")], "doc_id long, text string")
    assert jaccard_join.similar_documents(docs).count() == 4
    assert jaccard_join.one_of_each_class(docs).count() == 3


def test_prefix_is_shortened_to_the_recall():
    length = jaccard_join.prefix_length(0.8, 32, 0.99)
    assert 1 - (1 - 0.8 ** length) ** 32 >= 0.99 > 1 - (1 - 0.8 ** (length + 1)) ** 32
