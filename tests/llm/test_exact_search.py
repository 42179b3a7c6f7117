"""Exact search against plain integer arithmetic, on made-up vectors."""

import math
import random

import pytest

from marquee.llm import exact_search

SCHEMA = "vec_id long, embedding array<double>, score string"


def expected(rows, asked, k):
    known = {}
    for i, v, _ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            v = [math.floor(256 * x) for x in v]
            known[i] = min(known.get(i, v), v)
    out = set()
    for q in asked & known.keys():
        scores = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("size, buckets, blocks", [(1.0, 1 << 10, 8192), (1.0, 4, 40), (1e6, 1 << 10, 64)])
def test_equals_plain_search(spark, monkeypatch, size, buckets, blocks):
    monkeypatch.setattr(exact_search, "BUCKETS", buckets)
    monkeypatch.setattr(exact_search, "VECTORS", blocks)
    monkeypatch.setattr(exact_search, "QUERIES", blocks)
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-size, size) for _ in range(4)], "x") for i in range(300)]
    rows += [(300 + i, rows[7][1], "copy") for i in range(60)]  # many ties
    rows += [(500, None, None), (501, [1.0, None, 0.0, 0.0], None), (502, [float("nan"), 0.0, 0.0, 0.0], None),
             (503, [0.0] * 4, None), (504, [0.5], None), (505, [], None), (None, [1.0] * 4, None), rows[0], (1, [2.0] * 4, None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = exact_search.exact_nearest(vectors, vectors.filter("vec_id % 10 = 0 or vec_id > 490"), k=6)
    asked = {i for i, _, _ in rows if i is not None and (i % 10 == 0 or i > 490)}
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, asked, 6)


def test_few_and_no_vectors(spark):
    def search(*rows):
        vectors = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
        return {tuple(r) for r in exact_search.exact_nearest(vectors, vectors).collect()}

    assert search() == set()
    assert search((1, [1.0])) == set()
    assert search((1, [1.0]), (2, [-1.0]), (3, None)) == {(1, 1, 2, -65536), (2, 1, 1, -65536)}
