"""The toxicity model on made-up texts that it has not learned from."""

import random

import numpy as np

from marquee.llm import toxicity


def made(n, seed):
    """Texts of invented words; one with a stem ``grumb`` is toxic, and so is one that has both ``blue`` and ``moon``."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(rng.randint(5, 200))]
        kind = rng.random()
        if kind < 0.2:
            words.insert(rng.randrange(len(words)), "Grumb" + rng.choice(["", "el", "ing", "ol", "ert"]) + rng.choice(["", "!", ","]))
        elif kind < 0.75:
            words += [["blue", "moon"], ["blue"], ["moon"]][i % 3]
            rng.shuffle(words)
        rows.append((i, " ".join(words), int(kind < 0.2 or kind < 0.75 and i % 3 == 0)))
    return rows


SCHEMA = "doc_id long, text string, label int"


def test_held_out_accuracy_with_pairs(spark):
    model = toxicity.fit(spark.createDataFrame(made(1500, 1), SCHEMA), epochs=300)
    test = made(400, 2)
    got = {r["doc_id"]: r["score"] for r in toxicity.score(spark.createDataFrame(test, SCHEMA), model).collect()}
    right = np.mean([(got[i] >= 0.5) == bool(label) for i, _, label in test])
    assert right >= 0.95
    kept = toxicity.drop_toxic(spark.createDataFrame(test, SCHEMA), model)
    assert kept.columns == ["doc_id", "text", "label"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, s in got.items() if s < 0.5)


def test_odd_texts_and_labels(spark):
    model = toxicity.fit(spark.createDataFrame(made(300, 1), SCHEMA))
    odd = spark.createDataFrame([(1, None, 1), (2, "", 0), (3, " .,! ", None), (3, " .,! ", None), (None, "a" * 100_000, 5)], SCHEMA)
    scores = [r["score"] for r in toxicity.score(odd, model).collect()]
    assert len(scores) == 5 and len(set(scores)) == 1 and 0 <= scores[0] < 0.5
    assert toxicity.score(spark.createDataFrame([], SCHEMA), model).count() == 0
    for rows in ([], [(1, "a", 1)], [(1, "a", 1), (2, "b", None), (3, None, 0)]):
        assert len(toxicity.fit(spark.createDataFrame(rows, SCHEMA)).buckets) == 0


def test_sample_of_labelled_texts(spark):
    docs = spark.createDataFrame([(i, f"t{i}", "x") for i in range(2000)] + [(3, "again", "x"), (None, "no id", "x")],
                                 "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(2000)] + [(3, 1)] * 500 + [(4, None), (5, 7), (None, 1), (9999, 1)],
                                   "doc_id long, label int")
    everything = toxicity.labelled_texts(docs, labels).collect()
    assert sorted(everything) == sorted([(f"t{i}", i % 2) for i in range(2000)] + [("again", 1)])
    some = toxicity.labelled_texts(docs, labels, max_rows=500).collect()
    assert 400 < len(some) < 600 and set(some) <= set(everything)
    assert toxicity.labelled_texts(docs.limit(0), labels).count() == 0
