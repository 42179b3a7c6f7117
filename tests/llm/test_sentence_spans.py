"""Removal of repeated passages from made-up texts."""

import random

from pyspark.sql import functions as F

from marquee.llm.sentence_spans import drop_repeated_passages, sentences


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n)).capitalize() + "."


def test_only_the_first_place_stays(spark):
    rng = random.Random(2)
    passage = " ".join(sentence(rng, 9) for _ in range(7))
    own = [" ".join(sentence(rng, 8) for _ in range(12)) for _ in range(6)]
    texts = [own[0], f"{own[1]} {passage} {own[2]}", f"{own[3]}\n{passage}\n{own[4]}", passage, f"{own[5]} {passage} {passage}",
             None, "", "Er. Er. Er. Er.", "Er. Er. Er. Er.", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, removed string")
    got = {r["doc_id"]: r for r in drop_repeated_passages(docs).collect()}
    assert len(got) == len(texts)
    for i in (0, 1, 5, 6, 7, 8, 9):
        assert got[i]["text"] == texts[i] and got[i]["removed"] == []
    assert got[2]["text"] == f"{own[3]}\n{own[4]}"
    assert got[3]["text"] == "" and len(got[3]["removed"]) == 7
    assert got[4]["text"].strip() == own[5]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_sentences_join_to_the_text(spark):
    texts = [" a b. c\nd  e! f", "one", "w " * 100, "a\t b\r\nc. ", "...", "1.5 and 2."]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in df.select("text", sentences(F.col("text")).alias("s")).collect():
        assert "".join(row["s"]) == row["text"]
        assert all(len(s.split()) <= 16 for s in row["s"])


def test_passage_inside_sentences(spark):
    """A passage without end marks is found wherever it begins, most of it at least."""
    rng = random.Random(3)

    def words(n):
        return sentence(rng, n).lower().rstrip(".")

    for size in (60, 400):
        passage = words(size)
        texts = [f"{words(20 + i)} {passage} {words(30 - i)}" for i in range(8)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r["doc_id"]: r["text"] for r in drop_repeated_passages(docs).collect()}
        assert got[0] == texts[0]
        for i in range(1, 8):
            assert 50 <= len(got[i].split()) <= 50 + 2 * 16
            assert got[i].split()[:20 + i] == texts[i].split()[:20 + i]


def test_end_marks_of_other_scripts(spark):
    texts = ["天地玄黄。宇宙洪荒！日月盈昃？", "यह एक है। वह दो है।", "هل هذا؟ نعم."]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r["s"] for r in df.select(sentences(F.col("text")).alias("s")).collect()]
    assert got == [["天地玄黄。", "宇宙洪荒！", "日月盈昃？"], ["यह एक है। ", "वह दो है।"], ["هل هذا؟ ", "نعم."]]


def test_passage_of_short_lines(spark):
    rng = random.Random(4)
    menu = "\n".join(sentence(rng, 2) for _ in range(30)) + "\n"
    edge = " ".join(sentence(rng, n) for n in (12, 12, 12, 1, 1, 1)) + "\n"
    own = [sentence(rng, 12) + "\n" for _ in range(8)]
    texts = [own[0] + menu + own[1], own[2] + menu + own[3], own[4] + edge + own[5], own[6] + edge + own[7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in drop_repeated_passages(docs).collect()}
    assert got == {0: texts[0], 1: own[2] + own[3], 2: texts[2], 3: own[6] + own[7]}


def test_rows_that_share_an_id_keep_their_own_text(spark):
    rng = random.Random(6)
    passage = " ".join(sentence(rng, 9) for _ in range(4))
    own = [" ".join(sentence(rng, 8) for _ in range(6)) for _ in range(7)]
    for shared in (None, 7):
        rows = [(shared, own[0]), (shared, f"{own[1]} {passage}"), (shared, own[2]), (shared, own[2]), (9, f"{passage} {own[3]}"), (shared, None)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = sorted((r["text"] or "").strip() for r in drop_repeated_passages(docs).collect())
        assert got == sorted(["", own[0], f"{own[1]} {passage}", own[2], own[2], own[3]])
