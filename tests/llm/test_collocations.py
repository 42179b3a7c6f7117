"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from marquee.llm import collocations as co

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def plain(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        long = {p: a for p, a in f.items() if a >= least and " " in p}
        kept = []
        for phrase, a in long.items():
            if any(f" {phrase} " in f" {other} " and other != phrase and 100 * b >= 80 * a for other, b in long.items()):
                continue
            w = phrase.split(" ")
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k in range(1, len(w))
                                 for l, r in [(f[" ".join(w[:k])], f[" ".join(w[k:])])])
            kept.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.mark.parametrize("room, containers, bit_words", [(1_000_000, 1 << 12, 1 << 20), (50, 300, 1)])
def test_equals_plain_count(spark, monkeypatch, room, containers, bit_words):
    draw = random.Random(9)
    words = ["The", "the", "cat", "sat", "on", "mat", "é", "É", "a b", "x-y", "new", "york", "z"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "? "]
    rows = [(i, "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(60))), draw.choice(["en", "de", None, "und"]), 1, "")
            for i in range(150)]
    rows += [(i, "Of the new york mat; of the sea", "en", 1, "") for i in range(40)]
    rows += [(1, None, "en", 1, ""), (1, "", "fr", None, ""), (2, "lonely words here", "fr", None, ""), rows[0], (3, " ,.", None, 0, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    monkeypatch.setattr(co, "CONTAINERS", containers)  # how frequent a word must be to burst
    for top in (2000, 15):
        got = [tuple(r) for r in co.collocations(docs, top=top, least=12, room=room, bit_words=bit_words).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(rows, top, 12)


def test_no_texts(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
