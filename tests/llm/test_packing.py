"""Packing against the tokenizer itself and the lower bound on sequences."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["plain words here", "", None, "a  b   c ", " lead", "trail ", "x\n\ny \n z", " wide space s", "it's 12½ km²",
         "word " * 3000, "z" * 5000, "<|endoftext|> inside", "same", "same", "emoji 😀 \x1c sep"]


def encoded(text):
    from tokenizers import Tokenizer
    return [*Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids, packing.END]


def test_every_character_and_long_runs():
    characters = [chr(c) for c in range(1, 0x11000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}b1{c}2.{c}{c} {c}x  {c}" for c in characters[i:i + 5000]) for i in range(0, len(characters), 5000)]
    texts += ["x" + " " * 1_200_000 + "y", "\n" * 50_000, "z" * 100_000]
    ids, offsets = packing.encode(pa.array(texts), FILE)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == encoded(text)


@pytest.mark.parametrize("with_ids", [True, False])
def test_round_trip(spark, with_ids):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, total string")
    got = packing.pack_documents(docs, FILE, capacity=64, with_ids=with_ids).toPandas().sort_values(["doc_id", "piece"])
    for i, text in enumerate(TEXTS):
        ids, mine = np.array(encoded(text), "<u4"), got[got.doc_id == i]
        assert mine.length.sum() == len(ids)
        assert (mine.length.iloc[1:] == 64).all()
        for _, piece in mine.iterrows():
            part = ids[piece.start:piece.start + piece.length]
            assert zlib.crc32(part) == piece.ids_crc32
            if with_ids:
                assert list(part) == list(piece.ids)
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64


def bound(lengths, capacity):
    """Sequences that any packing needs: long items have their own, shorter ones fill what is left there."""
    best = 0
    for a in range(capacity // 2 + 1):
        own, large = lengths > capacity - a, (lengths > capacity // 2) & (lengths <= capacity - a)
        small = (lengths >= a) & (lengths <= capacity // 2)
        more = lengths[small].sum() - (large.sum() * capacity - lengths[large].sum())
        best = max(best, own.sum() + large.sum() + max(0, -(-more // capacity)))
    return best


def test_few_sequences():
    random = np.random.default_rng(0)
    # with items of a fifth to a half of a sequence, no packing comes near the bound
    for lengths, near in ((random.integers(1, 1024, 3000), 1.005), (random.geometric(0.005, 2000).clip(1, 1024), 1.005),
                          (random.integers(200, 500, 3000), 1.06)):
        sequence, offset, used = packing.pack(lengths, 1024)
        assert np.bincount(sequence, lengths).max() <= 1024
        assert used <= near * bound(lengths, 1024) + 1
        assert used <= len(packing.best_fit(lengths, 1024))


def test_exchange_fills_what_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # 30 in three sequences of 10
    start = [[0], [1, 3], [2, 4], [5, 6]]
    done = packing.exchange(lengths, start, 10)
    assert sorted(i for b in done for i in b) == list(range(7))
    assert len(done) == 3
    stuck = [[0], [1], [2]]
    assert packing.exchange(np.array([600, 600, 600]), [list(b) for b in stuck], 1024) == stuck


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
