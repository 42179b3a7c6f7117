"""Phrases whose words stand together more often than their parts do.

Phrases are counted length by length.  A task keeps its counts in a shallow trie:
the first word leads to a container of phrases, and where a word is so frequent
that its container would outgrow a task, the container is burst into one for each
next word.  When a task's room is full it hands out its fullest containers, whole
subtrees as sorted runs, and Spark merges the runs of each container in one place.

A phrase can only be frequent if its parts are.  A table of bits of fixed size tells
which shorter phrases may be, so most longer ones are never counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import hash_words, mix, slices
from marquee.session import checkpoint_dir

BLANK, PIECE_END = b" \t", b".,;:!?\n\x0b\x0c\r"
ROOM = 1_000_000  # phrases that a task holds
CONTAINERS = 1 << 12
BIT_WORDS = 1 << 20  # 64 bits each
COUNTS = "container int, lang string, phrase string, n long"

KIND = np.zeros(256, np.uint8)  # of a byte: part of a word, blank or end of a piece
KIND[list(BLANK)], KIND[list(PIECE_END)] = 1, 2


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of all texts in lower case (A-Z only) as codes, their vocabulary, and each word's piece."""
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), ""))
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kind = KIND[data]
    word = kind == 0
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    first = ends[:-1][np.diff(ends) > 0]
    starts[first] = word[first]
    at = np.flatnonzero(starts)
    offsets = np.append(np.cumsum(word, dtype=np.int32)[at] - 1, np.count_nonzero(word)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[word])))
    words = words.dictionary_encode()
    piece = np.cumsum(kind == 2, dtype=np.int32)[at] + np.searchsorted(ends, at, "right")
    return words.indices.to_numpy(), words.dictionary, piece


def _hash_phrases(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on, given the words' hashes."""
    size = max(0, len(words) - n + 1)
    total = np.zeros(size, np.uint64)
    for j, factor in enumerate(mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)):
        total += words[j:j + size] * factor
    return mix(total + np.uint64(n))


def _hash_vocabulary(lang: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(hash_words(words) + mix(hash_words(lang)))


def _bit(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase has its bit: the 64-bit word and the mask in it."""
    return (hashes >> np.uint64(6)) % np.uint64(size), np.uint64(1) << (hashes & np.uint64(63))


def count_phrases(texts: pa.Array, lang: str, n: int, bits: np.ndarray, burst: np.ndarray) -> pa.Table:
    """Phrases of ``n`` words that may be frequent by ``bits``, with their counts and containers."""
    codes, vocabulary, piece = split_pieces(texts)
    spelled = vocabulary.to_numpy(zero_copy_only=False)
    hashes = _hash_vocabulary(np.array([lang], object), spelled)[codes] if len(codes) else np.zeros(0, np.uint64)
    ids, alive = codes.astype(np.int64), np.ones(len(codes), bool)
    for length in range(1, n + 1):
        if length > 1:  # two frequent phrases that overlap make a longer one
            alive = alive[:-1] & alive[1:] & (piece[:len(piece) - length + 1] == piece[length - 1:])
            at = np.flatnonzero(alive)
            _, same = np.unique(ids[at] * (ids.max(initial=0) + 1) + ids[at + 1], return_inverse=True)
            ids = np.zeros(len(alive), np.int64)
            ids[at] = same
        if length < n:
            word, mask = _bit(_hash_phrases(hashes, length), len(bits))
            alive = alive & (bits[word] & mask != 0)
    at = np.flatnonzero(alive)
    _, first, counts = np.unique(ids[at], return_index=True, return_counts=True)
    at = at[first]
    words = [vocabulary.take(pa.array(codes[at + j])) for j in range(n)]
    container, open_ = _hash_phrases(hashes, 1)[at], np.ones(len(at), bool)
    for length in range(1, n):  # where a container is burst, the next word counts too
        prefix = _hash_phrases(hashes, length)[at]
        open_ &= np.isin(prefix, burst)
        container = np.where(open_, _hash_phrases(hashes, length + 1)[at], container)
    return pa.table({"container": (container % np.uint64(CONTAINERS)).astype(np.int32), "lang": pa.repeat(lang, len(at)),
                     "phrase": pc.binary_join_element_wise(*words, " "), "n": counts.astype(np.int64)})


def _merged(runs: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(runs).group_by(["container", "lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return merged.rename_columns({"n_sum": "n"}).select(["container", "lang", "phrase", "n"])


def _sorted(run: pa.Table) -> list[pa.RecordBatch]:
    return run.sort_by([("container", "ascending"), ("phrase", "ascending")]).to_batches()


def _runs(batches: Iterator[pa.RecordBatch], n: int, bits: np.ndarray, burst: np.ndarray, room: int) -> Iterator[pa.RecordBatch]:
    """Counts of a task's texts as sorted runs of whole containers."""
    held, size = [], 0
    for batch in slices(batches):
        for lang in pc.unique(batch["lang"]).to_pylist():
            held.append(count_phrases(batch.filter(pc.equal(batch["lang"], lang))["text"], lang, n, bits, burst))
            size += len(held[-1])
        if size > room:
            held = [_merged(held)]
            container = held[0]["container"].to_numpy()
            filled = np.bincount(container, minlength=CONTAINERS)
            order = np.argsort(-filled, kind="stable")
            size = len(held[0])
            excess = max(0, size - room // 2)  # half the room stays free
            full = np.zeros(CONTAINERS, bool)
            full[order[:np.searchsorted(np.cumsum(filled[order]), excess) + 1]] = excess > 0
            yield from _sorted(held[0].filter(pa.array(full[container])))
            held = [held[0].filter(pa.array(~full[container]))]
            size = len(held[0])
    if held:
        yield from _sorted(_merged(held))


def _frequent_bits(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Hash, and place of the bit, of each phrase."""
    for batch in batches:
        split = pc.split_pattern(batch["phrase"], " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        if len(sizes):
            langs = np.repeat(batch["lang"].to_numpy(zero_copy_only=False), sizes)
            hashes = _hash_vocabulary(langs, split.flatten().to_numpy(zero_copy_only=False))
            hashes = _hash_phrases(hashes, sizes[0])[::sizes[0]]  # all have the same length
            word, mask = _bit(hashes, size)
            yield pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "word": word.astype(np.int32), "mask": mask.view(np.int64),
                                              "n": batch["n"]})


def phrase_counts(docs: DataFrame, longest: int, least: int, room: int = ROOM,
                  bit_words: int = BIT_WORDS) -> tuple[DataFrame, DataFrame]:
    """Occurrences of each phrase of 1 to ``longest`` words that has at least ``least``: lang,
    words, phrase, n; and the number of words of each language.  ``docs`` has lang and
    text, neither null."""
    checkpoint_dir(docs.sparkSession)
    bits, burst, found = np.zeros(bit_words, np.uint64), np.zeros(0, np.uint64), None
    for length in range(1, longest + 1):
        runs = docs.mapInArrow(partial(_runs, n=length, bits=bits, burst=burst, room=room), COUNTS)
        merged = runs.repartition("container").groupBy("container", "lang", "phrase").agg(F.sum("n").alias("n"))
        if length == 1:
            merged = merged.checkpoint()
            totals = merged.groupBy("lang").agg(F.sum("n").alias("n"))
        counts = merged.select("lang", F.lit(length).alias("words"), "phrase", "n").filter(F.col("n") >= least).checkpoint()
        found = counts if found is None else found.unionByName(counts)
        if length == longest:
            break
        hashed = counts.select("lang", "phrase", "n").mapInArrow(partial(_frequent_bits, size=bit_words), "hash long, word int, mask long, n long").checkpoint()
        for row in hashed.groupBy("word").agg(F.bit_or("mask").alias("mask")).toLocalIterator():
            bits[row["word"]] |= np.uint64(row["mask"] % (1 << 64))
        # fewer prefixes than there are containers can be that frequent
        total = hashed.agg(F.sum("n")).first()[0] or 0
        heavy = hashed.filter(F.col("n") > total / CONTAINERS).select("hash").toPandas()["hash"]
        burst = np.concatenate([burst, heavy.to_numpy(np.int64).view(np.uint64)])
    return found, totals


def collocations(docs: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, covered: int = 80,
                 text: str = "text", lang: str = "lang", room: int = ROOM, bit_words: int = BIT_WORDS) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how firmly they hold together.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and into
    words at blanks and tabs.  A phrase with ``a`` occurrences, at least ``least``, is cut
    in two after each word; with ``l`` and ``r`` occurrences of the parts its score is
    2,000,000 a / (l + r), rounded down, at the cut where that is lowest (the first of
    equal ones).  A phrase goes if a longer one around it has ``covered`` percent of its
    occurrences.  ``n`` counts all words of the language.

    Columns: lang, rank, phrase, a, l, r, n, score.  Equal scores stand by ``a``, greatest
    first, then phrase.  A null language is ``und``; a null text is empty.  Repeated rows
    count each time.  Texts without frequent phrases give no rows.

    ``room`` (phrases that a task holds) and ``bit_words`` (size of the table of bits)
    bound memory and make no difference to the result.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    counts, totals = phrase_counts(docs, longest, least, room, bit_words)
    words = F.split("phrase", " ")
    known = counts.select("lang", "phrase", "n")
    phrases = counts.filter("words > 1").withColumnRenamed("n", "a")

    cuts = phrases.select("lang", "phrase", "a", words.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"))
    parts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
             .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)")
    scored = (parts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    inner = phrases.filter("words > 2").select("lang", "a", "words", words.alias("w"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    around = inner.groupBy("lang", F.array_join(F.slice("w", F.col("start"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (F.col("around").cast("decimal(19, 0)") * 100 < F.col("a").cast("decimal(19, 0)") * covered))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
