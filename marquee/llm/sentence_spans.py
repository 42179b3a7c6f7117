"""Removal of passages that repeat across documents, by sliding sentence spans.

A text is cut into sentences, and long ones into parts at places that the words
around them decide, so that a passage is cut alike wherever it stands.  Runs of
consecutive sentences are hashed and matched over all documents.  The first place
of a repeated run stays; sentences that any later place covers go.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.words import mix, slices

LONGEST = 16  # words of a part
SLICE_BYTES = 2_000_000
END_MARKS = np.array([ord(c) for c in "。！？．｡…‼⁇⁈⁉।॥۔؟։።፧။។"])
# Scripts without blanks between words, where each character counts as a word:
# Thai and Lao, Burmese, Khmer, kana, Chinese characters.
UNSPACED = ((0x0E01, 0x0EFF), (0x1000, 0x1049), (0x1780, 0x17D3), (0x3041, 0x30FF), (0x3400, 0x9FFF),
            (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)


class Parts(NamedTuple):
    """Sentences of several texts: text ``i`` has those from ``offsets[i]`` to ``offsets[i + 1]``.

    Sentence ``j`` has the bytes from ``bounds[j]`` to ``bounds[j + 1]`` of ``data`` and the
    words from ``words[j]`` to ``words[j + 1]``, whose hashes are ``hashes``."""

    data: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


@lru_cache(2)
def _known_powers(base: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(SLICE_BYTES - 1, base, np.uint64)), dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    if n <= SLICE_BYTES:
        return _known_powers(base)[:n]
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)), dtype=np.uint64)


def _wide(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of more than a byte: code points, first bytes, and the bytes after them."""
    at = np.flatnonzero(data >= 0xC0)
    lead = data[at].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    for i in (1, 2, 3):
        more = size > i
        code[more] = code[more] << 6 | data[at[more] + i] & 0x3F
    return code, at, at + size


def _word_starts(data: np.ndarray, blank: np.ndarray, texts: np.ndarray, wide: tuple) -> np.ndarray:
    """First byte of each word; a text of blanks alone counts as a word."""
    begins = texts[:-1][np.diff(texts) > 0]
    start = ~blank
    start[1:] &= blank[:-1]
    start[begins] = ~blank[begins]
    code, at, after = wide
    alone = np.zeros(len(code), bool)
    for a, b in UNSPACED:
        alone |= (code >= a) & (code <= b)
    after = after[alone & (after < len(data))]
    start[after] = ~blank[after]
    start[at[np.isin(code, END_MARKS)]] = False  # a mark belongs to the word before it
    start[at[alone]] = True
    found = np.flatnonzero(start)
    empty = np.diff(np.searchsorted(found, texts)) == 0
    blanks = texts[:-1][empty & (np.diff(texts) > 0)]
    return np.union1d(found, blanks) if len(blanks) else found


def _inner_cuts(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words after which a long sentence is cut.

    Of any ``LONGEST`` places in a row without an end of a sentence, the one whose two
    words have the least hash is a cut.  So no part is longer, and cuts depend on the
    words near them alone."""
    key = mix(hashes + np.uint64(3) * np.append(hashes[1:], np.uint64(0))) | np.uint64(1)
    key[ends] = 0
    edge = np.zeros(LONGEST - 1, np.uint64)
    least = np.append(key, edge)
    for step in (1, 2, 4, 8):  # of LONGEST places from each on
        least = np.minimum(least[:-step], least[step:])
    most = np.append(edge, least)
    for step in (1, 2, 4, 8):
        most = np.maximum(most[:-step], most[step:])
    return (key == most) & ~ends


def split(texts: pa.Array) -> Parts:
    """Sentences of each text (null counts as empty); joined together they give the text again."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, places, buffer = texts.buffers()
    bounds = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        none = np.zeros(1, np.int64)
        return Parts(data, none, none, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    blank = (data == 32) | (data >= 9) & (data <= 13)
    wide = _wide(data)
    at = _word_starts(data, blank, bounds, wide)
    values = np.where(blank, np.uint64(0), BYTE_HASHES[data]) * _powers(BASE, len(data))
    hashes = mix(np.add.reduceat(values, at) * _powers(INVERSE, len(data))[at])
    mark = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    mark[wide[2][np.isin(wide[0], END_MARKS)] - 1] = True
    ends = mark[at + np.add.reduceat(~blank, at, dtype=np.int64) - 1]
    breaks = np.searchsorted(at, np.flatnonzero((data == 10) | (data == 13)), "right") - 1
    ends[breaks[breaks >= 0]] = True
    of_text = np.searchsorted(at, bounds)
    ends[of_text[1:][np.diff(of_text) > 0] - 1] = True
    words = np.append(0, np.flatnonzero(ends | _inner_cuts(hashes, ends)) + 1)
    offsets = np.searchsorted(words[:-1], of_text)
    cuts = np.append(at[words[:-1]], len(data))
    some = np.diff(offsets) > 0
    cuts[offsets[:-1][some]] = bounds[:-1][some]  # blanks before the first word
    return Parts(data, cuts, words, hashes, offsets)


def sentences(text: Column) -> Column:
    """Sentences of a text in order; joined together they give the text again."""
    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.list_(pa.string()))]
        for piece in slices([pa.record_batch([texts], ["text"])], size=SLICE_BYTES):
            parts = split(piece.column("text"))
            strings = pa.StringArray.from_buffers(len(parts.bounds) - 1, pa.py_buffer(parts.bounds.astype(np.int32)),
                                                  pa.py_buffer(parts.data))
            out.append(pa.ListArray.from_arrays(pa.array(parts.offsets.astype(np.int32)), strings))
        return pa.concat_arrays(out)

    return F.when(text.isNotNull(), cut(text))


def find_runs(parts: Parts, length: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last sentence of each run, and a hash of its words.

    For each sentence these are the shortest run that begins with it and the shortest
    that ends with it, of ``length`` sentences and ``words`` words at least."""
    begin, end, n = parts.words[:-1], parts.words[1:], np.arange(len(parts.words) - 1)
    text = np.repeat(np.arange(len(parts.offsets) - 1), np.diff(parts.offsets))
    last = np.maximum(n + length - 1, np.searchsorted(end, begin + words))
    first = np.minimum(n - length + 1, np.searchsorted(begin, end - words, "right") - 1)
    ahead = last < parts.offsets[1:][text]
    back = first >= parts.offsets[:-1][text]
    back[back] = last[first[back]] != n[back]  # not found from its first sentence
    a, b = np.concatenate([n[ahead], first[back]]), np.concatenate([last[ahead], n[back]])
    sums = np.append(np.uint64(0), np.cumsum(parts.hashes * _powers(BASE, len(parts.hashes)), dtype=np.uint64))
    return a, b, mix((sums[end[b]] - sums[begin[a]]) * _powers(INVERSE, len(parts.hashes))[begin[a]])


def _runs(batches: Iterator[pa.RecordBatch], length: int, words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=SLICE_BYTES):
        parts = split(batch.column("text"))
        first, last, run = find_runs(parts, length, words)
        row = np.searchsorted(parts.offsets, first, "right") - 1
        first, last = first - parts.offsets[row], last - parts.offsets[row]
        yield pa.record_batch([batch.column("_id").take(pa.array(row)), pa.array(run.view(np.int64)),
                               pa.array(first << 32 | last)], ["_id", "run", "at"])


def runs(docs: DataFrame, doc_id: str, text: str, length: int, words: int) -> DataFrame:
    """Every run of sentences (see ``find_runs``): its document ``_id``, its hash ``run`` and its
    place ``at``, which holds the first sentence in the upper 32 bits and the last in the lower."""
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["_id"], T.StructField("run", T.LongType()), T.StructField("at", T.LongType())])
    return rows.mapInArrow(partial(_runs, length=length, words=words), schema)


def without_runs(text: Column, runs: Column, length: int, words: int) -> Column:
    """The text without the ``runs`` given, and the positions of the sentences removed.

    Only runs that the text itself has count; others were found in another text of
    the same id."""
    @F.arrow_udf("struct<text: string, removed: array<int>>")
    def cut(texts: pa.Array, given: pa.Array) -> pa.Array:
        kind = pa.struct([("text", pa.string()), ("removed", pa.list_(pa.int32()))])
        out = [pa.array([], kind)]
        for piece in slices([pa.record_batch([texts, given], ["text", "given"])], size=SLICE_BYTES):
            parts, lists = split(piece.column("text")), piece.column("given")
            run, at = (pc.struct_field(lists.flatten(), i).to_numpy() for i in (0, 1))
            first, last, known = find_runs(parts, length, words)
            row = np.searchsorted(parts.offsets, first, "right") - 1
            place = first - parts.offsets[row] << 32 | last - parts.offsets[row]

            def key(row: np.ndarray, run: np.ndarray, at: np.ndarray) -> np.ndarray:
                return mix(run.view(np.uint64) + mix(at.view(np.uint64) + mix(row.astype(np.uint64))))

            asked = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            gone = np.isin(key(row, known, place), key(asked, run, at))
            edges = np.zeros(len(parts.bounds), np.int64)
            np.add.at(edges, first[gone], 1)
            np.add.at(edges, last[gone] + 1, -1)
            covered = np.cumsum(edges)[:-1] > 0
            sizes = np.diff(parts.bounds)
            ends = np.append(0, np.cumsum(np.where(covered, 0, sizes)))[parts.offsets]
            left = pa.StringArray.from_buffers(len(lists), pa.py_buffer(ends.astype(np.int32)),
                                               pa.py_buffer(parts.data[np.repeat(~covered, sizes)]))
            removed = np.flatnonzero(covered)
            places = removed - parts.offsets[np.searchsorted(parts.offsets, removed, "right") - 1]
            bounds = np.searchsorted(removed, parts.offsets).astype(np.int32)
            out.append(pa.StructArray.from_arrays([left, pa.ListArray.from_arrays(pa.array(bounds), pa.array(places.astype(np.int32)))],
                                                  fields=list(kind)))
        return pa.concat_arrays(out)

    return cut(text, runs)


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 3,
                           words: int = 15) -> DataFrame:
    """The documents without passages that an earlier document, or an earlier place, has.

    A passage is a run of sentences, ``length`` or more, with ``words`` words or
    more.  The first place is that of the smallest id, then the smallest offset.
    Columns stay as they are but for the text; ``removed`` has the sentences taken
    out, as an array of their positions (empty if none).  Texts without a
    repeated run, null and empty ones included, stay as they are.  A null id comes first.
    Rows that share an id, or have none, lose only what their own text repeats; a
    passage that stands at the same place in several of them stays in each.  A column
    ``removed`` that the documents have is replaced.
    """
    names = [c for c in docs.columns if c != "removed"]
    found = runs(docs, doc_id, text, length, words)  # found twice: that takes less disk than keeping them
    firsts = (found.groupBy("run").agg(F.min(F.struct("_id", "at")).alias("first"), F.max(F.struct("_id", "at")).alias("last"))
              .filter("first != last").select("run", "first"))
    later = found.join(firsts, "run").filter(~F.struct("_id", "at").eqNullSafe(F.col("first")))
    covered = later.groupBy("_id").agg(F.collect_set(F.struct("run", "at")).alias("_runs"))
    joined = docs.join(covered, F.col(doc_id).eqNullSafe(F.col("_id")), "left")
    given = F.coalesce("_runs", F.array().cast("array<struct<run:bigint,at:bigint>>"))
    # texts without a later run are not looked at again
    joined = joined.withColumn("_left", without_runs(F.when(F.size(given) > 0, F.col(text)), given, length, words))
    changed = F.size("_left.removed") > 0
    return (joined.withColumn("removed", F.col("_left.removed"))
            .withColumn(text, F.when(changed, F.col("_left.text")).otherwise(F.col(text))).select(*names, "removed"))
