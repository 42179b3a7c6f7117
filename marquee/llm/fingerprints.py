"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighing as often as it occurs.  A fingerprint is
a row of independent samples of (word, level of its weight), drawn so that two
texts get the same sample with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
Each sample needs two gamma variates and a uniform one per word; they come from
a hash of the word, so every process draws the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.words import hash_words, mix, slices, split_words

SAMPLES = 64
LEVELS = 1 << 16


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2 in ``LEVELS`` equal steps."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(LEVELS) + 0.5) / LEVELS, 1 - np.exp(-x) * (1 + x), x)


def sample(texts: pa.Array, samples: int, gamma: np.ndarray) -> np.ndarray:
    """A byte per text and sample; texts without words have zeros."""
    words = split_words(texts)
    vocabulary, n = max(1, len(words.vocabulary)), len(texts)
    owner = np.repeat(np.arange(n), np.diff(words.offsets))
    pairs, weight = np.unique(owner * np.int64(vocabulary) + words.codes, return_counts=True)
    owner, code = np.divmod(pairs, vocabulary)
    terms, at = np.unique(code * np.int64(1 << 32) + weight, return_inverse=True)
    hashes = hash_words(words.vocabulary)[terms >> 32]
    log_weight = np.log((terms & 0xFFFFFFFF).astype(float))
    out = np.zeros((n, samples), np.uint8)
    if not len(owner):
        return out
    full = np.unique(owner)
    starts = np.searchsorted(owner, full)
    log_gamma = np.log(gamma)
    for k, seed in enumerate(mix(np.arange(1, samples + 1, dtype=np.uint64))):
        bits = mix(hashes + seed)
        r = gamma[bits & np.uint64(0xFFFF)]
        log_c = log_gamma[(bits >> np.uint64(16)) & np.uint64(0xFFFF)]
        beta = ((bits >> np.uint64(32)) & np.uint64(0xFFFF)).astype(float) / LEVELS
        level = np.floor(log_weight / r + beta)
        rank = (log_c - r * (level - beta + 1) + 4096).astype(np.float32).view(np.uint32)
        name = mix(bits + level.astype(np.int64).view(np.uint64)) & np.uint64(0xFFFFFFFF)
        best = np.minimum.reduceat(((rank.astype(np.uint64) << np.uint64(32)) | name)[at], starts)
        out[full, k] = (best & np.uint64(0xFF)).astype(np.uint8)
    return out


def _add(batches: Iterator[pa.RecordBatch], columns: dict[str, str], samples: int, kept: list[str]) -> Iterator[pa.RecordBatch]:
    gamma = _gamma_quantiles()
    for batch in slices(batches, next(iter(columns))):
        texts = pa.concat_arrays([batch.column(c) for c in columns])
        prints = sample(texts, samples, gamma)
        empty = np.diff(split_words(texts).offsets) == 0 if not prints.any(axis=1).all() else np.zeros(len(texts), bool)
        strings = ["" if e else p.tobytes().hex() for p, e in zip(prints, empty)]
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), *(pa.array(strings[i * n:(i + 1) * n], pa.string()) for i in range(len(columns)))],
            names=[*kept, *columns.values()])


def fingerprints(docs: DataFrame, columns: dict[str, str] | None = None, samples: int = SAMPLES) -> DataFrame:
    """Replace text columns by their fingerprints; ``columns`` maps a text column to its
    fingerprint's name (``text`` to ``fingerprint`` if left out).  All other columns stay.

    A fingerprint is a string of two hexadecimal digits per sample.  Equal texts,
    and texts that differ in white space or the order of words only, have equal
    fingerprints.  A text without words, null included, has an empty one.
    """
    columns = columns or {"text": "fingerprint"}
    kept = [c for c in docs.columns if c not in columns]
    filled = docs.select(*kept, *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns))
    schema = T.StructType([*(docs.schema[c] for c in kept),
                           *(T.StructField(c, T.StringType()) for c in columns.values())])
    return filled.mapInArrow(partial(_add, columns=columns, samples=samples, kept=kept), schema)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Estimated generalised Jaccard similarity, 0 to 1, of two fingerprinted texts.

    The share of equal samples, less the 1 in 256 that agree by chance.  Two
    empty fingerprints are alike, an empty and a full one are not.
    """
    same = F.aggregate(F.sequence(F.lit(0), F.lit(samples - 1)), F.lit(0), lambda n, i: n + (
        F.substring(a, i * 2 + 1, F.lit(2)) == F.substring(b, i * 2 + 1, F.lit(2))).cast("int"))
    share = F.greatest(F.lit(0.0), (same / samples - 1 / 256) / (1 - 1 / 256))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(share)
