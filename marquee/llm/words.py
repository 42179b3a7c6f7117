"""Vectorised word handling inside Spark tasks.

Texts arrive as Arrow string arrays.  Words are the runs between white space;
each distinct word of a slice is looked at once and every further occurrence is
an integer code, so per-word Python work grows with the vocabulary, not with
the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6_000_000


class Words(NamedTuple):
    """Words of a slice of texts: ``codes[offsets[i]:offsets[i + 1]]`` index the
    ``vocabulary`` for text ``i``."""

    codes: np.ndarray
    vocabulary: np.ndarray
    offsets: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of text (one row at least)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // size
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array) -> Words:
    """Words of each text (null counts as empty)."""
    lists = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    vocabulary = flat.dictionary.to_numpy(zero_copy_only=False)
    blank = np.flatnonzero(vocabulary == "")  # from white space at an end
    if blank.size:
        real = codes != blank[0]
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return Words(codes, vocabulary, offsets)


def hash_words(vocabulary: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(vocabulary.astype(object), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and their offsets per text.

    A text of fewer words has one shingle, all its words; one without words has none.
    Repeated shingles stay.
    """
    words = split_words(texts)
    hashes = hash_words(words.vocabulary)[words.codes]
    padded = np.concatenate([hashes, np.zeros(n - 1, np.uint64)])
    starts, lengths = words.offsets[:-1], np.diff(words.offsets)
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(len(hashes), np.uint64)
    for j in range(n):
        runs += padded[j:j + len(hashes)] * factors[j]
    for i in np.flatnonzero((lengths > 0) & (lengths < n)):
        a, k = starts[i], lengths[i]
        runs[a] = (hashes[a:a + k] * factors[:k]).sum(dtype=np.uint64)
    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    keep = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(keep, starts[counts > 0], 1)
    np.add.at(keep, (starts + counts)[counts > 0], -1)
    kept = np.cumsum(keep[:-1]) > 0
    return mix(runs[kept]), np.concatenate([[0], np.cumsum(counts)])
