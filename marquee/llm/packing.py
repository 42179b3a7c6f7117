"""Packing of tokenized documents into as few training sequences as possible.

Documents longer than a sequence fill whole ones; what is left of them, and all
shorter documents, are packed whole.  A best fit comes first.  Then a local
search exchanges documents between underfull sequences: it moves one, swaps one
for one, or two for one, always so that the sum of squared fills grows.  The
fuller ones fill up and the emptier ones run empty.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.words import slices

END = 2
TIGHTEST = 16
GROUP = 50_000
GROUP_WITH_IDS = 6_000
# Where byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each item, longest first, where it leaves the least room."""
    bins, room, rooms = [], [[] for _ in range(capacity + 1)], 0  # rooms: bit r is set if a bin has r left
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
        else:
            left, b = capacity, len(bins)
            bins.append([])
        bins[b].append(int(i))
        left -= size
        if not room[left]:
            rooms |= 1 << left
        room[left].append(b)
    return bins


def exchange(lengths: np.ndarray, bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges that increase the squared fill."""
    size = lengths.tolist()
    fill = [sum(size[i] for i in b) for b in bins]
    while True:
        open_ = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: fill[b])
        wanted, sizes, version = [[] for _ in range(capacity + 1)], 0, dict.fromkeys(open_, 0)

        def offer(b):
            """A bin takes up to its room, and more if it gives an item back."""
            nonlocal sizes
            for i in (None, *bins[b]):
                back = 0 if i is None else size[i]
                d = capacity - fill[b] + back
                heapq.heappush(wanted[d], (back, b, version[b], -1 if i is None else i))
                sizes |= 1 << d

        def taker(given, donor):
            """The tightest bin that gains by taking ``given`` from ``donor``."""
            above = sizes >> given
            for _ in range(TIGHTEST):
                if not above:
                    return None
                d = given + (above & -above).bit_length() - 1
                while wanted[d] and wanted[d][0][2] != version[wanted[d][0][1]]:
                    heapq.heappop(wanted[d])
                if wanted[d]:
                    back, b, _, i = wanted[d][0]
                    if b != donor and back < given and fill[b] + given - back > fill[donor]:
                        return b, i, back
                above &= above - 1
            return None

        for b in open_:
            offer(b)
        emptied = False
        for donor in open_:
            moved = True
            while moved and bins[donor] and fill[donor] < capacity:
                moved = False
                ones = sorted(bins[donor], key=lambda i: -size[i])
                for given in chain(((i,) for i in ones), combinations(ones[:8], 2)):
                    total = sum(size[i] for i in given)
                    found = taker(total, donor) if total <= capacity else None
                    if found:
                        b, i, back = found
                        bins[donor] = [x for x in bins[donor] if x not in given] + ([i] if i >= 0 else [])
                        bins[b] = [x for x in bins[b] if x != i] + list(given)
                        fill[donor] += back - total
                        fill[b] += total - back
                        for changed in (donor, b):
                            version[changed] += 1
                            if bins[changed] and fill[changed] < capacity:
                                offer(changed)
                        moved = True
                        break
            emptied |= not bins[donor]
        if not emptied:
            return [b for b in bins if b]


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each item, and the number of sequences."""
    bins = exchange(lengths, best_fit(lengths, capacity), capacity)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for b, items in enumerate(bins):
        sequence[items] = b
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
    return sequence, offset, len(bins)


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a JSON file, as an encoder that is fast on whole texts.

    Its vocabulary writes each byte as a character: visible ones as themselves,
    the others as the characters from 256 on.  Ids ascend in the order of merges.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    visible = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = sorted(set(range(256)) - set(visible))
    of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _ids(text: str, path: str) -> np.ndarray:
    try:
        return load_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of white space too long for its way of splitting; the file's own library takes it
        return np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, np.uint32)


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``END``, and their offsets."""
    ids, end = [_ids(t or "", path) for t in texts.to_pylist()], np.array([END], np.uint32)
    offsets = np.cumsum([0, *(len(i) + 1 for i in ids)])
    return np.concatenate([x for i in ids for x in (i, end)] or [end[:0]]), offsets


def _tokenize(batches: Iterator[pa.RecordBatch], path: str, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Per document its number of ids and a checksum for each piece."""
    for batch in slices(batches):
        tokens, offsets = encode(batch.column("text"), path)
        lengths, sums = np.diff(offsets), []
        tokens = tokens.astype("<u4")
        for a, b in zip(offsets[:-1], offsets[1:]):
            cuts = [a, *range(a + ((b - a) % capacity or capacity), b, capacity), b]
            sums.append([zlib.crc32(tokens[x:y]) for x, y in zip(cuts, cuts[1:])])
        columns = [batch.column("doc_id"), pa.array(lengths), pa.array(sums, pa.list_(pa.int64()))]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens.astype(np.int32))))
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "total", "sums", "ids"][:len(columns)])


def _placed(group: pa.Table, capacity: int, groups: int) -> pa.Table:
    """Sequence and offset of each document's first piece; later pieces have ``rest`` and up."""
    total = group.column("total").to_numpy()
    first = np.where(total % capacity == 0, capacity, total % capacity)
    sequence, offset, used = pack(first, capacity)
    more = (total - first) // capacity
    rest = used + np.cumsum(more) - more
    number = group.column("task")[0].as_py()
    for name, column in (("sequence", sequence * groups + number), ("offset", offset), ("rest", rest)):
        group = group.append_column(name, pa.array(column))
    return group


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, doc_id: str = "doc_id", text: str = "text",
                   with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids; a row per piece.

    ``tokenizer`` is the path of a byte-level tokenizer file, readable on every
    executor.  Columns: doc_id, piece from 0, start (ids of the document before
    it), length, ids_crc32 of the ids as little-endian 32-bit integers,
    sequence_id, offset in the sequence, and ``ids`` unless left out.  Only
    documents longer than a sequence are cut; their first piece may be shorter.

    Every text ends with id 2; a null or empty one is that id alone.  Repeated rows
    are packed each.  Documents are packed in groups of some ten thousand by a
    hash, so memory is bounded, and each group leaves about one sequence unfilled.
    """
    groups = max(1, docs.count() // (GROUP_WITH_IDS if with_ids else GROUP))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, total long, sums array<long>" + ", ids array<int>" * with_ids
    task = F.pmod(F.xxhash64("doc_id", "total", F.get("sums", F.lit(0))), F.lit(groups)).cast("long")
    tokens = rows.mapInArrow(partial(_tokenize, path=tokenizer, capacity=capacity, with_ids=with_ids), columns)

    def place(group: pa.Table) -> pa.Table:
        return _placed(group, capacity, groups)

    placed = tokens.withColumn("task", task).groupBy("task").applyInArrow(
        place, columns + ", task long, sequence long, offset long, rest long")
    pieces = placed.select("*", F.posexplode("sums").alias("piece", "ids_crc32"))
    first = F.col("total") - (F.size("sums") - 1) * capacity
    later = F.col("piece") > 0
    pieces = pieces.withColumns({
        "start": F.when(later, first + (F.col("piece") - 1) * capacity).otherwise(0).cast("long"),
        "length": F.when(later, F.lit(capacity)).otherwise(first).cast("long"),
        "sequence_id": F.when(later, (F.col("rest") + F.col("piece") - 1) * groups + F.col("task")).otherwise(F.col("sequence")),
        "offset": F.when(later, 0).otherwise(F.col("offset"))})
    if with_ids:
        pieces = pieces.withColumn("ids", F.slice("ids", (F.col("start") + 1).cast("int"), F.col("length").cast("int")))
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)
