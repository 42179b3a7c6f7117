"""Toxicity scores of texts from a factorization machine over hashed terms.

A text is the set of its terms: its words and their first letters, so that an
inflected insult is known by its stem.  Terms are hashed into buckets.  Spark
counts in how many toxic and clean labelled texts each bucket occurs, over the
whole training sample; buckets that tell the two apart become the inputs.  The
machine then learns a weight per input and a weight per pair of inputs, the
latter as a product of short factors, so that two terms can mean more (or less)
together than apart.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices, split_words
from marquee.session import checkpoint_dir

BUCKETS = 1 << 22
STEMS = (4, 5, 6)
SLICE = 2_000_000  # bytes of text; a word has several terms
MAX_ROWS = 20_000
SAMPLE_PARTS = 16
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


@dataclass(frozen=True)
class FactorizationMachine:
    """``buckets`` holds the hashed terms that count, in ascending order; ``weights``
    and ``factors`` have a row for each."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: np.ndarray, inputs: np.ndarray, n: int) -> np.ndarray:
        """Probability that each of ``n`` texts is toxic; text ``texts[i]`` has input ``inputs[i]``."""
        linear = self.bias + np.bincount(texts, self.weights[inputs], n)
        for f in self.factors.T:
            v = f[inputs]
            linear += 0.5 * (np.bincount(texts, v, n) ** 2 - np.bincount(texts, v * v, n))
        return 1 / (1 + np.exp(-np.clip(linear, -30, 30)))


def terms(word: str) -> set[int]:
    """Buckets of a word: itself and its stems, without case and outer punctuation."""
    word = EDGES.sub("", word.lower())
    if not word:
        return set()
    found = {word, *(f"{word[:k]}*" for k in STEMS if len(word) >= k)}
    return {zlib.crc32(t.encode("utf-8", "surrogatepass")) % BUCKETS for t in found}


def term_sets(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs of a slice of texts; with ``known``, buckets
    are given as positions in it and all others are left out."""
    words = split_words(texts)
    wanted = None if known is None else {int(b): i for i, b in enumerate(known)}
    sizes, flat = np.zeros(len(words.vocabulary), np.int64), []
    for i, word in enumerate(words.vocabulary):
        found = terms(word) if wanted is None else [wanted[b] for b in terms(word) if b in wanted]
        sizes[i] = len(found)
        flat.extend(found)
    flat, starts = np.array(flat, np.int64), np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    some = sizes[words.codes] > 0
    owner, codes = owner[some], words.codes[some]
    pairs = np.unique(owner * np.int64(max(1, len(words.vocabulary))) + codes)
    owner, codes = np.divmod(pairs, max(1, len(words.vocabulary)))
    n = sizes[codes]
    at = np.repeat(starts[codes] - np.cumsum(n) + n, n) + np.arange(n.sum())
    pairs = np.unique(np.repeat(owner, n) * np.int64(BUCKETS) + flat[at])
    return pairs // BUCKETS, pairs % BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that hold each bucket, a row for each bucket and slice."""
    for batch in slices(batches, size=SLICE):
        owner, bucket = term_sets(batch.column("text"))
        toxic = batch.column("label").to_numpy(zero_copy_only=False)[owner] == 1
        found, at = np.unique(bucket, return_inverse=True)
        hits = np.bincount(at, toxic, len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(hits), pa.array(np.bincount(at, minlength=len(found)) - hits)],
            names=["bucket", "toxic", "clean"])


def _inputs(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=SLICE):
        owner, inputs = term_sets(batch.column("text"), known)
        offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(inputs.astype(np.int32)))],
            names=["label", "inputs"])


def _association(toxic: Column, clean: Column, toxics: int, cleans: int) -> Column:
    """Log-likelihood ratio of a bucket's counts against the share of toxic texts."""
    seen = toxic + clean
    total = toxics + cleans

    def part(count, expected):
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    return 2 * (part(toxic, seen * toxics / total) + part(clean, seen * cleans / total)
                + part(toxics - toxic, (total - seen) * toxics / total)
                + part(cleans - clean, (total - seen) * cleans / total))


def _drawn(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows by the hash of ``key``; all of them if there are no more."""
    share = max_rows / max(1, rows.count())
    return rows if share >= 1 else rows.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000_000)) < int(share * 1_000_000_000))


def labelled_texts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "label", max_rows: int = MAX_ROWS) -> DataFrame:
    """``text`` and ``label`` of about ``max_rows`` labelled documents at most, to train on.

    The sample is drawn from the distinct ids and labels alone, so it is small
    enough to be sent to the documents, and no other text moves.  Labels other than
    0 and 1, null ids and labels without a document are left out; an id with both
    labels gives a row for each.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.filter(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("_id"), F.col(label).alias("label")).distinct()
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    return (texts.join(F.broadcast(_drawn(known, "_id", max_rows)), "_id").select("text", "label")
            .repartition(SAMPLE_PARTS).checkpoint())


def fit(labelled: DataFrame, text: str = "text", label: str = "label", max_rows: int = MAX_ROWS,
        evidence: float = 25.0, rank: int = 4, epochs: int = 60,
        seed: int = 7) -> FactorizationMachine:
    """Train on labelled texts (1 toxic, 0 clean; rows with another label are left out).

    At most about ``max_rows`` rows are used, drawn by the hash of their text;
    this bounds what reaches the driver to ``max_rows`` short lists of inputs.
    A bucket becomes an input if the log-likelihood ratio of its counts is at
    least ``evidence``, which the drawn rows alone bound.  Without both labels the
    machine has no inputs and scores all texts alike.
    """
    rows = _drawn(labelled.filter(F.col(label).isin(0, 1)).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("long").alias("label")), "text", max_rows)
    by_label = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxics, cleans = by_label.get(1, 0), by_label.get(0, 0)
    bias = float(np.log((toxics + 0.5) / (cleans + 0.5)))
    nothing = FactorizationMachine(np.zeros(0, np.int64), bias, np.zeros(0), np.zeros((0, rank)))
    if not toxics or not cleans:
        return nothing
    counts = rows.mapInArrow(_count, "bucket long, toxic long, clean long").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    strong = (counts.withColumn("evidence", _association(F.col("toxic"), F.col("clean"), toxics, cleans))
              .filter(F.col("evidence") >= evidence))
    known = np.array(sorted(r["bucket"] for r in strong.select("bucket").collect()), np.int64)
    if not len(known):
        return nothing
    table = rows.mapInArrow(partial(_inputs, known=known), "label long, inputs array<int>").toArrow()
    lists = table.column("inputs").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    return _train(known, np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(zero_copy_only=False),
                  table.column("label").to_numpy().astype(float), bias, rank, epochs, seed)


def _train(known: np.ndarray, texts: np.ndarray, inputs: np.ndarray, label: np.ndarray, bias: float,
           rank: int, epochs: int, seed: int) -> FactorizationMachine:
    """Minimise the log loss with Adagrad over all rows at once; rows are in no given order."""
    n, m = len(label), len(known)
    weights, factors = np.zeros(m), np.random.default_rng(seed).normal(0, 0.05, (m, rank))
    seen_w, seen_f, seen_b = np.full(m, 1e-8), np.full((m, rank), 1e-8), 1e-8
    for _ in range(epochs):
        error = FactorizationMachine(known, bias, weights, factors).score(texts, inputs, n) - label
        of = error[texts]
        slope = np.bincount(inputs, of, m) / n + 1e-5 * weights
        slopes = np.empty_like(factors)
        for k, f in enumerate(factors.T):
            v = f[inputs]
            slopes[:, k] = np.bincount(inputs, of * (np.bincount(texts, v, n)[texts] - v), m) / n + 1e-4 * f
        seen_w += slope ** 2
        seen_f += slopes ** 2
        seen_b += error.mean() ** 2
        weights = weights - 0.5 * slope / np.sqrt(seen_w)
        factors = factors - 0.05 * slopes / np.sqrt(seen_f)
        bias -= 0.1 * error.mean() / np.sqrt(seen_b)
    return FactorizationMachine(known, float(bias), weights, factors)


def _score(batches: Iterator[pa.RecordBatch], machine: FactorizationMachine) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=SLICE):
        owner, inputs = term_sets(batch.column("text"), machine.buckets)
        scores = machine.score(owner, inputs, batch.num_rows)
        yield pa.RecordBatch.from_arrays([*batch.drop_columns("text").columns, pa.array(scores)],
                                         names=[*(c for c in batch.schema.names if c != "text"), "score"])


def score(docs: DataFrame, machine: FactorizationMachine, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id and a toxicity ``score`` from 0 to 1, from its whole text alone.

    A null text counts as empty; an empty text holds no terms and gets the score
    of a text without any telling term.  Repeated rows are scored each.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_score, machine=machine), f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, machine: FactorizationMachine, text: str = "text", at: float = 0.5) -> DataFrame:
    """Keep the documents that score below ``at``; all columns stay."""
    names = docs.columns
    kept = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    schema = docs.schema

    return kept.mapInArrow(partial(_keep, machine=machine, at=at, names=names), schema)


def _keep(batches: Iterator[pa.RecordBatch], machine: FactorizationMachine, at: float,
          names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text", SLICE):
        owner, inputs = term_sets(batch.column("_text"), machine.buckets)
        kept = batch.filter(pa.array(machine.score(owner, inputs, batch.num_rows) < at))
        yield kept.drop_columns("_text").rename_columns(names)
