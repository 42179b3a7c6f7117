"""Mixing the sources of a corpus to target weights, in shuffled shards.

Sources get shares of the words by weight; a source may repeat up to a limit of
passes.  Its documents stand in the order of a hash, drawn anew in each pass,
and are taken until its target is met to the word.  That stream is cut into
blocks of about equal size.  A splitting tree then deals the exact block quotas
of all sources to the output shards: at each node a multivariate hypergeometric
draw tells how many blocks of each source go left, so every shard gets a random
but balanced, disjoint set of blocks, whose documents are shuffled in place.

Only one row per source and one per block are ever planned with; documents are
moved once, to their shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
HASHES = 1 << 40
BUCKETS = 1 << 16


def word_count(text: Column) -> Column:
    """Words of a text, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), n), "")


def targets(sizes: list[int], weights: list[float], passes: int) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``passes`` times its size; what
    that cuts off is shared again by weight among the others."""
    out, left, total = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while left:
        level = total / sum(weights[i] for i in left)
        full = {i for i in left if level * weights[i] >= passes * sizes[i]}
        if not full:
            for i in left:
                out[i] = level * weights[i]
            break
        for i in full:
            out[i] = float(passes * sizes[i])
            total -= out[i]
        left -= full
    return out


def deal(quotas: np.ndarray, shards: int, start: int, stop: int, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Walk the splitting tree to the shards from ``start`` to ``stop``.

    Yields each shard with the first block and the number of blocks it gets of
    every source.  Draws depend on the node and the seed alone, so any task can
    walk to its own shards.
    """
    total = int(quotas.sum())

    def walk(low, high, first, counts):
        if high <= start or low >= stop:
            return
        if high - low == 1:
            yield low, first, counts
            return
        middle = (low + high) // 2
        size = total * middle // shards - total * low // shards
        random = np.random.default_rng([seed, low, high])
        left = random.multivariate_hypergeometric(counts, size, method="marginals")
        yield from walk(low, middle, first, left)
        yield from walk(middle, high, first + left, counts - left)

    yield from walk(0, shards, np.zeros_like(quotas), quotas)


def _deal(frames: Iterator[pd.DataFrame], quotas: np.ndarray, shards: int, seed: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for low in frame["id"]:
            for shard, first, counts in deal(quotas, shards, low, min(shards, low + 64), seed):
                some = np.flatnonzero(counts)
                yield pd.DataFrame({"_s": some, "first": first[some], "count": counts[some], "shard": shard})


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), text: str = "text", source: str = "source",
        passes: int = 3, block_words: int = 50_000, shard_blocks: int = 64, seed: int = 1,
        keep_unused: bool = False, whole_texts: bool = False) -> DataFrame:
    """Documents of the mix, one row for each time that one is taken.

    Sources by code point, null last, get ``weights`` in turn.  All columns stay
    and these come on top: ``size`` in words, ``source_size``, ``target`` of the
    source, ``taken`` words of this document over all passes, ``draw`` from 0,
    ``shard``, and ``place``, the order inside the shard.  The document at which
    a source meets its target is cut after the last word needed; with ``whole_texts`` it
    is taken whole or not at all, whichever is nearer to the target.

    Documents without words are never taken.  With ``keep_unused`` documents that
    are not taken stay with draw 0 and no shard.  Equal rows share a place in
    their source's order.  Reruns give the same mix.  The driver holds a row per
    source; a column of the docs that has one of the new names is replaced.
    """
    spark = docs.sparkSession
    order = F.pmod(F.xxhash64(*(F.col(c) for c in docs.columns if c in ("doc_id", text, source)), F.lit(seed)), F.lit(HASHES))
    rows = docs.withColumns({"size": word_count(F.col(text)), "_h": order})
    small = rows.filter("size > 0").select(F.col(source).alias("source"), "size", "_h")
    sources = {r["source"]: r["size"] for r in rows.groupBy(F.col(source).alias("source")).agg(F.sum("size").alias("size")).collect()}
    names = sorted(sources, key=lambda s: (s is None, s))
    sizes = [sources[s] for s in names]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], passes)
    whole = [int(t // s) if s else 0 for t, s in zip(wanted, sizes)]
    rest = [round(t - w * s) for t, w, s in zip(wanted, whole, sizes)]
    plan = pd.DataFrame({"_s": range(len(names)), "source": names, "source_size": sizes, "target": wanted,
                         "_whole": whole, "_rest": rest})
    schema = "_s int, source string, source_size long, target double, _whole long, _rest long"
    cuts = _boundaries(small, spark.createDataFrame(plan.astype(object).where(plan.notna(), None), schema) if names
                       else spark.createDataFrame([], schema))
    plan["_limit"] = [cuts.get(i, (0, 0))[0] if r else 0 for i, r in enumerate(rest)]
    plan["_cut"] = [cuts.get(i, (0, 0))[1] if r else 0 for i, r in enumerate(rest)]
    plan["_span"] = plan["_whole"] + plan["_limit"] / HASHES
    quotas = np.array([max(1, round(t / block_words)) if t else 0 for t in wanted], np.int64)
    plan["_blocks"] = quotas
    planned = spark.createDataFrame(plan.astype(object).where(plan.notna(), None).rename(columns={"source": "_source"}),
                                    schema.replace("source string", "_source string")
                                    + ", _limit long, _cut long, _span double, _blocks long")
    rows = rows.drop("source_size", "target", "taken", "draw", "shard", "place").join(
        planned, F.col(source).eqNullSafe(F.col("_source")))
    part = F.when(F.col("_cut") * 2 >= F.col("size"), F.col("size")).otherwise(0) if whole_texts else F.least("_cut", "size")
    last = F.when(F.col("_h") < F.col("_limit"), F.col("size")).when(
        (F.col("_h") == F.col("_limit")) & (F.col("_rest") > 0), part).otherwise(0)
    rows = rows.withColumn("_last", last).withColumn("taken", F.col("_whole") * F.col("size") + F.col("_last"))
    draws = F.when(F.col("size") == 0, 0).otherwise(F.col("_whole") + (F.col("_last") > 0).cast("int"))
    explode = F.explode_outer if keep_unused else F.explode
    rows = rows.withColumn("draw", explode(F.when(draws > 0, F.sequence(F.lit(0), draws.cast("int") - 1))))
    at = F.when(F.col("draw") < F.col("_whole"), F.pmod(F.xxhash64("_h", "draw"), F.lit(HASHES))).otherwise(F.col("_h"))
    block = F.least(F.col("_blocks") - 1, F.floor((F.col("draw") + at / HASHES) / F.col("_span") * F.col("_blocks")))
    block = F.when(F.col("draw").isNull(), -1 - F.col("_h")).otherwise(block)  # unused: in no shard, and spread for the join
    shards = max(1, math.ceil(int(quotas.sum()) / shard_blocks))
    dealt = (spark.range(0, shards, 64).mapInPandas(partial(_deal, quotas=quotas, shards=shards, seed=seed),
                                                    "_s int, first long, count long, shard long")
             .select("_s", "shard", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)).alias("_block")))
    rows = rows.withColumn("_block", block).join(dealt, ["_s", "_block"], "left" if keep_unused else "inner")
    words = F.when((F.col("draw") == F.col("_whole")) & (F.col("_last") < F.col("size")), first_words(F.col(text), F.col("_last").cast("int")))
    return (rows.withColumn(text, F.coalesce(words, F.col(text)))
            .withColumns({"draw": F.coalesce("draw", F.lit(0)), "place": F.xxhash64("_h", "draw", F.lit(seed))})
            .select(*(c for c in docs.columns if c not in ADDED), *ADDED))


ADDED = ("size", "source_size", "target", "taken", "draw", "shard", "place")


def _boundaries(rows: DataFrame, plan: DataFrame) -> dict[int, tuple[int, int]]:
    """Per source the hash at which its last, partial pass ends, and the words taken there.

    The hash range is narrowed to one of ``BUCKETS`` parts by grouped sums before
    single documents are looked at.
    """
    rows = rows.join(plan.filter("_rest > 0"), rows["source"].eqNullSafe(plan["source"])).select("_s", "_rest", "size", "_h")
    width = HASHES // BUCKETS

    def crossing(sums: DataFrame, key: str) -> DataFrame:
        order = Window.partitionBy("_s").orderBy(key)
        return (sums.withColumn("_before", F.sum("size").over(order) - F.col("size"))
                .filter("_before < _rest and _before + size >= _rest"))

    bucket = F.floor(F.col("_h") / width)
    coarse = crossing(rows.groupBy("_s", "_rest", bucket.alias("_b")).agg(F.sum("size").alias("size")), "_b")
    coarse = coarse.select("_s", "_b", (F.col("_rest") - F.col("_before")).alias("_rest"))
    fine = (rows.drop("_rest").withColumn("_b", bucket).join(coarse, ["_s", "_b"])
            .groupBy("_s", "_rest", "_h").agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    return {r["_s"]: (r["_h"], math.ceil((r["_rest"] - r["_before"]) / r["n"])) for r in crossing(fine, "_h").collect()}


def in_shards(mixed: DataFrame) -> DataFrame:
    """Bring the documents of each shard together, in their shuffled order."""
    return mixed.repartition("shard").sortWithinPartitions("shard", "place")
