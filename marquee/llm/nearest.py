"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

A tree of cluster centres is fitted on a bounded sample; every vector then
belongs to one leaf.  A query walks the tree best bin first: a priority queue
holds the branches not yet taken, nearest centre first, and yields leaves until
enough are visited.  How many are enough is calibrated on sampled queries whose
true neighbours are known, and widened until the target recall is reached.
Spark then meets the visits of all queries with the vectors of each leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

SAMPLE = 40_000
CALIBRATION = 400
BRANCHES = 12
LEAF = 800  # sampled vectors
CHUNK = 8_000  # vectors that are searched at once
ASKED = 20_000  # queries that search them at once
AT_ONCE = 64


@dataclass(frozen=True)
class Tree:
    """``centres[n]`` are the centres of node ``n``'s branches, ``children[n]`` what they
    lead to: a node, or leaf ``-1 - child`` if negative.  ``norm`` is the largest
    length of a vector: a further coordinate makes all of them equally long, so
    that the nearest vector is the one of the largest inner product."""

    centres: list[np.ndarray]
    children: list[np.ndarray]
    leaves: int
    norm: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(0, self.norm ** 2 - (vectors ** 2).sum(axis=1))
        return np.column_stack([vectors, np.sqrt(rest)])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector."""
        vectors, node = self.lifted(vectors), np.zeros(len(vectors), np.int64)
        while (node >= 0).any():
            for n in np.unique(node[node >= 0]):
                at = np.flatnonzero(node == n)
                node[at] = self.children[n][_distances(vectors[at], self.centres[n]).argmin(axis=1)]
        return -1 - node

    def visits(self, query: np.ndarray, most: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``most`` leaves for a query, best bin first, and further ones until
        they hold ``least`` vectors by the leaves' ``sizes``."""
        query, queue, found, held = np.append(query, 0.0), [(0.0, 0)], [], 0
        while queue and (len(found) < most or held < least):
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
                held += 0 if sizes is None else sizes[-1 - node]
                continue
            for d, child in zip(_distances(query[None], self.centres[node])[0], self.children[node]):
                heapq.heappush(queue, (float(d), int(child)))
        return found


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less each vector's own length."""
    return (centres ** 2).sum(axis=1) - 2 * vectors @ centres.T


def grow(sample: np.ndarray, norm: float, branches: int = BRANCHES, leaf: int = LEAF, seed: int = 11) -> Tree:
    """Split the sample by k-means again and again until parts have at most ``leaf`` vectors
    or are all alike."""
    tree, random = Tree([], [], 0, norm), np.random.default_rng(seed)
    centres, children, leaves = tree.centres, tree.children, 0
    waiting = [(tree.lifted(sample), None)]
    while waiting:
        part, parent = waiting.pop()
        distinct = np.unique(part[random.permutation(len(part))[:4 * branches]], axis=0)
        if parent and (len(part) <= leaf or len(distinct) < 2):
            children[parent[0]][parent[1]] = -1 - leaves
            leaves += 1
            continue
        means = distinct[random.permutation(len(distinct))[:branches]]
        for _ in range(12):
            near = _distances(part, means).argmin(axis=1)
            used = np.unique(near)
            means = np.stack([part[near == c].mean(axis=0) for c in used])
        near = _distances(part, means).argmin(axis=1)
        node = len(centres)
        centres.append(means)
        children.append(np.zeros(len(means), np.int64))
        if parent:
            children[parent[0]][parent[1]] = node
        for c in range(len(means)):
            if (near == c).all():  # nothing to split
                children[node][c] = -1 - leaves
                leaves += 1
            else:
                waiting.append((part[near == c], (node, c)))
    return Tree(centres, children, leaves, norm)


def calibrate(tree: Tree, sample: np.ndarray, k: int, recall: float, queries: int = CALIBRATION) -> int:
    """The least number of leaves to visit at which sampled queries find ``recall`` of
    their ``k`` true neighbours in the sample."""
    asked = sample[:: max(1, len(sample) // queries)]
    leaf = tree.leaf_of(sample)
    needed = []
    for query in asked:
        place = np.empty(tree.leaves, np.int64)
        order = tree.visits(query, tree.leaves)
        place[order] = np.arange(1, len(order) + 1)
        needed.append(place[leaf[np.argsort(-(sample @ query), kind="stable")[:k + 1]]])
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def _leaves(frames: Iterator[pd.DataFrame], tree: Tree) -> Iterator[pd.DataFrame]:
    """How many vectors each leaf gets."""
    for frame in frames:
        if len(frame):
            leaf, n = np.unique(tree.leaf_of(_matrix(frame["vector"])), return_counts=True)
            yield pd.DataFrame({"leaf": leaf, "n": n})


def _assign(frames: Iterator[pd.DataFrame], tree: Tree, chunks: np.ndarray) -> Iterator[pd.DataFrame]:
    """Leaf of each vector, and its chunk there."""
    for frame in frames:
        if len(frame):
            leaf = tree.leaf_of(_matrix(frame["vector"]))
            yield frame.assign(leaf=leaf, chunk=pd.util.hash_array(frame["vec_id"].to_numpy()) % chunks[leaf].astype(np.uint64))


def _visit(frames: Iterator[pd.DataFrame], tree: Tree, most: int, sizes: np.ndarray, least: int,
           chunks: np.ndarray) -> Iterator[pd.DataFrame]:
    """A row for each chunk of the leaves that a query visits."""
    for whole in frames:
        for a in range(0, len(whole), AT_ONCE):  # each query is repeated for its leaves
            frame = whole.iloc[a:a + AT_ONCE]
            leaves = [np.array(tree.visits(q, most, sizes, least)) for q in _matrix(frame["vector"])]
            rows = frame.loc[np.repeat(frame.index, [chunks[v].sum() for v in leaves])]
            leaf = np.concatenate(leaves)
            leaf, n = np.repeat(leaf, chunks[leaf]), chunks[leaf]
            yield rows.assign(leaf=leaf, chunk=np.arange(len(leaf)) - np.repeat(np.cumsum(n) - n, n))


def _compare(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest vectors of a leaf's chunk for each query that visits it."""
    queries, vectors = queries.to_pandas(), vectors.to_pandas().sort_values("vec_id", kind="stable")
    ids, out = vectors["vec_id"].to_numpy(), {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(vectors):
        known, asked = _matrix(vectors["vector"]), _matrix(queries["vector"])
        for a in range(0, len(asked), 256):
            rough = asked[a:a + 256] @ known.T
            for query_id, query, scores in zip(queries["vec_id"][a:a + 256], asked[a:a + 256], rough):
                m = min(k + 1, len(scores))
                at = np.flatnonzero(scores >= np.partition(scores, -m)[-m] - 1e-9)
                at = at[ids[at] != query_id]
                exact = (known[at] * query).sum(axis=1)  # the same for equal vectors, so ties are ties
                best = np.lexsort((ids[at], -exact))[:k]
                out["query_id"].append(np.full(len(best), query_id))
                out["vec_id"].append(ids[at][best])
                out["score"].append(exact[best])
    kinds = (np.int64, np.int64, np.float64)
    return pa.table({c: np.concatenate([np.zeros(0, kind), *parts]) for (c, parts), kind in zip(out.items(), kinds)})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, vec_id: str = "vec_id",
            vector: str = "embedding", sample: int = SAMPLE) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query, itself excepted.

    Columns: query_id, rank from 1, vec_id, score.  Scores are exact, in double
    precision; ties go to the smaller id.  Vectors that have no id, are null or zero,
    or hold null or non-finite components, take no part on either side.  Rows that
    repeat an id count as one vector, the smallest of theirs.  The tree is
    fitted and calibrated on about ``sample`` vectors, which bounds it and what the
    driver gets; all vectors are indexed and searched.
    """
    def rows(df):
        return df.filter(usable(F.col(vector)) & F.col(vec_id).isNotNull()).select(
            F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    checkpoint_dir(vectors.sparkSession)
    known, asked = rows(vectors).checkpoint(), rows(queries).checkpoint()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    total = known.agg(F.count("*").alias("n"), F.max(length).alias("norm")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not total["n"]:
        return vectors.sparkSession.createDataFrame([], result)
    share = int(1_000_000 * min(1.0, sample / total["n"]))
    drawn = known.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(1, share)).select("vector").toPandas()
    drawn = _matrix(drawn["vector"]) if len(drawn) else _matrix(known.limit(1).toPandas()["vector"])
    tree = grow(drawn, total["norm"])
    most = calibrate(tree, drawn, k, recall)
    # a leaf with very many vectors is searched in chunks
    sizes = np.zeros(tree.leaves, np.int64)
    for row in known.mapInPandas(partial(_leaves, tree=tree), "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).collect():
        sizes[row["leaf"]] = row["n"]
    chunks = -(-sizes // CHUNK)
    kind = known.schema["vector"].dataType.simpleString()
    columns = f"vec_id long, vector {kind}, leaf long, chunk long"
    # as are very many queries of a leaf
    parts = int(asked.count() * most / tree.leaves) // ASKED + 1
    places = ["leaf", "chunk", "part"]
    placed = known.mapInPandas(partial(_assign, tree=tree, chunks=chunks), columns).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    visits = asked.mapInPandas(partial(_visit, tree=tree, most=most, sizes=sizes, least=k + 1, chunks=chunks), columns).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return _compare(queries, vectors, k)

    found = visits.groupBy(*places).cogroup(placed.groupBy(*places)).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
