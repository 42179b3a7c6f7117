"""Exact search: for each query the vectors of highest integer inner product.

Every query is scored against every vector, in blocks of both.  No block keeps
scores: it counts them in a histogram per query.  The summed histograms tell in
which interval a query's k-th highest score lies, and the next pass counts that
interval more finely, until it holds a single value.  A last pass hands out the
scores from that value on, ties in the order of their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

BUCKETS = 1 << 10
VECTORS = 8_192  # in a block
QUERIES = 32_768  # in a block
AT_ONCE = 128
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows; short ones end in zeros."""
    lists = lists.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def _scores(asked: np.ndarray, known: np.ndarray):
    """Inner products, some rows of ``asked`` at a time: (first row, scores)."""
    width = min(asked.shape[1], known.shape[1])
    asked, known = asked[:, :width], known[:, :width]
    most = width * float(np.abs(asked.astype(float)).max(initial=0)) * float(np.abs(known.astype(float)).max(initial=0))
    kind = np.float64 if most < 1 << 53 else object  # whole numbers are exact in doubles up to there
    known = known.T.astype(kind)
    for a in range(0, len(asked), AT_ONCE):
        scores = asked[a:a + AT_ONCE].astype(kind) @ known if width else np.zeros((len(asked[a:a + AT_ONCE]), known.shape[1]))
        yield a, (np.clip(scores, LOWEST, HIGHEST) if kind is object else scores).astype(np.int64)


def _histograms(queries: pa.Table, vectors: pa.Table, k: int, span: int, width: int) -> pa.Table:
    """How many scores fall into each bucket of the ``span`` from a query's ``low`` on, from
    the highest bucket down to where this block alone has ``k``."""
    ids, names, low = (t.to_numpy() for t in (vectors["vec_id"], queries["vec_id"], queries["low"]))
    out = [(np.zeros(0, np.int64),) * 3]
    for a, scores in _scores(_matrix(queries["vector"]), _matrix(vectors["vector"])):
        low_, name = low[a:a + len(scores), None], names[a:a + len(scores)]
        above = scores.view(np.uint64) - low_.view(np.uint64)  # right for all 64-bit numbers if not negative
        bucket = above // np.uint64(width)
        counted = (scores >= low_) & (above < np.uint64(span)) & (ids != name[:, None])
        at = np.broadcast_to(np.arange(len(scores))[:, None], scores.shape)[counted] * BUCKETS + bucket[counted].astype(np.int64)
        counts = np.bincount(at, minlength=len(scores) * BUCKETS).reshape(-1, BUCKETS)
        higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bucket = np.nonzero((counts > 0) & (higher < k))
        out.append((name[query], bucket, counts[query, bucket]))
    return pa.table(dict(zip(("vec_id", "bucket", "n"), map(np.concatenate, zip(*out)))))


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The scores from a query's ``low`` on: all higher ones, and of its ties the smallest ids."""
    ids, names, low = (t.to_numpy() for t in (vectors["vec_id"], queries["vec_id"], queries["low"]))
    out = [(np.zeros(0, np.int64),) * 3]
    for a, scores in _scores(_matrix(queries["vector"]), _matrix(vectors["vector"])):
        name, low_ = names[a:a + len(scores)], low[a:a + len(scores), None]
        row, at = np.nonzero((scores >= low_) & (ids != name[:, None]))
        order = np.lexsort((ids[at], ~scores[row, at], row))  # a block's first k of each query
        row, at = row[order], at[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, at = row[place < k], at[place < k]
        out.append((name[row], ids[at], scores[row, at]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))


def exact_nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
                  vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, itself excepted.

    Columns: query_id, rank from 1, vec_id, score.  Vectors are compared as whole
    numbers, each component times ``scale`` rounded down, so scores are exact;
    beyond 64 bits they stay at the limit.  Equal scores stand by id.  A query has fewer
    rows if there are fewer other vectors.

    Vectors that have no id, are null, or hold null or non-finite components take
    no part.  Rows that repeat an id count as one vector, the smallest of theirs.
    Of two vectors of different lengths the shorter ends in zeros.
    """
    def rows(df: DataFrame) -> DataFrame:
        df = df.select(F.col(vec_id).cast("long").alias("vec_id"), quantised(F.col(vector), scale).alias("vector"))
        return df.filter("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))

    checkpoint_dir(vectors.sparkSession)
    known, asked = rows(vectors).checkpoint(), rows(queries).checkpoint()
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    size = known.unionByName(asked).agg(F.max(length).alias("most")).first()["most"] or 0.0
    parts, asked_parts = known.count() // VECTORS + 1, asked.count() // QUERIES + 1

    # every block of vectors meets every block of queries
    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    places = ["block", "query_block"]
    blocks = dealt(known, "block", parts, "query_block", asked_parts).groupBy(*places)

    def meet(state: DataFrame, compare, columns: str) -> DataFrame:
        return dealt(state, "query_block", asked_parts, "block", parts).groupBy(*places).cogroup(blocks).applyInArrow(compare, columns)

    most = min(int(size * 1.000001) + 1, HIGHEST)  # no score is further from zero
    width, low = 2 * most + 1, -most
    state = asked.withColumns({"low": F.lit(low).cast("long"), "above": F.lit(0).cast("long")})
    higher = Window.partitionBy("vec_id").orderBy(F.desc("bucket"))
    while width > 1:
        span, width = width, -(-width // BUCKETS)

        def count(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            return _histograms(queries, vectors, k, span, width)

        counts = meet(state, count, "vec_id long, bucket long, n long").groupBy("vec_id", "bucket").agg(F.sum("n").alias("n"))
        reached = counts.join(state.select("vec_id", "above"), "vec_id").withColumn("upto", F.sum("n").over(higher) + F.col("above"))
        found = (reached.filter(F.col("upto") >= k).groupBy("vec_id")
                 .agg(F.max("bucket").alias("bucket"), F.max_by(F.col("upto") - F.col("n"), "bucket").alias("higher")))
        state = state.join(found, "vec_id", "left").select(
            "vec_id", "vector", (F.col("low") + F.coalesce("bucket", F.lit(0)) * width).alias("low"),
            F.coalesce("higher", "above").alias("above")).checkpoint()

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return _best(queries, vectors, k)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (meet(state, best, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
