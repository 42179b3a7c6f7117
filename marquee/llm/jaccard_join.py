"""Similarity join of texts on their word shingles, with banded MinHash.

Every distinct text gets one short MinHash signature per tree (band), and texts
that share a whole signature are candidates.  Its length is worked out beforehand:
the longest at which a pair at the threshold meets in some tree with the target
recall.  Candidates are then verified exactly on their shingles.

Two things keep large groups of copies harmless.  Equal texts are one node, so
their number never multiplies.  Candidates are linked to the first text of
their trie node only, which joins them into clusters; a cluster is verified in
tiles of bounded size that count links and return a spanning forest, so rows
grow with the documents, not with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.graph import components
from marquee.llm.words import mix, shingles, slices
from marquee.session import checkpoint_dir

TREES = 32
LONGEST_PREFIX = 16
TARGET_RECALL = 0.99
TILE = 400
BLOCK = 32_768


def prefix_length(threshold: float, trees: int, recall: float, longest: int = LONGEST_PREFIX) -> int:
    """The longest signature prefix at which a pair of similarity ``threshold``
    shares a trie node in at least one tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def text_key(text: Column) -> Column:
    """Key of a text; equal texts share it, null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _prefixes(batches: Iterator[pa.RecordBatch], n: int, trees: int, length: int) -> Iterator[pa.RecordBatch]:
    """Per text its trie node in each tree, as a hash; none for a text without words."""
    seeds = mix(np.arange(1, 2 * trees * length + 1, dtype=np.uint64))
    xor = seeds[::2].astype(np.uint32)
    factor = seeds[1::2].astype(np.uint32) | np.uint32(1)
    weights = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    tree = mix(np.arange(1, trees + 1, dtype=np.uint64))
    for batch in slices(batches):
        hashes, offsets = shingles(batch.column("text"), n)
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        full = np.flatnonzero(np.diff(offsets))
        least = np.empty((trees * length, len(full)), np.uint32)
        starts = offsets[:-1][full]
        group = starts // BLOCK  # blocks of whole texts that stay in the processor's cache
        edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(full)]]) if len(full) else [0]
        for a, b in zip(edges[:-1], edges[1:]):
            end = starts[b] if b < len(full) else len(hashes)
            block, at = hashes[starts[a]:end], starts[a:b] - starts[a]
            for k in range(trees * length):
                least[k, a:b] = np.minimum.reduceat((block ^ xor[k]) * factor[k], at)
        nodes = (least.reshape(trees, length, -1).astype(np.uint64) * weights[None, :, None]).sum(axis=1, dtype=np.uint64)
        nodes = mix(nodes + tree[:, None]).T.ravel().view(np.int64)
        counts = np.zeros(batch.num_rows + 1, np.int32)
        counts[full + 1] = trees
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(nodes))
        yield pa.RecordBatch.from_arrays([batch.column("text_key"), lists], names=["text_key", "prefixes"])


def _verify(tile: pd.DataFrame, n: int, threshold: float) -> pd.DataFrame:
    """Links of similarity ``threshold`` or more inside a tile.

    Per text with a link: the number of texts it links to, and the smallest text
    it is connected with here.  ``side`` tells the two blocks of a large cluster
    apart; a tile of two blocks looks at pairs across them only.
    """
    hashes, offsets = shingles(pa.array(tile["text"], pa.string()), n)
    m = len(tile)
    owner = np.repeat(np.arange(m), np.diff(offsets))
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[first], owner[first]
    sizes = np.bincount(owner, minlength=m)
    common = np.zeros(m * m, np.int64)
    at, step = np.arange(len(hashes)), 1
    while at.size:  # texts that hold the same shingle stand side by side
        at = at[at + step < len(hashes)]
        at = at[hashes[at] == hashes[at + step]]
        common += np.bincount(owner[at] * m + owner[at + step], minlength=m * m)
        step += 1
    pairs = np.flatnonzero(common)
    a, b, both = pairs // m, pairs % m, common[pairs]
    cluster, side = tile["cluster"].to_numpy(), tile["side"].to_numpy()
    good = (both >= threshold * (sizes[a] + sizes[b] - both) - 1e-9) & (cluster[a] == cluster[b])
    good &= (side[a] != side[b]) | (tile["across"].to_numpy()[a] == 0)
    a, b = a[good], b[good]
    links = np.bincount(a, minlength=m) + np.bincount(b, minlength=m)
    keys = tile["text_key"].to_numpy()
    root = keys.copy()
    while True:  # hand the smallest key along the links until nothing changes
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == root).all():
            break
        root = new
    linked = links > 0
    return pd.DataFrame({"text_key": keys[linked], "root": root[linked], "links": links[linked]})


def candidate_clusters(docs: DataFrame, text: str, n: int, threshold: float, trees: int, recall: float) -> DataFrame:
    """Clusters (``node``, ``root``) of texts that may be similar; the rest is left out."""
    length = prefix_length(threshold, trees, recall)
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), text_key(F.col(text)).alias("text_key"))
    nodes = (rows.mapInArrow(partial(_prefixes, n=n, trees=trees, length=length), "text_key long, prefixes array<long>")
             .select("text_key", F.explode("prefixes").alias("prefix")).checkpoint())
    shared = nodes.groupBy("prefix").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"))
    edges = nodes.join(shared.filter("first != last"), "prefix").select("text_key", "first")
    return components(edges, "text_key", "first")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5,
                      threshold: float = 0.8, trees: int = TREES, recall: float = TARGET_RECALL) -> DataFrame:
    """One row per document with its class of similar documents.

    Columns: the document's id; ``text_key``, equal for equal texts;
    ``class_id``, the smallest id among the documents connected with it by links
    (its own if it has none); ``copies``, the number of documents with exactly
    its text; ``links``, the number of different texts whose sets of ``n``-word
    shingles have a Jaccard similarity of ``threshold`` or more with its own;
    ``kept``, true for one text of each class, that of the smallest id.

    Words are runs between white space.  A text of fewer than ``n`` words has
    one shingle, all its words.  Texts without words, null included, link to
    nothing but their exact copies.  Null ids are allowed; they come last when
    the smallest is taken.  Other columns are ignored, repeated rows are copies.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    clusters = candidate_clusters(docs, "text", n, threshold, trees, recall)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    copies = (docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
              .groupBy("text_key").agg(F.min(order).alias("first"), F.count("*").alias("copies")).checkpoint())
    blocks = clusters.groupBy("root").agg(F.ceil(F.count("*") / F.lit(TILE / 2)).alias("blocks"))
    members = (clusters.join(blocks, "root").join(copies, F.col("node") == F.col("text_key"))
               .select("text_key", F.col("first.doc_id").alias("first_id"), F.col("root").alias("cluster"), "blocks"))
    chosen = (docs.withColumn("text_key", text_key(F.col("text"))).join(members, "text_key")
              .filter(F.col("doc_id").eqNullSafe(F.col("first_id"))).dropDuplicates(["text_key"]))
    own = F.pmod(F.xxhash64("text_key"), "blocks")
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda x: F.struct(F.least(x, own).alias("a"), F.greatest(x, own).alias("b")))
    tiled = (chosen.withColumn("tile", F.explode(tiles))
             .select("text_key", "text", "cluster", own.alias("side"),
                     (F.col("tile.a") != F.col("tile.b")).cast("int").alias("across"),
                     # small clusters share a tile, blocks of a large one have their own
                     F.when(F.col("blocks") > 1, F.xxhash64("cluster", "tile.a", "tile.b"))
                     .otherwise(F.pmod(F.xxhash64("cluster"), _bundles(clusters))).alias("task")))
    found = (tiled.groupBy("task").applyInPandas(partial(_verify, n=n, threshold=threshold),
                                                 "text_key long, root long, links long").checkpoint())
    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    roots = components(found, "text_key", "root").withColumnRenamed("node", "text_key")
    classes = copies.join(links, "text_key", "left").join(roots, "text_key", "left")
    classes = classes.withColumn("root", F.coalesce("root", "text_key")).checkpoint()
    heads = classes.groupBy("root").agg(F.min("first").alias("head"))
    classes = classes.join(heads, "root").select(
        "text_key", F.col("head.doc_id").alias("class_id"), "copies", F.coalesce("links", F.lit(0)).alias("links"),
        (F.col("head.text_key") == F.col("text_key")).alias("kept"))
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(classes, "text_key")


def _bundles(clusters: DataFrame) -> Column:
    """So many shared tiles that each has about ``TILE`` texts."""
    return F.lit(max(1, clusters.count() * 2 // TILE)).cast("long")


def one_of_each_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """Keep the document with the smallest id of each class of similar documents.

    Rows that repeat a kept document's id and text go too.  All columns stay.
    """
    classes = similar_documents(docs, doc_id, text, **settings)
    kept = (classes.filter(F.col("kept") & F.col("doc_id").eqNullSafe(F.col("class_id")))
            .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    keyed = docs.withColumn("_key", text_key(F.col(text)))
    same = keyed["_key"].eqNullSafe(kept["_key"]) & keyed[doc_id].eqNullSafe(kept["_id"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["_key", doc_id]).drop("_key")
