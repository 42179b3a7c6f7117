"""Order-dependent building blocks that stay distributed under skew.

* ``distinct_requests``  one row per request id (copies are identical rows)
* ``first_k_per_group``  the k smallest rows of every group, k per group,
                         computed in two salted phases so that one hot group
                         never lands whole in one task
* ``dense_keys``         1, 2, 3, ... in a global order without funnelling the
                         rows through a single partition
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir, shuffle_partitions


def distinct_requests(df: DataFrame, key: str = "request_id") -> DataFrame:
    """Keep one row per request id; repeated rows are identical copies."""
    return df.dropDuplicates([key])


def first_k_per_group(df: DataFrame, group: str, order: str, k: Column,
                      salt_buckets: int | None = None) -> DataFrame:
    """Rows ranked 1..k (``_rank``) by ascending ``order`` within each ``group``.

    ``order`` must be unique within a group; rows with a null ``k`` are left out.
    Phase one ranks inside (group, salt) slices and keeps each slice's first k
    (any row among the group's first k is among its slice's), and phase two ranks
    the at most ``salt_buckets * k`` survivors per group, so no group is ever
    gathered whole in one task.
    """
    buckets = salt_buckets or max(2, shuffle_partitions(df.sparkSession))
    salted = (df.withColumn("_k", k).filter(F.col("_k").isNotNull())
              .withColumn("_salt", F.pmod(F.xxhash64(F.col(order)), F.lit(buckets))))
    slices = Window.partitionBy(group, "_salt").orderBy(order)
    first = salted.withColumn("_rank", F.row_number().over(slices)).filter("_rank <= _k")
    whole = Window.partitionBy(group).orderBy(order)
    return first.withColumn("_rank", F.row_number().over(whole)).filter("_rank <= _k").drop("_salt")


def kth_smallest(df: DataFrame, group: str, order: str, k: Column,
                 out: str) -> DataFrame:
    """Per group, the k-th smallest ``order`` value (groups with fewer than k
    rows, or a null k, give no row)."""
    ranked = first_k_per_group(df, group, order, k)
    return (ranked.filter(F.col("_k").isNotNull() & (F.col("_rank") == F.col("_k")))
            .select(group, F.col(order).alias(out)))


def dense_keys(df: DataFrame, order: str | list[Column], start: Column | int, out: str,
               partitions: int | None = None) -> DataFrame:
    """Number rows start+1, start+2, ... by ascending unique ``order``, or by sort keys.
    The rows come in that order, partition by partition, so files written from them do too.

    Rows are range-partitioned on ``order`` and sorted inside each partition;
    a row's number is its position in the partition plus the row count of all
    earlier partitions.  Only the per-partition counts (one row per partition)
    are combined in a single window.  ``monotonically_increasing_id`` holds the
    partition index in its upper 31 bits and the position in the lower 33.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    keys = [F.col(order)] if isinstance(order, str) else order
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright(F.col("_mid"), 33)) \
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    # the ids depend on partitioning, so pin them once for both uses below
    checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        out, (start_col + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).cast("long"))
    return numbered.drop("_mid", "_part", "_pos", "_off")
