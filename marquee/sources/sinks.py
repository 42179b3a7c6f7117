"""Sinks: how batch commands write their results.

Every write is idempotent so a command rerun after a stop gives the same
files: each batch owns the folder ``batch_id=<id>`` of a store, which a rerun
replaces whole, also when it has no rows any more.  Tables that batches change
row by row are kept by ``merge_store``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_batch(df: DataFrame, path: str, batch_id: str, partition_cols: list[str] | None = None) -> None:
    """Append ``df`` to the store at ``path`` as batch ``batch_id``; writing
    the same batch again replaces it instead of adding it twice."""
    (df.write.mode("overwrite").partitionBy(*(partition_cols or []))
     .parquet(os.path.join(path, f"batch_id={batch_id}")))


def read_store(spark, path: str, schema=None) -> DataFrame | None:
    """All batches of a store, or None when nothing was written yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def insert_ignore(new: DataFrame, old: DataFrame | None, key: list[str],
                  order: str | None = None) -> DataFrame:
    """Rows of ``new`` whose key is in neither ``old`` nor an earlier row of
    ``new`` (by ``order``), as INSERT IGNORE on a unique key does.

    The earliest row per key is a grouped minimum, so a hot key is
    pre-aggregated on the map side.
    """
    fresh = new
    if old is not None:
        fresh = fresh.join(old.select(*key).distinct(), key, "left_anti")
    if order is None:
        return fresh.dropDuplicates(key)
    first = fresh.groupBy(*key).agg(F.min(order).alias("_first"))
    return (fresh.join(first, key).filter(F.col(order) == F.col("_first")).drop("_first")
            .dropDuplicates(key + [order]))


def update_where(df: DataFrame, cond: Column, updates: dict[str, Column]) -> DataFrame:
    """Rows of ``df`` with ``updates`` applied where ``cond`` holds."""
    return df.withColumns({name: F.when(cond, value).otherwise(F.col(name))
                           for name, value in updates.items()})


def cascade_delete(child: DataFrame, deleted_parents: DataFrame, key: str) -> DataFrame:
    """Child rows that survive the deletion of ``deleted_parents``."""
    return child.join(deleted_parents.select(key).distinct(), key, "left_anti")


def write_json_documents(df: DataFrame, path: str, key: str) -> None:
    """One JSON document per row, files grouped by ``key`` value."""
    df.select(key, F.to_json(F.struct(*df.columns)).alias("value")) \
        .write.mode("overwrite").partitionBy(key).text(path)


def latest_per_key(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """Newest row per key by ``order`` (for reading stores written as logs);
    an arg-max aggregate, so hot keys are reduced on the map side."""
    rest = [c for c in df.columns if c not in key]
    g = df.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_v"))
    return g.select(*key, *[F.col(f"_v.{c}").alias(c) for c in rest])
