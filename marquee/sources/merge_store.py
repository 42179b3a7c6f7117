"""Tables that batches change row by row, stored in buckets of their key.

Rows lie in buckets by a hash of their key.  A batch merges its changed rows with
the buckets that hold those keys and writes these buckets anew, so it reads and
writes in proportion to what it changes.  Every step keeps its own files::

    rows/step=<step>/bucket=<n>/   the buckets that the step changed
    current/step=<step>/           which step last wrote each bucket, as of this step

The list of buckets is written last.  A step that stopped before has changed
nothing; one that runs again starts from the steps before it and replaces its own
files.  Names of steps sort in the order of the steps.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir
from marquee.sources.sinks import read_store

BUCKETS = 32  # a store keeps the number with which it began


class MergeStore:
    """The rows under ``path``, one for each value of ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.buckets = spark, path, list(key), buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def written(self, before: str | None = None) -> dict[int, str]:
        """The step that last wrote each bucket, as of the last step (before ``before``)."""
        # the schema keeps names of digits from being read as numbers
        lists = read_store(self.spark, os.path.join(self.path, "current"), "bucket int, written string, step string")
        if lists is None:
            return {}
        lists = lists if before is None else lists.filter(F.col("step") < before)
        last = lists.groupBy("bucket").agg(F.max_by("written", "step").alias("written"))  # a bucket stays on all later lists
        return {r["bucket"]: r["written"] for r in last.collect()}

    def _read(self, buckets: dict[int, str]) -> DataFrame | None:
        rows = os.path.join(self.path, "rows")
        paths = [os.path.join(rows, f"step={step}", f"bucket={bucket}") for bucket, step in buckets.items()]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, before: str | None = None) -> DataFrame | None:
        """All rows as the last step (before ``before``) left them, None if there are none."""
        return self._read(self.written(before))

    def over(self, base: DataFrame, before: str | None = None) -> DataFrame:
        """``base`` with the stored rows in place of its own and new ones added."""
        kept = self.read(before)
        if kept is None:
            return base
        return base.join(kept.select(*self.key), self.key, "left_anti").select(*base.columns).unionByName(kept.select(*base.columns))

    def merge(self, changes: DataFrame, step: str, combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
        """Store ``changes``, rows of different keys, as step ``step``.

        They replace the rows of their keys, or ``combine(stored, changes)`` makes
        the new rows of the buckets concerned.
        """
        checkpoint_dir(self.spark)
        current = self.written(step)
        changes = changes.withColumn("_bucket", self._bucket()).checkpoint()
        touched = {r[0] for r in changes.select("_bucket").distinct().collect()}
        changes = changes.drop("_bucket")
        stored = self._read({b: s for b, s in current.items() if b in touched})
        if stored is None:
            rows = changes
        elif combine is None:
            rows = stored.join(changes.select(*self.key), self.key, "left_anti").select(*changes.columns).unionByName(changes)
        else:
            rows = combine(stored, changes)
        (rows.withColumn("bucket", self._bucket()).repartition("bucket").write.mode("overwrite")
         .partitionBy("bucket").parquet(os.path.join(self.path, "rows", f"step={step}")))
        lists = [(b, step) for b in touched] + [(b, s) for b, s in current.items() if b not in touched]
        (self.spark.createDataFrame(pd.DataFrame(lists, columns=["bucket", "written"]), "bucket int, written string").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(self.path, "current", f"step={step}")))
