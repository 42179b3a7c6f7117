"""Loading the festival tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of a table's Parquet data in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (column pruning and filter
    push-down still reach the Parquet scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy, cached handles on the tables of one data folder.

    ``t.films`` reads ``<data_dir>/films.parquet`` once per ``Tables`` object;
    the returned DataFrame is a plan, not data.
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = load(self.spark, self.data_dir, name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy whose table ``name`` is replaced by ``df``."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.data_dir, frames)
