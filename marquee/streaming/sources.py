"""Streaming sources and result folders for the continuous box-office jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schemas import SCHEMAS


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching a table's Parquet file(s) in ``data_dir``.

    The file stream source watches folders; a glob lets it follow one table
    in a folder that holds several.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")


def request_stream(spark: SparkSession, path: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a request table as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_end(writer, checkpoint: str):
    """Start a stream that processes everything available, then stops.

    The checkpoint lets a rerun after a stop resume where it stopped.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def batch_path(root: str, part: str, batch_id: int) -> str:
    """Folder of one batch's output under a part of ``root``."""
    return os.path.join(root, part, f"batch_id={batch_id}")
