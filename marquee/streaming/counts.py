"""Continuous request counts per kind and day of sending.

Requests arrive in ``request_id`` order but may have been sent days before.  A
batch counts the requests beyond the last id of the batches before it, so a
repeated request counts once and no late one is lost, and writes its own counts
and last id under its batch id.  The result sums them, so a day already counted
is corrected when late requests come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import sinks
from marquee.streaming.sources import request_stream, run_to_end


def count_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Count one micro-batch; a batch run again replaces its own counts."""
    store, last = sinks.read_store(batch.sparkSession, f"{out_dir}/counts"), None
    if store is not None:
        last = store.filter(F.col("batch_id") < batch_id).agg(F.max("last_id")).first()[0]
    fresh = batch if last is None else batch.filter(F.col("request_id") > last)
    counts = (fresh.dropDuplicates(["request_id"]).groupBy("kind", F.to_date("request_ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("requests"), F.max("request_id").alias("last_id")))
    sinks.append_batch(counts, f"{out_dir}/counts", str(batch_id))


def stream_request_counts(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the count stream to its end; return the count per kind and day."""
    stream = request_stream(spark, source, "box_office_requests", max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, out_dir)),
               f"{out_dir}/_checkpoint")
    return (spark.read.parquet(f"{out_dir}/counts").groupBy("kind", "day")
            .agg(F.sum("requests").alias("requests")))
