"""Continuous jury scoring and review merging.

Jury scores are decided per micro-batch as in a batch run; a score for a
(category, film, juror) that an earlier batch accepted is turned away.

Reviews are merged into a stored reviews table per micro-batch: the batch's
accepted requests are collapsed per (attendee, film) and merged with those
keys' current rows (earliest review id kept, newest values win); the merged
rows are written under the batch id, so a replayed batch overwrites its own
output and never applies a request twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ratings
from marquee.sources.tables import Tables
from marquee.sources import sinks
from marquee.streaming.sources import batch_path, request_stream, run_to_end

REVIEW_TABLE_SCHEMA = ("review_id long, attendee_id long, film_id long, stars tinyint, "
                       "comment string, reviewed_at timestamp_ntz, last_request_id long")
REVIEW_COLUMNS = ["review_id", "attendee_id", "film_id", "stars", "comment", "reviewed_at",
                  "last_request_id"]


def score_batch(t: Tables, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Decide one micro-batch of jury scores; a key scored in an earlier batch stays as it is."""
    store, last, key = sinks.read_store(batch.sparkSession, f"{out_dir}/scores"), None, ["category_id", "film_id", "juror_id"]
    if store is not None:
        store = store.filter(F.col("batch_id") < batch_id)
        last = store.agg(F.max("request_id")).first()[0]
    fresh = batch if last is None else batch.filter(F.col("request_id") > last)
    decided = ratings.jury_score_decisions(t.with_table("rating_requests", fresh))
    if store is not None:
        scored = store.filter("status = 'accepted'").select(*key).withColumn("_scored", F.lit(True))
        decided = sinks.update_where(decided.join(scored, key, "left"), F.col("_scored") & (F.col("status") == "accepted"),
                                     {"status": F.lit("rejected"), "reason": F.lit("already_scored")})
    sinks.append_batch(decided.select("request_id", "status", "reason", *key, "score", "comment"),
                       f"{out_dir}/scores", str(batch_id))


def stream_jury_scores(spark: SparkSession, data_dir: str, source: str,
                       out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the jury stream over ``source`` to its end; return all decisions."""
    t = Tables(spark, data_dir)
    stream = request_stream(spark, source, "rating_requests", max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(lambda batch, batch_id: score_batch(t, batch, batch_id, out_dir)),
               f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/scores").drop("batch_id")


# ------------------------------------------------------------------ reviews
#
# The reviews table is kept as a log: batch N writes, for the (attendee, film)
# keys it touches only, their merged rows to ``reviews_log/batch_id=N``; every
# ``compact_every`` batches the whole table is compacted into
# ``reviews_snapshot/batch_id=N``.  The current table is the newest row per key
# over the last snapshot and the logs written after it.  A batch therefore
# writes rows in proportion to its own size, not to the table's.

def _last_snapshot_before(batch_id: int, compact_every: int) -> int | None:
    """Id of the latest snapshot written before ``batch_id`` (snapshots are
    written by batches whose id + 1 is a multiple of ``compact_every``)."""
    m = ((batch_id) // compact_every) * compact_every - 1
    return m if m >= 0 else None


def current_reviews(spark: SparkSession, out_dir: str, upto: int,
                    compact_every: int) -> DataFrame:
    """The reviews table as of the end of batch ``upto`` (newest row per key)."""
    return _compose(spark, out_dir, _last_snapshot_before(upto + 1, compact_every), upto)


def _compose(spark: SparkSession, out_dir: str, snap_id: int | None, upto: int) -> DataFrame:
    """Newest row per key over snapshot ``snap_id`` and the logs after it up
    to batch ``upto``."""
    parts = []
    if snap_id is not None:
        parts.append(spark.read.schema(REVIEW_TABLE_SCHEMA).parquet(
            batch_path(out_dir, "reviews_snapshot", snap_id)))
    log = sinks.read_store(spark, os.path.join(out_dir, "reviews_log"))
    if log is not None:
        first_log = -1 if snap_id is None else snap_id
        parts.append(log.filter((F.col("batch_id") > first_log) & (F.col("batch_id") <= upto))
                     .select(*REVIEW_COLUMNS))
    if not parts:
        return spark.createDataFrame([], REVIEW_TABLE_SCHEMA)
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return sinks.latest_per_key(both, ["attendee_id", "film_id"], "last_request_id")


def _last_id(spark: SparkSession, out_dir: str, batch_id: int) -> int:
    if batch_id == 0:
        return -(2 ** 63)
    return spark.read.parquet(batch_path(out_dir, "state_last", batch_id - 1)).first()["last_id"]


def merge_review_batch(t: Tables, batch: DataFrame, batch_id: int, out_dir: str,
                       compact_every: int = 10) -> None:
    """Merge one micro-batch of public reviews into the reviews log."""
    spark = batch.sparkSession
    last_id = _last_id(spark, out_dir, batch_id)
    fresh = batch.filter((F.col("source") == "public") & (F.col("request_id") > F.lit(last_id)))
    decided = ratings.review_decisions(t.with_table("rating_requests", fresh)).checkpoint(eager=True)
    decided.filter(F.col("status") == "rejected").select("request_id", "reason") \
        .write.mode("overwrite").parquet(batch_path(out_dir, "rejected", batch_id))
    incoming = ratings.reviews_from_requests(decided.filter(F.col("status") == "accepted"))
    touched = incoming.select("attendee_id", "film_id")
    prior = current_reviews(spark, out_dir, batch_id - 1, compact_every) \
        .join(touched, ["attendee_id", "film_id"], "left_semi")
    merged = ratings.merge_reviews(prior, incoming)
    sinks.append_batch(merged, os.path.join(out_dir, "reviews_log"), str(batch_id))
    if (batch_id + 1) % compact_every == 0:
        # compact from the previous snapshot and the logs since, this batch's included
        previous = _last_snapshot_before(batch_id, compact_every)
        _compose(spark, out_dir, previous, batch_id).write.mode("overwrite") \
            .parquet(batch_path(out_dir, "reviews_snapshot", batch_id))
    fresh.agg(F.max("request_id").alias("m")).select(
        F.greatest(F.coalesce("m", F.lit(last_id)), F.lit(last_id)).alias("last_id")) \
        .write.mode("overwrite").parquet(batch_path(out_dir, "state_last", batch_id))


def stream_review_upsert(spark: SparkSession, data_dir: str, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None,
                         compact_every: int = 10) -> DataFrame:
    """Run the review stream to its end; return the final reviews table."""
    t = Tables(spark, data_dir)
    stream = request_stream(spark, source, "rating_requests", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_review_batch(t, batch, batch_id, out_dir, compact_every))
    run_to_end(writer, f"{out_dir}/_checkpoint")
    last = _last_finished_batch(spark, out_dir)
    table = (spark.createDataFrame([], REVIEW_TABLE_SCHEMA) if last is None
             else current_reviews(spark, out_dir, last, compact_every))
    return table.select("review_id", "attendee_id", "film_id", "stars", "comment", "reviewed_at")


def _last_finished_batch(spark: SparkSession, out_dir: str) -> int | None:
    """Id of the last batch that wrote its state (from the state folder names)."""
    state = sinks.read_store(spark, os.path.join(out_dir, "state_last"))
    if state is None:
        return None
    return state.agg(F.max("batch_id")).first()[0]
