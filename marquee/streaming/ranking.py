"""The film occupancy ranking, kept up to date from sales, redemptions and schedule changes.

Requests and changes arrive in one stream of micro-batches.  Stored receipts and
codes are summed up per screening once, before the first batch.  A batch then adds
the seats it sells and the places it changes, and the ranking comes from these sums:
a screening that moves takes its audience along to its new film and room, and no
old receipt is read again.  Every batch writes under its own id, so one that is
repeated after a stop replaces what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ordering import dense_keys
from marquee.plans import reports, schedule
from marquee.sources.merge_store import MergeStore
from marquee.sources.schemas import SCHEMAS
from marquee.sources.sinks import latest_per_key
from marquee.sources.tables import Tables
from marquee.streaming.admission import replay_batch, seats_taken
from marquee.streaming.sources import batch_path, request_stream, run_to_end

TABLES = ("box_office_requests", "schedule_changes")
RANKED = ("attendance", "occupancy_pct")


def ranked(rows: DataFrame) -> DataFrame:
    """``rank``: 1 and the number of films with more attendance, or as much and more occupancy."""
    order = [F.col(c).desc_nulls_last() for c in RANKED]
    placed = dense_keys(rows, [*order, F.col("film_id")], 0, "_place")
    first = placed.groupBy(*(F.col(c).alias(f"_{c}") for c in RANKED)).agg(F.min("_place").cast("int").alias("rank"))
    same = F.lit(True)
    for c in RANKED:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return placed.join(first, same).select(*rows.columns, "rank")


def rank_batch(t: Tables, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Serve a batch of requests and changes and write the ranking after it."""
    step, base = f"{batch_id:012}", os.path.join(out_dir, "attendance")
    if batch_id == 0:
        reports.attendance_by_screening(t).select("screening_id", "attendance").write.mode("overwrite").parquet(base)
    requests, changes = (batch.filter(F.col("stream") == name).select(*SCHEMAS[name].names) for name in TABLES)
    replay_batch(t, requests, batch_id, out_dir)
    places = MergeStore(t.spark, os.path.join(out_dir, "places"), ["screening_id"])
    place = ["screening_id", *schedule.PLACE]
    now = t.with_table("screenings", _placed(t, places, step))
    changes = changes.dropDuplicates(["change_id"])
    if not changes.isEmpty():
        accepted = schedule.reschedule_outcomes(now.with_table("schedule_changes", changes)).filter("status = 'accepted'")
        places.merge(latest_per_key(accepted.select("change_id", *place), ["screening_id"], "change_id").select(*place), step)
        now = t.with_table("screenings", _placed(t, places, f"{step}~"))
    attendance = (t.spark.read.parquet(base).unionByName(
        seats_taken(t.spark, out_dir, batch_id).select("screening_id", F.col("taken").alias("attendance")))
        .groupBy("screening_id").agg(F.sum("attendance").alias("attendance")))
    ranked(reports.occupancy_ranking(now, attendance)).write.mode("overwrite").parquet(batch_path(out_dir, "ranking", batch_id))


def _placed(t: Tables, places: MergeStore, before: str) -> DataFrame:
    """The screenings where the changes before ``before`` have left them."""
    moved = places.read(before)
    if moved is None:
        return t.screenings
    s = t.screenings.drop(*schedule.PLACE).join(moved, "screening_id").select(*t.screenings.columns)
    return t.screenings.join(moved, "screening_id", "left_anti").select(*t.screenings.columns).unionByName(s)


def stream_film_ranking(spark: SparkSession, data_dir: str, sources: dict[str, str], out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streams of ``sources`` (a path for each of ``TABLES``) to their end; return the last ranking."""
    t = Tables(spark, data_dir)
    requests, changes = (request_stream(spark, sources[name], name, max_files_per_trigger).withColumn("stream", F.lit(name))
                         for name in TABLES)
    run_to_end(requests.unionByName(changes, allowMissingColumns=True).writeStream.foreachBatch(
        lambda batch, batch_id: rank_batch(t, batch, batch_id, out_dir)), f"{out_dir}/_checkpoint")
    rankings = spark.read.parquet(f"{out_dir}/ranking")
    return rankings.join(rankings.agg(F.max("batch_id").alias("batch_id")), "batch_id").drop("batch_id")
