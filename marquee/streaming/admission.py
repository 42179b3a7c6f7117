"""Continuous box-office replay: tickets and pass codes over one seat ledger.

Each micro-batch runs the batch seat-ledger solver on top of the state left by
earlier batches (seats taken per screening, codes used, last request id), then
writes its decisions and its own state changes under its batch id, with a
compacted snapshot every few batches.  A batch replayed after a stop overwrites
its own outputs.  Requests arrive in request-id order, so an id at or below the
last one served is a repeat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.operators import admission as adm
from marquee.sources import sinks
from marquee.sources.tables import Tables
from marquee.streaming.sources import batch_path, request_stream, run_to_end

def _snapshot_before(batch_id: int, compact_every: int) -> int | None:
    """Latest state snapshot written before ``batch_id`` (by batches whose
    id + 1 is a multiple of ``compact_every``)."""
    m = (batch_id // compact_every) * compact_every - 1
    return m if m >= 0 else None


def _ledger_state(spark: SparkSession, out_dir: str, snap_id: int | None, upto: int):
    """Seats taken per screening and codes used, from snapshot ``snap_id`` and
    the per-batch changes written after it up to batch ``upto``."""
    seats = [spark.createDataFrame([], "screening_id long, taken long")]
    codes = [spark.createDataFrame([], "code_key string")]
    if snap_id is not None:
        seats.append(spark.read.parquet(batch_path(out_dir, "snapshot_seats", snap_id)))
        codes.append(spark.read.parquet(batch_path(out_dir, "snapshot_codes", snap_id)))
    first = -1 if snap_id is None else snap_id
    for part, cols, acc in (("seats_log", ["screening_id", "taken"], seats),
                            ("codes_log", ["code_key"], codes)):
        log = sinks.read_store(spark, os.path.join(out_dir, part))
        if log is not None:
            acc.append(log.filter((F.col("batch_id") > first) & (F.col("batch_id") <= upto))
                       .select(*cols))
    all_seats = seats[0]
    for df in seats[1:]:
        all_seats = all_seats.unionByName(df)
    all_codes = codes[0]
    for df in codes[1:]:
        all_codes = all_codes.unionByName(df)
    return (all_seats.groupBy("screening_id").agg(F.sum("taken").alias("taken")),
            all_codes.distinct())


def seats_taken(spark: SparkSession, out_dir: str, batch_id: int, compact_every: int = 10) -> DataFrame:
    """Seats taken per screening by the batches up to ``batch_id``."""
    return _ledger_state(spark, out_dir, _snapshot_before(batch_id + 1, compact_every), batch_id)[0]


def _last_id(spark: SparkSession, out_dir: str, batch_id: int) -> int:
    if batch_id == 0:
        return -(2 ** 63)
    return spark.read.parquet(batch_path(out_dir, "state_last", batch_id - 1)).first()["last_id"]


def replay_batch(t: Tables, batch: DataFrame, batch_id: int, out_dir: str,
                 compact_every: int = 10) -> None:
    """Decide one micro-batch on top of the state left by earlier batches.

    Each batch writes its decisions, the seats it took per screening and the
    codes it used (rows in proportion to the batch); every ``compact_every``
    batches the summed state is compacted into a snapshot.
    """
    spark = batch.sparkSession
    seats, codes = _ledger_state(spark, out_dir, _snapshot_before(batch_id, compact_every),
                                 batch_id - 1)
    last_id = _last_id(spark, out_dir, batch_id)
    fresh = batch.filter(F.col("kind").isin("ticket", "code")
                         & (F.col("request_id") > F.lit(last_id)))
    rooms = t.rooms.select("room_id", "capacity")
    screenings = (t.screenings.join(rooms, "room_id", "left").join(seats, "screening_id", "left")
                  .withColumn("seats_left", (F.coalesce(F.col("seats_left").cast("long"),
                                                        F.col("capacity"))
                                             - F.coalesce("taken", F.lit(0))).cast("int"))
                  .drop("capacity", "taken"))
    used = codes.withColumn("_now_used", F.lit(True))
    # only the codes and attendees that the batch names are looked at
    named = fresh.select(tx.code_key(F.col("code")).alias("code_key")).distinct()
    people = t.attendees.join(fresh.select("attendee_id").distinct(), "attendee_id", "left_semi")
    access = (t.access_codes.withColumn("code_key", tx.code_key(F.col("code")))
              .join(named, "code_key", "left_semi")
              .join(used, "code_key", "left")
              .withColumn("used", F.col("used") | F.col("_now_used").isNotNull())
              .drop("code_key", "_now_used"))
    tb = (t.with_table("box_office_requests", fresh).with_table("screenings", screenings)
          .with_table("access_codes", access).with_table("attendees", people))
    out = adm.replay_box_office(tb).checkpoint(eager=True)
    out.select("request_id", "kind", "status", "reason").write.mode("overwrite") \
        .parquet(batch_path(out_dir, "decisions", batch_id))
    accepted = out.filter(F.col("status") == "accepted")
    sinks.append_batch(accepted.filter(F.col("screening_id").isNotNull())
                       .groupBy("screening_id").agg(F.count(F.lit(1)).alias("taken")),
                       os.path.join(out_dir, "seats_log"), str(batch_id))
    sinks.append_batch(accepted.filter(F.col("kind") == "code").select("code_key").distinct(),
                       os.path.join(out_dir, "codes_log"), str(batch_id))
    if (batch_id + 1) % compact_every == 0:
        s_all, c_all = _ledger_state(spark, out_dir, _snapshot_before(batch_id, compact_every),
                                     batch_id)
        s_all.write.mode("overwrite").parquet(batch_path(out_dir, "snapshot_seats", batch_id))
        c_all.write.mode("overwrite").parquet(batch_path(out_dir, "snapshot_codes", batch_id))
    fresh.agg(F.max("request_id").alias("m")).select(
        F.greatest(F.coalesce("m", F.lit(last_id)), F.lit(last_id)).alias("last_id")) \
        .write.mode("overwrite").parquet(batch_path(out_dir, "state_last", batch_id))


def stream_box_office_replay(spark: SparkSession, data_dir: str, source: str, out_dir: str,
                             max_files_per_trigger: int | None = None, compact_every: int = 10) -> DataFrame:
    """Run the shared-ledger replay stream over ``source`` to its end; return all decisions."""
    t = Tables(spark, data_dir)
    stream = request_stream(spark, source, "box_office_requests", max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(
        lambda batch, batch_id: replay_batch(t, batch, batch_id, out_dir, compact_every)),
        f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/decisions").select("request_id", "kind", "status", "reason")
