"""Room occupancy: conflicting screenings and conflict-free schedules.

A screening occupies its room over the half-open interval
``[starts_at, starts_at + duration + 30 min)``; touching intervals do not
conflict.

**Conflict pairs** are an interval self-join.  Joining on the room alone
compares every pair of a room's screenings; instead each interval is listed
once per hour bucket it covers and the join is on (room, bucket), so only
screenings near each other in time meet.  A pair is emitted only in the bucket
holding the later of the two starts (which both intervals cover), so no
de-duplication pass is needed.

**Greedy schedule in id order** (a screening is admitted unless an earlier
*admitted* one in its room overlaps it) is the fixed point of
``ok(s) = static(s) and no ok neighbour with a smaller id`` over the conflict
edges, iterated with checkpoints until nothing changes.  Each status depends
only on smaller ids, so the fixed point is unique and equals the sequential
pass.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir

BUCKET_MINUTES = 60
CLEANING_MINUTES = 30


def occupancy_intervals(screenings: DataFrame, films: DataFrame) -> DataFrame:
    """screening_id, room_id, start, free_at for screenings whose film exists."""
    f = films.select("film_id", "duration_min")
    return (screenings.join(f, "film_id")
            .select("screening_id", "room_id", F.col("starts_at").alias("start"),
                    free_after(F.col("starts_at"), F.col("duration_min")).alias("free_at")))


def free_after(starts_at: Column, duration_min: Column) -> Column:
    """When the room of a screening is free again."""
    return F.timestamp_add("MINUTE", duration_min.cast("int") + CLEANING_MINUTES, starts_at)


EPOCH = "1970-01-01 00:00:00"


def micros(ts: Column) -> Column:
    """Microseconds of a zone-less timestamp since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def _bucket(ts) -> "F.Column":
    """Hour bucket number of a zone-less timestamp (no time zone involved)."""
    minutes = F.timestamp_diff("MINUTE", F.lit(EPOCH).cast("timestamp_ntz"), ts)
    return F.floor(minutes / F.lit(BUCKET_MINUTES)).cast("long")


def _bucketed(iv: DataFrame) -> DataFrame:
    """One row per (interval, hour bucket it covers); empty intervals cover none."""
    first = _bucket(F.col("start"))
    last = _bucket(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("free_at")))
    return (iv.filter(F.col("free_at") > F.col("start"))
            .withColumn("bucket", F.explode(F.sequence(first, last))))


def overlapping(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of a row of ``left`` (alias ``a``) and one of ``right`` (alias ``b``)
    that overlap in the same room.  Both have room_id, start and free_at."""
    a, b = _bucketed(left).alias("a"), _bucketed(right).alias("b")
    return a.join(b, (F.col("a.room_id") == F.col("b.room_id")) & (F.col("a.bucket") == F.col("b.bucket"))
                  & (F.col("a.start") < F.col("b.free_at")) & (F.col("b.start") < F.col("a.free_at"))
                  & (F.col("a.bucket") == _bucket(F.greatest("a.start", "b.start"))))


def conflict_pairs(iv: DataFrame, lower: DataFrame | None = None) -> DataFrame:
    """(room_id, a, b, start_a, start_b, overlap_minutes) for a < b overlapping
    in the same room.  ``iv`` has screening_id, room_id, start, free_at.  With
    ``lower`` only pairs whose ``a`` is among its rows are built."""
    b = _bucketed(iv)
    left = (b if lower is None else _bucketed(lower)).select("room_id", "bucket", F.col("screening_id").alias("a"),
                    F.col("start").alias("start_a"), F.col("free_at").alias("free_a"))
    right = b.select("room_id", "bucket", F.col("screening_id").alias("b"),
                     F.col("start").alias("start_b"), F.col("free_at").alias("free_b"))
    later_start = F.greatest("start_a", "start_b")
    pairs = (left.join(right, ["room_id", "bucket"])
             .filter((F.col("a") < F.col("b"))
                     & (F.col("start_a") < F.col("free_b"))
                     & (F.col("start_b") < F.col("free_a"))
                     & (F.col("bucket") == _bucket(later_start))))
    earlier_end = F.least("free_a", "free_b")
    minutes = F.timestamp_diff("MINUTE", later_start, earlier_end)
    return pairs.select("room_id", "a", "b", "start_a", "start_b",
                        minutes.cast("long").alias("overlap_minutes"))


def greedy_by_id(candidates: DataFrame, edges: DataFrame,
                 max_rounds: int | None = None) -> DataFrame:
    """Ids admitted by the id-order greedy pass.

    candidates: screening_id of every screening that passes its static checks.
    edges: (a, b) with a < b for every conflicting pair.  Returns the admitted
    subset of candidates as a DataFrame of screening_id.
    """
    spark = candidates.sparkSession
    checkpoint_dir(spark)
    cands = candidates.select("screening_id").distinct().checkpoint(eager=True)
    e = (edges.select("a", "b")
         .join(cands.withColumnRenamed("screening_id", "a"), "a")
         .join(cands.withColumnRenamed("screening_id", "b"), "b")
         .checkpoint(eager=True))
    blocked = spark.createDataFrame([], "screening_id bigint")
    rounds = 0
    while True:
        rounds += 1
        ok = cands.join(blocked, "screening_id", "left_anti")
        new_blocked = (e.join(ok.withColumnRenamed("screening_id", "a"), "a")
                       .select(F.col("b").alias("screening_id")).distinct())
        # one checkpointed table per round, flagging ids whose status changed
        compared = (new_blocked.withColumn("_new", F.lit(True))
                    .join(blocked.withColumn("_old", F.lit(True)), "screening_id", "full_outer")
                    .select("screening_id", F.col("_new").isNotNull().alias("blocked"),
                            (F.col("_new").isNull() != F.col("_old").isNull()).alias("changed"))
                    .checkpoint(eager=True))
        changed = compared.filter("changed").limit(1).count()
        blocked = compared.filter("blocked").select("screening_id")
        if changed == 0:
            return cands.join(blocked, "screening_id", "left_anti")
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"schedule still changing after {rounds} rounds")


class BusyTimes:
    """A room's busy times, merged into islands with free time between them."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> None:
        if end <= start:
            return
        i, j = bisect_left(self.ends, start), bisect_right(self.starts, end)  # the islands that it touches
        if i < j:
            start, end = min(start, self.starts[i]), max(end, self.ends[j - 1])
        self.starts[i:j], self.ends[i:j] = [start], [end]

    def first_gap(self, start: int, length: int) -> int:
        """The earliest time from ``start`` on at which ``length`` is free."""
        for i in range(bisect_right(self.ends, start), len(self.starts)):
            if start + length <= self.starts[i]:
                break
            start = self.ends[i]
        return start


def place_at_venue(rows: pd.DataFrame) -> pd.DataFrame:
    """Give the screenings of a venue that have no place the earliest free one, in id order.

    Rows with a null ``rooms`` are screenings that stay.  The others may go to one of
    ``rooms`` between ``first`` and ``last``; of equally early places their own room
    comes first, then the smallest room_id.
    """
    busy, out = defaultdict(BusyTimes), []
    stays = rows["rooms"].isna()
    for room, start, free in zip(*(rows.loc[stays, c].astype("int64") for c in ("room_id", "start", "free"))):
        busy[room].add(start, free)
    for row in rows[~stays].sort_values("screening_id", kind="stable").itertuples():
        length, found = int(row.free - row.start), []
        if pd.notna(row.last):
            found = [(busy[room].first_gap(int(row.first), length), room != row.room_id, room) for room in row.rooms]
        start, _, room = min(found, default=(row.last, None, None))
        if found and start < row.last:
            busy[room].add(start, start + length)
            out.append((row.screening_id, room, start, start + length))
        else:
            out.append((row.screening_id, None, None, None))
    return pd.DataFrame(out, columns=["screening_id", "room_id", "start", "free"], dtype="Int64")
