"""Schedule jobs: conflict audit, conflict-free schedule, batch rescheduling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.intervals import (EPOCH, conflict_pairs, free_after, greedy_by_id, micros, occupancy_intervals, overlapping,
                                         place_at_venue)
from marquee.plans.catalog import showable
from marquee.session import checkpoint_dir
from marquee.sources.tables import Tables


def schedule_conflicts(t: Tables) -> DataFrame:
    """Overlapping screening pairs of each room with the overlap in minutes."""
    iv = occupancy_intervals(t.screenings, t.films)
    return conflict_pairs(iv).select(
        "room_id", F.col("a").alias("screening_a"), F.col("b").alias("screening_b"),
        "start_a", "start_b", "overlap_minutes")


def schedule_screenings(t: Tables, max_rounds: int | None = None) -> DataFrame:
    """Every screening as a scheduling request in id order.

    Reasons in order: film_not_found, film_not_showable, room_busy (overlaps
    an earlier accepted screening of the same room_id), room_not_found,
    invalid_price.  Returns screening_id, status, reason, free_at, plus
    room_id, starts_at and seats_left for writing the schedule.
    """
    films = t.films.select("film_id", "status").withColumn("_film", F.lit(True))
    rooms = t.rooms.select("room_id", "capacity").withColumn("_room", F.lit(True))
    iv = occupancy_intervals(t.screenings, t.films).select("screening_id", "free_at")
    s = (t.screenings.join(films, "film_id", "left").join(rooms, "room_id", "left")
         .join(iv, "screening_id", "left"))
    film_reason = (F.when(F.col("_film").isNull(), "film_not_found")
                   .when(~showable(F.col("status")), "film_not_showable"))
    late_reason = (F.when(F.col("_room").isNull(), "room_not_found")
                   .when(F.col("base_price") < 0, "invalid_price"))
    s = s.withColumn("_film_reason", film_reason).withColumn("_late_reason", late_reason)
    candidates = s.filter(F.col("_film_reason").isNull() & F.col("_late_reason").isNull())
    checkpoint_dir(t.spark)
    # the conflict edges feed both the greedy rounds and the room_busy reasons
    edges = conflict_pairs(occupancy_intervals(t.screenings, t.films)).select("a", "b") \
        .checkpoint(eager=True)
    admitted = greedy_by_id(candidates.select("screening_id"), edges, max_rounds)
    busy = (edges.join(admitted.withColumnRenamed("screening_id", "a"), "a")
            .select(F.col("b").alias("screening_id")).distinct().withColumn("_busy", F.lit(True)))
    s = s.join(busy, "screening_id", "left")
    reason = F.coalesce(F.col("_film_reason"),
                        F.when(F.col("_busy").isNotNull(), F.lit("room_busy")),
                        F.col("_late_reason"))
    return s.select(
        "screening_id", F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"), "free_at", "film_id", "room_id", "starts_at", "base_price",
        "has_qa", F.coalesce(F.col("seats_left"), F.col("capacity").cast("int")).alias("seats_left"))


def repaired_schedule(t: Tables) -> DataFrame:
    """Find the earliest free place at the same venue for screenings whose room is busy.

    Screenings that ``schedule_screenings`` accepts stay.  The ``room_busy`` ones are
    placed in id order, not before their planned time and within the dates of the film's
    edition, in their own room or another of the venue with at least its capacity.
    Returns screening_id, status (kept, moved, no_slot or rejected) and the place:
    room_id, starts_at, free_at.

    Places depend on each other only within a venue, so venues are served side by side,
    each from the merged busy times of its rooms.
    """
    decided = schedule_screenings(t).checkpoint()
    rooms = t.rooms.dropDuplicates(["room_id"])
    editions = F.broadcast(t.editions.select("edition_id", "starts_on", "ends_on"))
    films = t.films.select("film_id", "edition_id").dropDuplicates(["film_id"]).join(editions, "edition_id", "left")
    others = rooms.groupBy("venue_id").agg(F.collect_list(F.struct("room_id", "capacity")).alias("others"))
    busy = (decided.filter("reason = 'room_busy' and base_price >= 0").join(rooms.select("room_id", "venue_id", "capacity"), "room_id")
            .join(others, "venue_id").join(films, "film_id", "left"))
    fitting = F.sort_array(F.transform(F.filter("others", lambda r: r["capacity"] >= F.col("capacity")), lambda r: r["room_id"]))
    wanted = busy.select(
        "venue_id", "screening_id", "room_id", micros(F.col("starts_at")).alias("start"), micros(F.col("free_at")).alias("free"),
        F.greatest(micros(F.col("starts_on").cast("timestamp_ntz")), micros(F.col("starts_at"))).alias("first"),
        micros(F.date_add("ends_on", 1).cast("timestamp_ntz")).alias("last"), fitting.alias("rooms"))
    kept = decided.filter("status = 'accepted'")
    held = kept.join(rooms.select("room_id", "venue_id"), "room_id").join(wanted.select("venue_id").distinct(), "venue_id", "left_semi").select(
        "venue_id", "screening_id", "room_id", micros(F.col("starts_at")).alias("start"), micros(F.col("free_at")).alias("free"))
    found = wanted.unionByName(held, allowMissingColumns=True).groupBy("venue_id").applyInPandas(
        place_at_venue, "screening_id long, room_id long, start long, free long")
    moved = found.select("screening_id", F.when(F.col("room_id").isNull(), "no_slot").otherwise("moved").alias("status"), "room_id",
                         *(F.timestamp_add("MICROSECOND", c, F.lit(EPOCH).cast("timestamp_ntz")).alias(name)
                           for c, name in (("start", "starts_at"), ("free", "free_at"))))
    place = ["room_id", "starts_at", "free_at"]
    rejected = decided.filter("status != 'accepted'").join(found.select("screening_id"), "screening_id", "left_anti").select(
        "screening_id", F.lit("rejected").alias("status"), *(F.lit(None).cast(decided.schema[c].dataType).alias(c) for c in place))
    return kept.select("screening_id", F.lit("kept").alias("status"), *place).unionByName(moved).unionByName(rejected)


def accepted_schedule(decisions: DataFrame) -> DataFrame:
    """The stored shape of the accepted screenings, seats initialised to the
    room's capacity where the counter was null."""
    return (decisions.filter(F.col("status") == "accepted")
            .select("screening_id", "film_id", "room_id", "starts_at", "base_price", "has_qa",
                    "seats_left"))


def reschedule_screenings(t: Tables, changes: DataFrame,
                          max_rounds: int | None = None) -> DataFrame:
    """Batch rescheduling of stored screenings, in change order.

    ``changes``: change_id (order of arrival), screening_id and the new
    room_id / starts_at / film_id (null keeps the stored value); one change per
    screening.  A change that alters none of the three is accepted without
    checks.  A move is checked, in its room, against every other screening
    where it stands when the move comes: its stored slot, or its new slot if
    an earlier move of it was accepted; it never conflicts with itself.
    Reasons: screening_not_found, film_not_found, room_busy.

    Moves depend on earlier moves in two ways (an accepted earlier move blocks
    at its new slot, a rejected one at its old slot), so acceptance is the
    unique fixed point of those rules, iterated with checkpoints; each status
    depends only on earlier changes.  Returns change_id, screening_id, status,
    reason, action ('moved' or 'unchanged') and the new room_id, starts_at,
    film_id.
    """
    spark = t.spark
    checkpoint_dir(spark)
    stored = t.screenings.select("screening_id", "film_id", "room_id", "starts_at")
    c = (changes.alias("c").join(stored.alias("s"), "screening_id", "left")
         .select("change_id", "screening_id", F.col("s.film_id").isNotNull().alias("_exists"),
                 F.coalesce("c.room_id", "s.room_id").alias("room_id"),
                 F.coalesce("c.starts_at", "s.starts_at").alias("starts_at"),
                 F.coalesce("c.film_id", "s.film_id").alias("film_id"),
                 (~(F.coalesce("c.room_id", "s.room_id").eqNullSafe(F.col("s.room_id"))
                    & F.coalesce("c.starts_at", "s.starts_at").eqNullSafe(F.col("s.starts_at"))
                    & F.coalesce("c.film_id", "s.film_id").eqNullSafe(F.col("s.film_id"))))
                 .alias("_moved")))
    films = t.films.select("film_id", "duration_min")
    c = c.join(films.withColumn("_film", F.lit(True)).select("film_id", "_film"), "film_id", "left")
    static = (F.when(~F.col("_exists"), "screening_not_found")
              .when(F.col("_moved") & F.col("_film").isNull(), "film_not_found"))
    c = c.withColumn("_static", static).checkpoint(eager=True)
    moves = c.filter(F.col("_moved") & F.col("_static").isNull())
    # intervals: new slots of moves (id -change_id-1) and stored slots (id >= 0)
    move_iv = occupancy_intervals(
        moves.select((-F.col("change_id") - 1).alias("screening_id"), "film_id", "room_id",
                     "starts_at"), films)
    pairs = conflict_pairs(move_iv.unionByName(occupancy_intervals(stored, films)), move_iv).checkpoint(eager=True)
    move_pairs = pairs.filter((F.col("a") < 0) & (F.col("b") < 0)).select(
        (-F.col("a") - 1).alias("x"), (-F.col("b") - 1).alias("y"))
    slot_pairs = pairs.filter((F.col("a") < 0) & (F.col("b") >= 0)).select(
        (-F.col("a") - 1).alias("change_id"), F.col("b").alias("other"))
    # who last changes each stored screening (moves only; other changes keep it)
    owner = c.filter(F.col("_moved")).select(F.col("screening_id").alias("other"),
                                             F.col("change_id").alias("other_change"))
    slots = (slot_pairs.join(moves.select("change_id", F.col("screening_id").alias("_own")),
                             "change_id")
             .filter(F.col("other") != F.col("_own"))
             .join(owner, "other", "left"))
    # a stored slot blocks outright unless its screening is moved by an earlier change
    hard = (slots.filter(F.col("other_change").isNull()
                         | (F.col("other_change") > F.col("change_id")))
            .select("change_id").distinct())
    # ... and blocks conditionally (if that earlier move is rejected) otherwise
    if_rejected = slots.filter(F.col("other_change") < F.col("change_id")).select(
        "change_id", F.col("other_change").alias("earlier")).distinct().checkpoint(eager=True)
    # a new slot of an earlier move blocks if that move is accepted
    if_accepted = move_pairs.select(F.greatest("x", "y").alias("change_id"),
                                    F.least("x", "y").alias("earlier")).checkpoint(eager=True)
    cands = moves.select("change_id").join(hard, "change_id", "left_anti").checkpoint(eager=True)
    all_moves = c.filter(F.col("_moved")).select("change_id")

    ok = cands
    rounds = 0
    while True:
        rounds += 1
        rejected = all_moves.join(ok, "change_id", "left_anti").withColumnRenamed(
            "change_id", "earlier")
        blocked = (if_accepted.join(ok.withColumnRenamed("change_id", "earlier"), "earlier")
                   .select("change_id")
                   .unionByName(if_rejected.join(rejected, "earlier").select("change_id")))
        blocked_ids = blocked.distinct().withColumn("_blocked", F.lit(True))
        was_ok = ok.withColumn("_was", F.lit(True))
        # one checkpointed table per round, flagging moves whose status changed
        compared = (cands.join(blocked_ids, "change_id", "left").join(was_ok, "change_id", "left")
                    .select("change_id", F.col("_blocked").isNull().alias("_now"),
                            (F.col("_blocked").isNull() != F.col("_was").isNotNull())
                            .alias("_changed"))
                    .checkpoint(eager=True))
        changed = compared.filter("_changed").limit(1).count()
        ok = compared.filter("_now").select("change_id")
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"reschedule still changing after {rounds} rounds")
    r = c.join(ok.withColumn("_ok", F.lit(True)), "change_id", "left")
    reason = F.coalesce(F.col("_static"),
                        F.when(F.col("_moved") & F.col("_ok").isNull(), F.lit("room_busy")))
    return r.select("change_id", "screening_id",
                    F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
                    reason.alias("reason"),
                    F.when(F.col("_moved"), "moved").otherwise("unchanged").alias("action"),
                    "room_id", "starts_at", "film_id")


PLACE = ("room_id", "film_id", "starts_at")


def reschedule_outcomes(t: Tables, max_rounds: int | None = None) -> DataFrame:
    """Serve the table of schedule changes in change order, each against the
    schedule that earlier accepted changes left.

    A screening may be changed many times; a null value keeps the present one.
    Reasons in order: screening_not_found, film_not_found, room_busy,
    room_not_found; a change that alters nothing is accepted unchecked.  Returns
    change_id, screening_id, status, reason and the screening's room_id, film_id
    and starts_at once the change is decided (null when it is not found).

    Every accepted change gives its screening a slot that holds until its next
    accepted one, and a change is checked against the slots that hold when it
    comes.  Its outcome depends on earlier changes only, so rounds over the whole
    table, starting with all changes accepted, end in the one-by-one result.
    """
    checkpoint_dir(t.spark)
    films = t.films.select("film_id", "duration_min")
    stored = t.screenings.select("screening_id", *PLACE)
    changes = t.schedule_changes.select("change_id", "screening_id", *(F.col(c).alias(f"new_{c}") for c in PLACE))
    known = changes.join(stored.select("screening_id"), "screening_id", "left_semi")
    first = stored.join(changes.select("screening_id").distinct(), "screening_id", "left_semi").select(
        F.lit(None).cast("long").alias("change_id"), "screening_id", *(F.col(c).alias(f"new_{c}") for c in PLACE))
    log = known.unionByName(first).withColumn("ok", F.lit(True)).checkpoint()
    others = stored.join(changes.select("screening_id"), "screening_id", "left_anti").select(
        "screening_id", *PLACE, F.lit(None).cast("long").alias("since"), F.lit(None).cast("long").alias("until"))
    rooms = t.rooms.select("room_id").distinct().withColumn("_room", F.lit(True))
    in_order = Window.partitionBy("screening_id").orderBy(F.asc_nulls_first("change_id"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)

    def slots(rows: DataFrame) -> DataFrame:
        return rows.join(films, "film_id").withColumns(
            {"start": F.col("starts_at"), "free_at": free_after(F.col("starts_at"), F.col("duration_min"))})

    fixed, rounds = slots(others).checkpoint(), 0
    while True:
        rounds += 1
        placed = log.withColumns({f"old_{c}": F.last(F.when(F.col("ok"), F.col(f"new_{c}")), True).over(before) for c in PLACE})
        placed = placed.withColumns({c: F.coalesce(f"new_{c}", f"old_{c}") for c in PLACE}).checkpoint()
        same = F.lit(True)
        for c in PLACE:
            same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
        held = placed.filter("ok").withColumns({"since": F.col("change_id"), "until": F.lead("change_id").over(in_order)})
        held = slots(held.select("screening_id", *PLACE, "since", "until")).unionByName(fixed)
        wanted = slots(placed.filter(F.col("change_id").isNotNull() & ~same))
        busy = overlapping(wanted, held).filter(
            (F.col("a.screening_id") != F.col("b.screening_id"))
            & (F.col("b.since").isNull() | (F.col("b.since") < F.col("a.change_id")))
            & (F.col("b.until").isNull() | (F.col("b.until") > F.col("a.change_id"))))
        busy = busy.select(F.col("a.change_id").alias("change_id")).distinct().withColumn("_busy", F.lit(True))
        found = films.select("film_id").distinct().withColumn("_film", F.lit(True))
        reason = F.when(F.col("change_id").isNull() | same, None).when(F.col("_film").isNull(), "film_not_found") \
            .when(F.col("_busy"), "room_busy").when(F.col("_room").isNull(), "room_not_found")
        decided = (placed.join(found, "film_id", "left").join(rooms, "room_id", "left").join(busy, "change_id", "left")
                   .withColumn("reason", reason.cast("string")).drop("_film", "_room", "_busy")
                   .withColumn("changed", F.col("ok") != F.col("reason").isNull())
                   .withColumn("ok", F.col("reason").isNull()).checkpoint())
        if decided.filter("changed").isEmpty():
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"changes still open after {rounds} rounds")
        log = decided.select("change_id", "screening_id", *(f"new_{c}" for c in PLACE), "ok")
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status")
    served = decided.filter("change_id is not null").select(
        "change_id", "screening_id", status, "reason",
        *(F.when(F.col("ok"), F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) for c in PLACE))
    unknown = changes.join(stored.select("screening_id"), "screening_id", "left_anti").select(
        "change_id", "screening_id", F.lit("rejected").alias("status"), F.lit("screening_not_found").alias("reason"),
        *(F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in PLACE))
    return served.unionByName(unknown)
