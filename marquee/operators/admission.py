"""Batch admission at the box office: tickets, passes and pass-code redemptions.

The box office serves requests one by one in ``request_id`` order.  Replaying
that literally is a sequential scan; here it is solved with joins, grouped
aggregates and windows over whole tables.

**Seat ledger.**  Seats at a screening are taken only by accepted requests and
never come back, so each screening has a *threshold* ``T``: the request id of
the acceptance that takes its last seat.  A request at the screening is
``sold_out`` exactly when its id is greater than ``T`` (or the screening starts
with no seats).  ``T`` is the k-th smallest accepted request id of the
screening, k = seats at start, found per group with a salted top-k.

**Codes.**  A pass code is single-use, so per code the accepted request is the
first candidate whose screening still had a seat when it came (``F`` = min id
over candidates with ``id <= T``).  Thresholds depend on which codes got in,
and codes on thresholds, across screenings.  The pair (T, F) is found as the
fixed point of ``T_{i+1} = kth(tickets ∪ first-seated-codes(T_i))``; every
request depends only on earlier ones, so the fixed point is unique and equals
the one-by-one replay.  Each round works on the first-k tickets per screening
and on the code candidates only, and is checkpointed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import numeric as num
from marquee.functions import text as tx
from marquee.operators.ordering import dense_keys, distinct_requests, first_k_per_group, kth_smallest
from marquee.session import checkpoint_dir, shuffle_partitions
from marquee.sources.tables import Tables

class NoConvergence(RuntimeError):
    """The fixed point was not reached within the allowed rounds."""


# ---------------------------------------------------------------- inputs

def requests_of_kind(t: Tables, *kinds: str) -> DataFrame:
    """Distinct box-office requests of the given kinds."""
    return distinct_requests(t.box_office_requests.filter(F.col("kind").isin(list(kinds))))


def seats_at_start(t: Tables) -> DataFrame:
    """screening_id, seats_start (stored counter, else room capacity; null when
    both are missing, meaning no seat limit is known), base_price."""
    rooms = t.rooms.select("room_id", "capacity")
    return (t.screenings.join(rooms, "room_id", "left")
            .select("screening_id", "base_price",
                    F.coalesce(F.col("seats_left").cast("long"), F.col("capacity"))
                    .alias("seats_start")))


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(key).distinct().withColumn(name, F.lit(True))


def ticket_checks(t: Tables, tickets: DataFrame) -> DataFrame:
    """Ticket requests with existence flags, seats at start and quoted price."""
    attendees = _flag(t.attendees, "attendee_id", "attendee_ok")
    screens = seats_at_start(t).withColumn("screening_ok", F.lit(True))
    tariffs = F.broadcast(t.tariffs.select("tariff_id", "discount_pct")
                          .withColumn("tariff_ok", F.lit(True)))
    r = (tickets.join(attendees, "attendee_id", "left")
         .join(screens, "screening_id", "left")
         .join(tariffs, "tariff_id", "left"))
    return r.select(
        "request_id", "request_ts", "kind", "attendee_id", "screening_id", "tariff_id",
        F.coalesce("attendee_ok", F.lit(False)).alias("attendee_ok"),
        F.coalesce("screening_ok", F.lit(False)).alias("screening_ok"),
        F.coalesce("tariff_ok", F.lit(False)).alias("tariff_ok"),
        "seats_start",
        num.final_price(F.col("base_price"), F.col("discount_pct")).alias("price"))


def code_catalog(t: Tables) -> DataFrame:
    """Stored codes by matching key: smallest code_id and whether any is used."""
    return (t.access_codes.groupBy(tx.code_key(F.col("code")).alias("code_key"))
            .agg(F.min("code_id").alias("code_id"),
                 F.bool_or("used").alias("stored_used")))


def code_checks(t: Tables, codes: DataFrame) -> DataFrame:
    """Code requests with their matched code, stored use, screening and seats."""
    screens = seats_at_start(t).select("screening_id", "seats_start") \
        .withColumn("screening_ok", F.lit(True))
    r = (codes.withColumn("code_key", tx.code_key(F.col("code")))
         .join(code_catalog(t), "code_key", "left")
         .join(screens, "screening_id", "left"))
    return r.select(
        "request_id", "request_ts", "kind", "screening_id", "code", "code_key", "code_id",
        F.col("code_id").isNotNull().alias("code_ok"),
        F.coalesce("stored_used", F.lit(False)).alias("stored_used"),
        F.coalesce("screening_ok", F.lit(False)).alias("screening_ok"),
        "seats_start")


# ---------------------------------------------------------------- ledger

@dataclass
class LedgerSolution:
    thresholds: DataFrame   # screening_id, threshold (last seat taken by this id)
    first_codes: DataFrame  # code_key, first_ok (id of the accepted redemption)
    rounds: int
    tickets: DataFrame | None = None  # tickets that may hold a seat where seats can run out


def _seat_capacity(df: DataFrame) -> DataFrame:
    """Candidates with a known, positive seat count (others never fill up or
    are full from the start)."""
    return df.filter(F.col("seats_start").isNotNull() & (F.col("seats_start") > 0))


def _thresholds(seated: DataFrame) -> DataFrame:
    """k-th smallest accepted id per screening, k = seats_start."""
    return kth_smallest(seated, "screening_id", "request_id", F.col("seats_start"),
                        "threshold")


def _seat_ok() -> "F.Column":
    """A seat is free when this request comes: no limit known, or id <= T."""
    return (F.col("seats_start").isNull()
            | ((F.col("seats_start") > 0)
               & (F.col("threshold").isNull() | (F.col("request_id") <= F.col("threshold")))))


def _busy(*candidates: DataFrame) -> DataFrame:
    """Screenings with at least as many candidates as seats; no other one sells out."""
    wanted = reduce(DataFrame.unionByName, (c.select("screening_id", "seats_start") for c in candidates))
    return (wanted.groupBy("screening_id").agg(F.count("*").alias("_wanted"), F.min("seats_start").alias("_seats"))
            .filter("_wanted >= _seats").select("screening_id"))


def solve_ledger(ticket_cands: DataFrame, code_cands: DataFrame | None,
                 max_rounds: int | None = None, later_codes: DataFrame | None = None) -> LedgerSolution:
    """Fixed point of the shared seat ledger.

    ticket_cands: request_id, screening_id, seats_start  (tickets passing every
                  check but seats)
    code_cands:   request_id, screening_id, seats_start, code_key (redemptions
                  passing every check but code reuse and seats)
    later_codes:  redemptions that ``_redeem_new_codes`` may add to the solution

    Both inputs are read once per round, so pass materialised (checkpointed)
    frames.

    Each round is one checkpointed job over the first-k tickets and the code
    candidates; the round's table carries a ``changed`` flag per screening so
    convergence is read from the checkpoint, not recomputed.
    """
    spark = ticket_cands.sparkSession
    checkpoint_dir(spark)
    cols = ["request_id", "screening_id", "seats_start"]
    tickets_in = _seat_capacity(ticket_cands.select(*cols))
    codes = None
    if code_cands is not None:
        codes = _seat_capacity_or_open(code_cands.select(*cols, "code_key"))
    empty_codes = spark.createDataFrame([], "code_key string, first_ok bigint")
    if codes is None:
        return LedgerSolution(_thresholds(tickets_in).checkpoint(eager=True), empty_codes, 1)
    # only the first k valid tickets of a screening can ever hold its seats
    busy = _busy(tickets_in, _seat_capacity(codes), *([] if later_codes is None else [_seat_capacity(later_codes)]))
    tickets = first_k_per_group(tickets_in.join(busy, "screening_id", "left_semi"), "screening_id", "request_id",
                                F.col("seats_start")).select(*cols).checkpoint(eager=True)

    thresholds = spark.createDataFrame([], "screening_id bigint, threshold bigint")
    rounds = 0
    while True:
        rounds += 1
        seated = codes.join(thresholds, "screening_id", "left").filter(_seat_ok())
        first = seated.groupBy("code_key").agg(F.min("request_id").alias("first_ok"))
        accepted_codes = (seated.join(first, "code_key")
                          .filter(F.col("request_id") == F.col("first_ok")).select(*cols))
        new = _thresholds(_seat_capacity(tickets.unionByName(accepted_codes)))
        compared = (new.alias("n").join(thresholds.alias("o"), "screening_id", "full_outer")
                    .select("screening_id", F.col("n.threshold").alias("threshold"),
                            (~F.col("n.threshold").eqNullSafe(F.col("o.threshold")))
                            .alias("changed"))
                    .checkpoint(eager=True))
        changed = compared.filter("changed").limit(1).count()
        thresholds = compared.filter(F.col("threshold").isNotNull()).select(
            "screening_id", "threshold")
        if changed == 0:
            return LedgerSolution(thresholds, first, rounds, tickets)
        if max_rounds is not None and rounds >= max_rounds:
            raise NoConvergence(f"seat ledger still changing after {rounds} rounds")


def _first_seated(codes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """code_key, first_ok: per code the first redemption that finds a seat."""
    return (codes.join(thresholds, "screening_id", "left").filter(_seat_ok())
            .groupBy("code_key").agg(F.min("request_id").alias("first_ok")))


def _settle_again(tickets: DataFrame, codes: DataFrame, thresholds: DataFrame, where: DataFrame) -> DataFrame:
    """The thresholds after redemptions came to or left ``codes`` at the screenings ``where``.

    Only these screenings are settled again.  If the last seat of one goes to another
    request, so are those where the codes that gain or lose a seat by it are tried.
    """
    cols = ["request_id", "screening_id", "seats_start"]
    while True:
        where = where.distinct().checkpoint()
        near = codes.join(codes.join(where, "screening_id", "left_semi"), "code_key", "left_semi")
        seated = (near.join(_first_seated(near, thresholds), "code_key").filter("request_id = first_ok")
                  .join(where, "screening_id", "left_semi"))
        new = _thresholds(_seat_capacity(tickets.join(where, "screening_id", "left_semi").select(*cols).unionByName(seated.select(*cols))))
        settled = (where.join(new, "screening_id", "left")
                   .join(thresholds.withColumnRenamed("threshold", "_old"), "screening_id", "left").checkpoint())
        thresholds = (thresholds.join(where, "screening_id", "left_anti")
                      .unionByName(settled.filter("threshold is not null").select("screening_id", "threshold")).checkpoint())
        # without a threshold there is a seat for every request
        moved = (codes.join(settled, "screening_id")
                 .filter("coalesce(request_id <= threshold, true) != coalesce(request_id <= _old, true)").select("code_key"))
        where = codes.join(moved, "code_key", "left_semi").select("screening_id").checkpoint()
        if where.isEmpty():
            return thresholds


def _redeem_new_codes(unknown: DataFrame, codes: DataFrame, later: DataFrame, passes: DataFrame, solution: LedgerSolution,
                      numbered: DataFrame, max_rounds: int | None) -> tuple[DataFrame, DataFrame]:
    """The redemptions (request_id) of codes that passes of the same log grant, and the
    thresholds with them.

    ``solution`` and ``numbered`` are the ledger and the sales without such redemptions.
    More redemptions only take seats away: no request after one of these thresholds gets a
    seat, and sales only drop out.  So the rounds look at the seats taken here and at the
    screenings where a redemption comes or goes, never at the whole log.
    """
    cols = ["request_id", "screening_id", "seats_start"]
    thresholds = solution.thresholds
    tickets = (solution.tickets.join(thresholds, "screening_id", "left").filter(_seat_ok()).select(*cols)
               .join(numbered.select("request_id", "sale_id"), "request_id").checkpoint())
    later = later.join(unknown.select(F.col("redeemed_by").alias("request_id")), "request_id", "left_semi")
    tried = (codes.withColumn("_new", F.lit(False)).unionByName(later.withColumn("_new", F.lit(True)))
             .join(thresholds, "screening_id", "left").filter(_seat_ok()).select(*cols, "code_key", "_new").checkpoint())
    redeemed, rounds = unknown.select(F.col("redeemed_by").alias("request_id")).limit(0), 0
    while True:
        rounds += 1
        # a sale's number falls by one for each sale before it that dropped out
        dropped = tickets.join(thresholds, "screening_id").filter("request_id > threshold").select(
            (F.col("sale_id") - F.row_number().over(Window.orderBy("sale_id"))).alias("_before"))
        found = (unknown.join(F.broadcast(dropped), F.col("_before") < F.col("sale_id"), "left")
                 .groupBy("redeemed_by", "sale_id", "serial").agg(F.count("_before").alias("_dropped"))
                 .join(passes, F.col("_number") == F.col("sale_id") + F.col("_dropped"))
                 .filter("serial between 1 and codes_granted and redeemed_by > request_id")
                 .select(F.col("redeemed_by").alias("request_id")).checkpoint())
        changed = found.join(redeemed, "request_id", "left_anti").unionByName(
            redeemed.join(found, "request_id", "left_anti")).checkpoint()
        if changed.isEmpty():
            return redeemed, thresholds
        if max_rounds is not None and rounds >= max_rounds:
            raise NoConvergence(f"new codes still changing after {rounds} rounds")
        redeemed = found
        # a code that comes or goes at one screening can lose or gain its seat at another
        keys = tried.join(changed, "request_id", "left_semi").select("code_key")
        where = tried.join(keys, "code_key", "left_semi").select("screening_id")
        known = tried.filter("not _new").unionByName(tried.filter("_new").join(found, "request_id", "left_semi").select(*tried.columns))
        thresholds = _settle_again(tickets, known, thresholds, where)


def _seat_capacity_or_open(df: DataFrame) -> DataFrame:
    """Code candidates at screenings with seats or without a known limit (a
    screening that starts full can never seat a redemption)."""
    return df.filter(F.col("seats_start").isNull() | (F.col("seats_start") > 0))


# ---------------------------------------------------------------- decisions

def _ticket_decisions(checked: DataFrame, thresholds: DataFrame) -> DataFrame:
    r = checked.join(thresholds, "screening_id", "left")
    sold_out = ~_seat_ok()
    reason = (F.when(~F.col("attendee_ok"), "attendee_not_found")
              .when(~F.col("screening_ok"), "screening_not_found")
              .when(sold_out, "sold_out")
              .when(~F.col("tariff_ok"), "tariff_not_found"))
    return r.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))


def _code_decisions(checked: DataFrame, solution: LedgerSolution) -> DataFrame:
    r = (checked.join(solution.thresholds, "screening_id", "left")
         .join(solution.first_codes, "code_key", "left"))
    reused = F.col("stored_used") | (F.col("first_ok").isNotNull()
                                     & (F.col("first_ok") < F.col("request_id")))
    reason = (F.when(~F.col("code_ok"), "code_not_found")
              .when(reused, "code_used")
              .when(~F.col("screening_ok"), "screening_not_found")
              .when(~_seat_ok(), "sold_out"))
    return r.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))


def _ticket_candidates(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("attendee_ok") & F.col("screening_ok") & F.col("tariff_ok"))


def _code_candidates(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("code_ok") & ~F.col("stored_used") & F.col("screening_ok"))


def admit_tickets(t: Tables) -> DataFrame:
    """Ticket requests alone, first come first served per screening.

    Returns every distinct ticket request with status, reason and price_paid
    plus the inputs later steps need (attendee, screening, tariff, request_ts).
    """
    checkpoint_dir(t.spark)
    checked = ticket_checks(t, requests_of_kind(t, "ticket")).checkpoint(eager=True)
    solution = solve_ledger(_ticket_candidates(checked), None)
    out = _ticket_decisions(checked, solution.thresholds)
    return out.withColumn("price_paid", F.when(F.col("status") == "accepted", F.col("price")))


def redeem_codes(t: Tables, max_rounds: int | None = None) -> DataFrame:
    """Code redemptions alone: each code once, seats limited per screening."""
    checkpoint_dir(t.spark)
    checked = code_checks(t, requests_of_kind(t, "code")).checkpoint(eager=True)
    empty = checked.sparkSession.createDataFrame(
        [], "request_id bigint, screening_id bigint, seats_start bigint")
    solution = solve_ledger(empty, _code_candidates(checked), max_rounds)
    return _code_decisions(checked, solution)


def replay_box_office(t: Tables, max_rounds: int | None = None) -> DataFrame:
    """Tickets and code redemptions over one shared seat ledger.

    Columns: request_id, kind, status, reason, screening_id, attendee_id,
    code_id, code_key, request_ts, seats_start.
    """
    checkpoint_dir(t.spark)
    requests = requests_of_kind(t, "ticket", "code")
    tickets = ticket_checks(t, requests.filter(F.col("kind") == "ticket")).checkpoint(eager=True)
    codes = code_checks(t, requests.filter(F.col("kind") == "code")).checkpoint(eager=True)
    solution = solve_ledger(_ticket_candidates(tickets), _code_candidates(codes), max_rounds)
    ticket_out = _ticket_decisions(tickets, solution.thresholds).select(
        "request_id", "kind", "status", "reason", "screening_id", "attendee_id",
        F.lit(None).cast("long").alias("code_id"), F.lit(None).cast("string").alias("code_key"),
        "request_ts", "seats_start")
    code_out = _code_decisions(codes, solution).select(
        "request_id", "kind", "status", "reason", "screening_id",
        F.lit(None).cast("long").alias("attendee_id"), "code_id", "code_key", "request_ts",
        "seats_start")
    return ticket_out.unionByName(code_out)


def sell_passes(t: Tables) -> DataFrame:
    """Pass requests: attendee, pass type, tariff, then the gateway's answer.

    Requests do not limit each other.  Returns status, reason, price_paid,
    codes_granted and the request's inputs.
    """
    passes = requests_of_kind(t, "pass")
    attendees = _flag(t.attendees, "attendee_id", "attendee_ok")
    types = F.broadcast(t.pass_types.select("pass_type_id", "base_price", "accesses")
                        .withColumn("type_ok", F.lit(True)))
    tariffs = F.broadcast(t.tariffs.select("tariff_id", "discount_pct")
                          .withColumn("tariff_ok", F.lit(True)))
    r = (passes.join(attendees, "attendee_id", "left")
         .join(types, "pass_type_id", "left").join(tariffs, "tariff_id", "left"))
    reason = (F.when(F.col("attendee_ok").isNull(), "attendee_not_found")
              .when(F.col("type_ok").isNull(), "pass_type_not_found")
              .when(F.col("tariff_ok").isNull(), "tariff_not_found")
              .when(F.col("payment_approved") == F.lit(False), "payment_declined"))
    ok = reason.isNull()
    return r.select(
        "request_id", "request_ts", "attendee_id", "pass_type_id", "tariff_id",
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(ok, num.final_price(F.col("base_price"), F.col("discount_pct"))).alias("price_paid"),
        F.when(ok, F.col("accesses")).otherwise(F.lit(0)).cast("int").alias("codes_granted"))


def serve_box_office(t: Tables, max_rounds: int | None = None) -> DataFrame:
    """Tickets, passes and code redemptions together, in request order.

    Accepted tickets and passes get sale ids in one sequence.  An accepted pass
    grants codes that carry its sale id and that later requests can redeem.  So
    which codes exist depends on the tickets that got a seat before, and seats
    on the codes: the redemptions of new codes are found in rounds, each with
    the sale ids of the round before and only where something changes.

    Returns request_id, kind, status, reason, sale_id, and what the sale or the
    redemption needs: request_ts, attendee_id, screening_id, pass_type_id,
    tariff_id, price_paid, codes_granted, code_id (null for new codes), code_key.
    """
    checkpoint_dir(t.spark)
    last = int(t.receipts.agg(F.max("sale_id")).first()[0] or 0)
    tickets = ticket_checks(t, requests_of_kind(t, "ticket")).checkpoint()
    codes = code_checks(t, requests_of_kind(t, "code")).checkpoint()
    passes = sell_passes(t).checkpoint()
    numbers = {name: F.regexp_extract("code_key", r"^acc-(\d+)-(\d+)$", i).try_cast("long")
               for i, name in enumerate(("sale_id", "serial"), 1)}
    unknown = (codes.filter(~F.col("code_ok")).select(F.col("request_id").alias("redeemed_by"), "code_key")
               .withColumns(numbers).filter((F.col("sale_id") > last)
                                            & (tx.code_key(tx.access_code(F.col("sale_id"), F.col("serial"))) == F.col("code_key"))).checkpoint())
    later = _code_candidates(codes.join(unknown.select(F.col("redeemed_by").alias("request_id")), "request_id", "left_semi")
                             .withColumn("code_ok", F.lit(True)))
    solution = solve_ledger(_ticket_candidates(tickets), _code_candidates(codes), max_rounds, later)

    def sales(thresholds: DataFrame) -> DataFrame:
        sold = _ticket_decisions(tickets, thresholds).select("request_id", "status", F.lit(0).alias("codes_granted")).unionByName(
            passes.select("request_id", "status", "codes_granted")).filter("status = 'accepted'")
        return dense_keys(sold.drop("status"), "request_id", last, "sale_id")

    numbered, known = sales(solution.thresholds), codes
    granting = numbered.filter("codes_granted > 0").select("request_id", "codes_granted", F.col("sale_id").alias("_number"))
    highest = numbered.agg(F.max("sale_id")).first()[0] or last
    unknown = unknown.filter(F.col("sale_id") <= highest).checkpoint()
    if not unknown.isEmpty():
        redeemed, thresholds = _redeem_new_codes(unknown, _code_candidates(codes), later, granting.checkpoint(), solution, numbered, max_rounds)
        known = (codes.join(redeemed.withColumn("_new", F.lit(True)), "request_id", "left")
                 .withColumn("code_ok", F.col("code_ok") | F.col("_new").isNotNull()).drop("_new"))
        solution = LedgerSolution(thresholds, _first_seated(_code_candidates(known), thresholds), solution.rounds)
        numbered = sales(thresholds)
    admitted = _ticket_decisions(tickets, solution.thresholds)
    served = admitted.withColumn("price_paid", F.when(F.col("status") == "accepted", F.col("price")))
    for part in (passes.withColumn("kind", F.lit("pass")), _code_decisions(known, solution)):
        served = served.unionByName(part, allowMissingColumns=True)
    return served.join(numbered.select("request_id", "sale_id"), "request_id", "left").select(
        "request_id", "kind", "status", "reason", "sale_id", "request_ts", "attendee_id", "screening_id", "pass_type_id",
        "tariff_id", "price_paid", "codes_granted", "code_id", "code_key")


def register_event_attendance(requests: DataFrame, events: DataFrame, attendees: DataFrame,
                              tariffs: DataFrame) -> DataFrame:
    """Batch registration to festival events (workshops, master classes).

    requests: request_id, request_ts, attendee_id, event_id, tariff_id.
    events: event_id, seats_left (remaining places), fee (registration fee).
    Checks in order, as for tickets: attendee_not_found, event_not_found,
    sold_out, tariff_not_found; first come first served per event.  Returns
    every distinct request with status, reason and price_paid (fee after the
    tariff discount).  Registrations get a ticket but no invoice.
    """
    checkpoint_dir(requests.sparkSession)
    # spread by id first: requests that come out of a join by screening or event lie
    # together, and one task would look for the copies among all those of a hot one
    reqs = distinct_requests(requests.repartition(shuffle_partitions(requests.sparkSession), "request_id"))
    people = _flag(attendees, "attendee_id", "attendee_ok")
    ev = events.select("event_id", F.col("seats_left").cast("long").alias("seats_start"), "fee") \
        .withColumn("event_ok", F.lit(True))
    tar = F.broadcast(tariffs.select("tariff_id", "discount_pct").withColumn("tariff_ok", F.lit(True)))
    r = (reqs.join(people, "attendee_id", "left").join(ev, "event_id", "left")
         .join(tar, "tariff_id", "left")
         .select("request_id", "request_ts", "attendee_id", "event_id", "tariff_id", "seats_start",
                 F.coalesce("attendee_ok", F.lit(False)).alias("attendee_ok"),
                 F.coalesce("event_ok", F.lit(False)).alias("screening_ok"),
                 F.coalesce("tariff_ok", F.lit(False)).alias("tariff_ok"),
                 num.final_price(F.col("fee"), F.col("discount_pct")).alias("price"),
                 F.col("event_id").alias("screening_id")).checkpoint(eager=True))
    solution = solve_ledger(_ticket_candidates(r), None)
    out = _ticket_decisions(r, solution.thresholds)
    reason = F.when(F.col("reason") == "screening_not_found", F.lit("event_not_found")) \
        .otherwise(F.col("reason"))
    return out.select("request_id", "request_ts", "attendee_id", "event_id", "tariff_id", "status",
                      reason.alias("reason"),
                      F.when(F.col("status") == "accepted", F.col("price")).alias("price_paid"))
