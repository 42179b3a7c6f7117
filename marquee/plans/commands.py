"""Batch commands over one lasting store of sales, seats, codes, scores and reviews.

Each command takes a ``batch_id`` (the name of the request batch; names sort in
the order in which batches run) and the store's folder.  A command is one step
of its batch: it starts from what earlier steps left in the store, or from the
original tables where there is nothing yet, and writes under its own step only.
A command that runs again starts from the same state and replaces its own
result, so nothing is lost, repeated or sold twice.

Layout under ``out_dir``; a step is ``<batch_id>.<n>-<command>``::

    decisions/<command>/batch_id=<step>/   accepted and rejected requests
    receipts/batch_id=<step>/              new sales with payment and invoice
    screenings/                            screenings that sales or changes touched
    access_codes/                          new codes and redeemed ones
    evaluations/batch_id=<step>/           newly accepted jury scores
    reviews/                               one review per attendee and film
    schedule/batch_id=<step>/              accepted schedule
    category_feed/                         one JSON document per category

Screenings, codes and reviews are merge stores: a step writes only the buckets
whose rows it changes, and what the store lacks is as in the original tables.
"""

from __future__ import annotations

import os
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.operators import admission as adm
from marquee.operators import ratings
from marquee.operators.ordering import dense_keys
from marquee.plans import box_office, catalog, reports, schedule
from marquee.session import checkpoint_dir
from marquee.sources import sinks
from marquee.sources.merge_store import MergeStore
from marquee.sources.tables import Tables


def _p(out_dir: str, *parts: str) -> str:
    return os.path.join(out_dir, *parts)


# The steps of a batch in the order in which they build on each other.
STEPS = ("tickets", "passes", "codes", "replay", "schedule", "jury", "reviews", "box-office", "changes")


def step_name(batch_id: str, command: str) -> str:
    return f"{batch_id}.{STEPS.index(command)}-{command}"


KEYS = {"screenings": ["screening_id"], "access_codes": ["code_id"], "reviews": ["attendee_id", "film_id"]}


def store(t: Tables, out_dir: str, table: str) -> MergeStore:
    """The rows of ``table`` that batches have changed."""
    return MergeStore(t.spark, _p(out_dir, table), KEYS[table])


def stored_tables(t: Tables, out_dir: str, step: str) -> Tables:
    """The tables with the seats, codes and sales that the steps before ``step`` left."""
    for table in ("screenings", "access_codes"):
        t = t.with_table(table, store(t, out_dir, table).over(t.get(table), step))
    sales = sinks.read_store(t.spark, _p(out_dir, "receipts"))
    if sales is not None:
        sales = sales.filter(F.col("batch_id") < step).select(*t.receipts.columns)
        t = t.with_table("receipts", t.receipts.unionByName(sales))
    return t


def _version(df: DataFrame, out_dir: str, table: str, batch_id: str) -> None:
    df.write.mode("overwrite").parquet(_p(out_dir, table, f"batch_id={batch_id}"))


def _with_seats(t: Tables, taken: DataFrame) -> DataFrame:
    """The screenings of ``taken`` with seats_left lowered by the seats taken there
    (a null counter starts from the room's capacity)."""
    rooms = t.rooms.select("room_id", F.col("capacity").alias("_cap"))
    s = t.screenings.join(taken, "screening_id").join(rooms, "room_id", "left")
    start = F.coalesce(F.col("seats_left"), F.col("_cap").cast("int"))
    return s.withColumn("seats_left", (start - F.col("_taken")).cast("int")).select(*t.screenings.columns)


def run_ticket_batch(t: Tables, out_dir: str, batch_id: str) -> DataFrame:
    """Admit ticket requests; append sales with payment and invoice; write the
    new seat counters.  Returns the decisions."""
    checkpoint_dir(t.spark)
    step = step_name(batch_id, "tickets")
    t = stored_tables(t, out_dir, step)
    decided = adm.admit_tickets(t).checkpoint(eager=True)
    sinks.append_batch(decided.select("request_id", "status", "reason", "price_paid"),
                       _p(out_dir, "decisions", "tickets"), step)
    docs = box_office.issue_ticket_documents(t, decided)
    sinks.append_batch(box_office.ticket_receipt_rows(docs), _p(out_dir, "receipts"), step)
    taken = (decided.filter(F.col("status") == "accepted").groupBy("screening_id")
             .agg(F.count(F.lit(1)).alias("_taken")))
    store(t, out_dir, "screenings").merge(_with_seats(t, taken), step)
    return decided


def run_pass_batch(t: Tables, out_dir: str, batch_id: str) -> DataFrame:
    """Sell passes; append pass sales (online payment, invoice) and their
    access codes.  Declined requests leave no sale, pass, code or invoice."""
    checkpoint_dir(t.spark)
    step = step_name(batch_id, "passes")
    t = stored_tables(t, out_dir, step)
    decided = adm.sell_passes(t).checkpoint(eager=True)
    sinks.append_batch(decided.select("request_id", "status", "reason", "price_paid",
                                      "codes_granted"),
                       _p(out_dir, "decisions", "passes"), step)
    keyed = box_office.pass_sales(t, decided).checkpoint(eager=True)
    sinks.append_batch(box_office.pass_receipt_rows(keyed), _p(out_dir, "receipts"), step)
    codes = box_office.issue_pass_codes(t, keyed).select(
        "sale_id", "serial", "code", "used", F.lit(None).cast("long").alias("screening_id"),
        F.lit(None).cast("timestamp_ntz").alias("used_at"))
    store(t, out_dir, "access_codes").merge(_new_codes(t, codes), step)
    return decided


def _new_codes(t: Tables, codes: DataFrame) -> DataFrame:
    """New codes with the next code ids, by sale and serial."""
    last = t.access_codes.agg(F.max("code_id")).first()[0] or 0
    new = dense_keys(codes.withColumn("_order", F.struct("sale_id", "serial")), "_order", int(last), "code_id")
    return new.select(*t.access_codes.columns)


def _apply_redemptions(t: Tables, accepted_codes: DataFrame) -> DataFrame:
    """The redeemed access codes, marked used at their screening and time."""
    use = accepted_codes.select(
        "code_id", F.col("screening_id").alias("_sid"), F.col("request_ts").alias("_at"))
    return t.access_codes.join(use, "code_id").withColumns(
        {"used": F.lit(True), "screening_id": F.col("_sid"), "used_at": F.col("_at")}).select(*t.access_codes.columns)


def run_replay_batch(t: Tables, out_dir: str, batch_id: str, kinds: str = "both") -> DataFrame:
    """Replay ticket and code requests (``kinds`` 'both') or code requests
    only ('code'); write decisions, the final seat counters and the codes
    marked used."""
    checkpoint_dir(t.spark)
    step = step_name(batch_id, "replay" if kinds == "both" else "codes")
    t = stored_tables(t, out_dir, step)
    decided = (adm.replay_box_office(t) if kinds == "both" else adm.redeem_codes(t))
    decided = decided.checkpoint(eager=True)
    cols = ["request_id", "status", "reason"] + (["kind"] if kinds == "both" else ["code_id"])
    sinks.append_batch(decided.select(*cols), _p(out_dir, "decisions", f"replay_{kinds}"), step)
    accepted = decided.filter(F.col("status") == "accepted")
    taken = accepted.groupBy("screening_id").agg(F.count(F.lit(1)).alias("_taken"))
    store(t, out_dir, "screenings").merge(_with_seats(t, taken), step)
    store(t, out_dir, "access_codes").merge(_apply_redemptions(t, accepted.filter(F.col("code_id").isNotNull())), step)
    return decided


def run_box_office_batch(t: Tables, out_dir: str, batch_id: str) -> DataFrame:
    """Serve ticket, pass and code requests together in request order.

    Requests that an earlier batch has decided are left out.  Appends the new
    sales, writes the seats and codes that this batch changes, and returns
    the decisions.  Where batches begin and end makes no difference.
    """
    checkpoint_dir(t.spark)
    step = step_name(batch_id, "box-office")
    t = stored_tables(t, out_dir, step)
    decisions = _p(out_dir, "decisions", "box-office")
    earlier = sinks.read_store(t.spark, decisions)
    if earlier is not None:
        earlier = earlier.filter(F.col("batch_id") < step).select("request_id")
        t = t.with_table("box_office_requests", t.box_office_requests.join(earlier, "request_id", "left_anti"))
    decided = adm.serve_box_office(t).checkpoint()
    sinks.append_batch(decided.select("request_id", "kind", "status", "reason", "sale_id"), decisions, step)
    accepted = decided.filter("status = 'accepted'")
    passes = accepted.filter("kind = 'pass'")
    sales = box_office.ticket_receipt_rows(box_office.ticket_documents(accepted.filter("kind = 'ticket'")))
    sinks.append_batch(sales.unionByName(box_office.pass_receipt_rows(passes)), _p(out_dir, "receipts"), step)
    taken = accepted.filter("kind != 'pass'").groupBy("screening_id").agg(F.count("*").alias("_taken"))
    store(t, out_dir, "screenings").merge(_with_seats(t, taken), step)
    redeemed = accepted.filter("kind = 'code'")
    new = (passes.filter("codes_granted > 0")
           .select("sale_id", F.explode(F.sequence(F.lit(1), "codes_granted")).alias("serial"))
           .withColumn("code", tx.access_code(F.col("sale_id"), F.col("serial")))
           .withColumn("code_key", tx.code_key(F.col("code")))
           .join(redeemed.filter("code_id is null").select("code_key", "screening_id", F.col("request_ts").alias("used_at")),
                 "code_key", "left").withColumn("used", F.col("used_at").isNotNull()))
    changed = _apply_redemptions(t, redeemed.filter("code_id is not null")).unionByName(_new_codes(t, new))
    store(t, out_dir, "access_codes").merge(changed, step)
    return decided


def serve_in_batches(t: Tables, out_dir: str, batches: int) -> DataFrame:
    """Serve the whole request log in ``batches`` successive parts over the store
    under ``out_dir``; returns the store's decisions."""
    cuts = t.box_office_requests.agg(F.percentile_approx("request_id", [i / batches for i in range(1, batches)] or [1.0])).first()[0]
    edges = [None, *sorted(set(cuts or []))[:batches - 1], None]
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        part = t.box_office_requests
        part = part if low is None else part.filter(F.col("request_id") > low)
        part = part if high is None else part.filter(F.col("request_id") <= high)
        last = run_box_office_batch(t.with_table("box_office_requests", part), out_dir, f"part-{i:04}")
    columns = ["request_id", "kind", "status", "reason", "sale_id"]
    served = sinks.read_store(t.spark, _p(out_dir, "decisions", "box-office"))
    return (last if served is None else served).select(*columns)


def run_changes_batch(t: Tables, out_dir: str, batch_id: str) -> DataFrame:
    """Serve the table of schedule changes; write the schedule that they leave,
    with each screening's seats as they were, and the decisions."""
    checkpoint_dir(t.spark)
    step = step_name(batch_id, "changes")
    t = stored_tables(t, out_dir, step)
    decided = schedule.reschedule_outcomes(t).checkpoint()
    sinks.append_batch(decided.select("change_id", "screening_id", "status", "reason"), _p(out_dir, "decisions", "changes"), step)
    last = sinks.latest_per_key(decided.filter("status = 'accepted'").select("screening_id", "change_id", *schedule.PLACE),
                                ["screening_id"], "change_id")
    moved = t.screenings.drop(*schedule.PLACE).join(last, "screening_id").select(*t.screenings.columns)
    store(t, out_dir, "screenings").merge(moved, step)
    return decided


def run_schedule_batch(t: Tables, out_dir: str, batch_id: str) -> DataFrame:
    """Rebuild the schedule; write the accepted screenings (seats initialised
    to the room's capacity where null) and the rejected ones with reasons."""
    checkpoint_dir(t.spark)
    step = step_name(batch_id, "schedule")
    decided = schedule.schedule_screenings(t).checkpoint(eager=True)
    sinks.append_batch(decided.select("screening_id", "status", "reason", "free_at"),
                       _p(out_dir, "decisions", "schedule"), step)
    _version(schedule.accepted_schedule(decided), out_dir, "schedule", step)
    return decided


def run_jury_batch(t: Tables, out_dir: str, batch_id: str,
                   stored: DataFrame | None = None) -> DataFrame:
    """Record jury scores; append accepted ones to the evaluations store,
    skipping keys already stored (the stored evaluations of ``out_dir`` plus
    ``stored``)."""
    checkpoint_dir(t.spark)
    step = step_name(batch_id, "jury")
    decided = ratings.jury_score_decisions(t).checkpoint(eager=True)
    sinks.append_batch(decided.select("request_id", "status", "reason"),
                       _p(out_dir, "decisions", "jury"), step)
    key = ["category_id", "film_id", "juror_id"]
    old = sinks.read_store(t.spark, _p(out_dir, "evaluations"))
    if old is not None:
        old = old.filter(F.col("batch_id") < step).select(*key)
    if stored is not None:
        old = stored.select(*key) if old is None else old.unionByName(stored.select(*key))
    accepted = decided.filter(F.col("status") == "accepted").select(
        F.col("request_id").alias("evaluation_id"), *key, "score", "comment",
        F.col("request_ts").alias("scored_at"))
    new = sinks.insert_ignore(accepted, old, key, order="evaluation_id")
    sinks.append_batch(new, _p(out_dir, "evaluations"), step)
    return decided


def run_review_batch(t: Tables, out_dir: str, batch_id: str,
                     stored: DataFrame | None = None) -> DataFrame:
    """Merge the batch's public reviews into the stored reviews table
    (``stored``, in the shape of ``ratings.reviews_from_requests``, where the store
    has none yet); write the reviews that change and the rejected requests, and
    return the merged table.  Running it again changes nothing."""
    checkpoint_dir(t.spark)
    step = step_name(batch_id, "reviews")
    decided = ratings.review_decisions(t).checkpoint(eager=True)
    sinks.append_batch(decided.filter(F.col("status") == "rejected").select("request_id", "reason"),
                       _p(out_dir, "decisions", "reviews_rejected"), step)
    incoming = ratings.reviews_from_requests(decided.filter(F.col("status") == "accepted"))
    kept = store(t, out_dir, "reviews")
    if stored is not None:
        incoming = ratings.merge_reviews(stored.join(incoming, KEYS["reviews"], "left_semi"), incoming)
    kept.merge(incoming, step, ratings.merge_reviews)
    return kept.over(incoming.limit(0) if stored is None else stored, before=f"{step}~")


def write_category_feed(t: Tables, out_dir: str) -> DataFrame:
    """One JSON document per current-edition category for the scoring form."""
    feed = catalog.category_feed(t)
    arrays = {"competitors": "array<struct<film_id:bigint,title:string,country:string>>", "jurors": "array<bigint>"}
    sinks.write_json_documents(feed.withColumns({c: F.from_json(c, kind) for c, kind in arrays.items()}),
                               _p(out_dir, "category_feed"), "category_id")
    return feed


# Published reports: name, the report it shows and what identifies a line.
PUBLISHED = {"ventas": (reports.sales_list, "sales_list", ["sale_id"]), "ranking": (reports.occupancy_ranking, "occupancy_ranking", ["film_id"]),
             "acta": (reports.award_minutes, "award_minutes", ["category_id"]),
             "financiero": (reports.revenue_rollup, "revenue_rollup", ["sale_type", "tariff"])}


def publish_reports(t: Tables, out_dir: str) -> DataFrame:
    """Write the administrator's reports in display order, each with all its columns and ``position``.

    The files of ``<out_dir>/<report>`` read in order of their names give that order; no
    task sorts a whole report.  Returns report, position and line of all reports.
    """
    lines = []
    for name, (build, order, line) in PUBLISHED.items():
        dense_keys(build(t), reports.display_order(order), 0, "position").write.mode("overwrite").parquet(_p(out_dir, name))
        lines.append(t.spark.read.parquet(_p(out_dir, name)).select(
            F.lit(name).alias("report"), "position", F.concat_ws("/", *(F.col(c).cast("string") for c in line)).alias("line")))
    return reduce(DataFrame.unionByName, lines)


def repair_schedule(t: Tables, out_dir: str) -> DataFrame:
    """Repair the schedule; write it to ``schedule`` and the screenings left without a place to ``unplaced``."""
    repaired = schedule.repaired_schedule(t).checkpoint()
    placed = repaired.filter("room_id is not null").select("screening_id", "room_id", "starts_at")
    moved = t.screenings.drop("room_id", "starts_at").join(placed, "screening_id").select(*t.screenings.columns)
    moved.write.mode("overwrite").parquet(_p(out_dir, "schedule"))
    t.screenings.join(repaired.filter("status = 'no_slot'"), "screening_id", "left_semi").write.mode("overwrite").parquet(_p(out_dir, "unplaced"))
    return repaired


COMMANDS = {"tickets": run_ticket_batch, "passes": run_pass_batch, "replay": run_replay_batch,
            "codes": partial(run_replay_batch, kinds="code"), "schedule": run_schedule_batch,
            "jury": run_jury_batch, "reviews": run_review_batch, "box-office": run_box_office_batch,
            "changes": run_changes_batch}
