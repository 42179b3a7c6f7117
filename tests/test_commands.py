"""Batch commands write their outputs once, even when run again."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from marquee.operators import admission, ratings
from marquee.plans import box_office, commands
from marquee.sources.tables import Tables


def _count(spark, path):
    return spark.read.parquet(path).count()


def test_ticket_batch_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="marquee-cmd-")
    commands.run_ticket_batch(t, out, "b1")
    first = (_count(spark, os.path.join(out, "receipts")),
             _count(spark, os.path.join(out, "decisions", "tickets")))
    commands.run_ticket_batch(t, out, "b1")
    again = (_count(spark, os.path.join(out, "receipts")),
             _count(spark, os.path.join(out, "decisions", "tickets")))
    accepted = admission.admit_tickets(t).filter(F.col("status") == "accepted").count()
    assert first == again
    assert first[0] == accepted
    seats = commands.stored_tables(t, out, "b2").screenings
    expected = box_office.seats_after_admission(t)
    joined = seats.join(expected, "screening_id")
    assert joined.count() == t.screenings.count()
    assert joined.filter(~F.col("seats_left").eqNullSafe(F.col("seats_after"))).count() == 0


def test_pass_batch_writes_sales_and_codes(spark, sf001):
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="marquee-cmd-")
    decided = commands.run_pass_batch(t, out, "p1")
    commands.run_pass_batch(t, out, "p1")
    accepted = decided.filter(F.col("status") == "accepted")
    receipts = spark.read.parquet(os.path.join(out, "receipts"))
    codes = commands.store(t, out, "access_codes").read().join(receipts.select("sale_id"), "sale_id", "left_semi")
    assert receipts.count() == accepted.count()
    assert codes.count() == accepted.agg(F.sum("codes_granted")).first()[0]
    assert receipts.filter(F.col("invoice_number").isNull()).count() == 0


def test_replay_batch_marks_codes_used(spark, sf001):
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="marquee-cmd-")
    decided = commands.run_replay_batch(t, out, "r1")
    redeemed = decided.filter((F.col("kind") == "code") & (F.col("status") == "accepted"))
    codes = commands.stored_tables(t, out, "r2").access_codes
    newly = codes.join(redeemed.select("code_id"), "code_id")
    assert newly.filter(~F.col("used") | F.col("screening_id").isNull()).count() == 0
    assert newly.count() == redeemed.count()
    stored_used = t.access_codes.filter("used").count()
    assert codes.filter("used").count() == stored_used + redeemed.count()


def test_jury_batch_skips_stored_keys(spark, sf001):
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="marquee-cmd-")
    commands.run_jury_batch(t, out, "j1")
    commands.run_jury_batch(t, out, "j1")
    stored = spark.read.parquet(os.path.join(out, "evaluations"))
    assert stored.count() == ratings.accepted_scores(t).count()
    # a second batch of the same requests adds nothing: every key is stored
    commands.run_jury_batch(t, out, "j2")
    assert spark.read.parquet(os.path.join(out, "evaluations")).count() == stored.count()


def test_review_batch_merge_is_stable(spark, sf001):
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="marquee-cmd-")
    merged = commands.run_review_batch(t, out, "v1")
    again = commands.run_review_batch(t, out, "v2", stored=merged)
    assert sorted(merged.collect()) == sorted(again.collect())


def test_category_feed_documents(spark, sf001):
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="marquee-cmd-")
    feed = commands.write_category_feed(t, out)
    docs = spark.read.json(os.path.join(out, "category_feed")).select("category_id", "competitors", "jurors").collect()
    assert len(docs) == feed.count()
    by_id = {r["category_id"]: r for r in feed.collect()}
    for doc in docs:  # arrays, not strings that hold JSON
        assert [f["film_id"] for f in doc["competitors"]] == [f["film_id"] for f in json.loads(by_id[doc["category_id"]]["competitors"])]
        assert doc["jurors"] == json.loads(by_id[doc["category_id"]]["jurors"])


def test_batches_build_on_each_other(spark, sf001):
    t = Tables(spark, sf001)
    half = t.box_office_requests.agg(F.expr("percentile_approx(request_id, 0.5)")).first()[0]
    first, second = (t.with_table("box_office_requests", t.box_office_requests.filter(c))
                     for c in (F.col("request_id") <= half, F.col("request_id") > half))
    out = tempfile.mkdtemp(prefix="marquee-cmd-")

    def state():
        sales = spark.read.parquet(os.path.join(out, "receipts"))
        return sorted(r["sale_id"] for r in sales.select("sale_id").collect())

    decided = [commands.COMMANDS[c](part, out, b) for b, part in (("b1", first), ("b2", second))
               for c in ("tickets", "passes", "codes")]
    accepted = [d.filter("status = 'accepted'").count() for d in decided]
    once = state()
    assert len(once) == len(set(once)) == accepted[0] + accepted[1] + accepted[3] + accepted[4]
    assert min(once) == t.receipts.agg(F.max("sale_id")).first()[0] + 1
    seats = commands.stored_tables(t, out, "b3").screenings
    start = admission.seats_at_start(t).select("screening_id", "seats_start")
    taken = decided[0].select("screening_id", "status")
    for d in decided[2:4] + decided[5:]:
        taken = taken.unionByName(d.select("screening_id", "status"))
    taken = taken.filter("status = 'accepted'").groupBy("screening_id").count()
    wrong = seats.join(start, "screening_id").join(taken, "screening_id").filter(
        "seats_left != seats_start - count or seats_left < 0")
    assert wrong.count() == 0
    commands.run_ticket_batch(second, out, "b2")
    assert state() == once


def test_rerun_without_requests_clears_its_batch(spark, sf001):
    t, out = Tables(spark, sf001), tempfile.mkdtemp(prefix="marquee-cmd-")
    few = t.with_table("box_office_requests", t.box_office_requests.limit(300))
    commands.run_ticket_batch(few, out, "b1")
    commands.run_ticket_batch(few, out, "b2")
    kept = _count(spark, os.path.join(out, "decisions", "tickets", "batch_id=b1.0-tickets"))
    assert kept > 0
    commands.run_ticket_batch(t.with_table("box_office_requests", t.box_office_requests.limit(0)), out, "b2")
    assert _count(spark, os.path.join(out, "decisions", "tickets")) == kept
    left = commands.stored_tables(t, out, "b3").screenings.join(t.screenings.select("screening_id", F.col("seats_left").alias("old")), "screening_id")
    sold = spark.read.parquet(os.path.join(out, "receipts")).count()
    assert left.filter("seats_left < old").agg(F.sum(F.col("old") - F.col("seats_left"))).first()[0] <= sold
