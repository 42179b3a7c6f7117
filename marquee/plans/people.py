"""What the festival holds on each attendee: exports and agendas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import ratings
from marquee.plans import box_office, reports
from marquee.sources.tables import Tables


def _lists(rows: DataFrame, name: str, order: list[str], fields: list[str], newest_first: bool) -> DataFrame:
    """One array of ``fields`` per attendee, sorted by ``order``."""
    pairs = F.sort_array(F.collect_list(F.struct(F.struct(*order).alias("o"), F.struct(*fields).alias("row"))), asc=not newest_first)
    return rows.groupBy("attendee_id").agg(F.transform(pairs, lambda p: p["row"]).alias(name))


def account_exports(t: Tables) -> DataFrame:
    """One document per attendee: purchases with invoices, pass codes and reviews.

    Each list belongs to one attendee_id only, also where accounts share an e-mail.
    Purchases and reviews stand newest first, codes by id; lists may be empty.
    """
    is_pass = F.col("sale_type") == "Abono"
    types = F.broadcast(t.pass_types.select("pass_type_id", reports.pass_concept(F.col("name"), F.col("accesses")).alias("_pass")))
    shows = (t.screenings.select("screening_id", "film_id", "starts_at").join(t.films.select("film_id", "title"), "film_id", "left")
             .drop("film_id"))
    bought = t.receipts.join(types, "pass_type_id", "left").join(shows, "screening_id", "left").withColumns(
        {"concept": F.when(is_pass, F.col("_pass")).otherwise(F.col("title")),
         "showing": F.when(~is_pass, F.col("starts_at")), "code": F.col("line_code")})
    codes = t.access_codes.join(t.receipts.select("sale_id", "attendee_id").dropDuplicates(["sale_id"]), "sale_id")
    lists = [
        _lists(bought, "purchases", ["sold_at", "sale_id"], ["sale_id", "sold_at", "sale_type", "concept", "showing", "code", "price_paid",
                                                            "invoice_number", "invoice_total"], newest_first=True),
        _lists(codes, "pass_codes", ["code_id"], ["code_id", "code", "used", "screening_id", "used_at"], newest_first=False),
        _lists(ratings.final_reviews(t), "reviews", ["reviewed_at", "review_id"],
               ["review_id", "film_id", "stars", "comment", "reviewed_at"], newest_first=True)]
    out = t.attendees.select("attendee_id", "email")
    for rows in lists:
        name = rows.columns[1]
        kind = rows.schema[name].dataType
        out = out.join(rows, "attendee_id", "left").withColumn(name, F.coalesce(name, F.array().cast(kind)))
    return out


def attendee_agendas(t: Tables) -> DataFrame:
    """Showings and events that each attendee holds seats for, and whether two of them clash."""
    shown = reports.attendance_facts(t).select("attendee_id", F.lit("screening").alias("kind"), F.col("screening_id").alias("item_id"))
    joined = box_office.event_registrations(t).filter("status = 'accepted'").join(
        t.registration_requests.select("request_id", "attendee_id").dropDuplicates(["request_id"]), "request_id").select(
        "attendee_id", F.lit("event").alias("kind"), F.col("event_id").alias("item_id"))
    seats = (shown.unionByName(joined).join(t.attendees.select("attendee_id"), "attendee_id", "left_semi")
             .groupBy("attendee_id", "kind", "item_id").agg(F.count("*").alias("seats")))
    screenings = (t.screenings.join(t.films.select("film_id", "title", "duration_min"), "film_id", "left")
                  .join(t.rooms.select("room_id", "venue_id"), "room_id", "left")
                  .select(F.lit("screening").alias("kind"), F.col("screening_id").alias("item_id"), "title", "venue_id", "starts_at", "duration_min"))
    events = t.festival_events.select(F.lit("event").alias("kind"), F.col("event_id").alias("item_id"), F.col("name").alias("title"),
                                      "venue_id", "starts_at", "duration_min")
    agenda = seats.join(screenings.unionByName(events), ["kind", "item_id"]).withColumn(
        "ends_at", F.timestamp_add("MINUTE", F.col("duration_min").cast("int"), F.col("starts_at")))
    return agenda.withColumn("clash", _overlaps_another("attendee_id")).select(
        "attendee_id", "kind", "item_id", "seats", "title", "venue_id", "starts_at", "ends_at", "clash")


def _overlaps_another(owner: str):
    """Whether another row of ``owner`` starts before this one ends and ends after it starts.

    Earlier rows are asked for their latest end and later ones for their earliest
    start, so no pairs are built.
    """
    start = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("starts_at"))
    by_start = Window.partitionBy(owner).orderBy(start)
    earlier = by_start.rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(owner).orderBy(-start).rangeBetween(Window.unboundedPreceding, -1)
    lasts = F.col("ends_at") > F.col("starts_at")
    return F.coalesce(F.col("ends_at").isNotNull() & (
        F.coalesce(F.max("ends_at").over(earlier) > F.col("starts_at"), F.lit(False))
        | F.coalesce(F.min(F.when(F.col("ends_at").isNotNull(), F.col("starts_at"))).over(later) < F.col("ends_at"), F.lit(False))
        | (lasts & (F.count_if(lasts).over(by_start.rangeBetween(0, 0)) > 1))), F.lit(False))
