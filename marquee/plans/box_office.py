"""Box-office jobs built on the admission operators: issued documents, seat
counters after a batch, and reports over the replayed request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import numeric as num
from marquee.functions import text as tx
from marquee.operators import admission as adm
from marquee.operators import signup
from marquee.operators.ordering import dense_keys
from marquee.sources.tables import Tables


def _next_sale_id(t: Tables) -> int:
    """Largest stored sale id (0 for an empty store); one scalar."""
    row = t.receipts.agg(F.max("sale_id").alias("m")).first()
    return int(row["m"] or 0)


def issue_ticket_documents(t: Tables, decided: DataFrame | None = None) -> DataFrame:
    """Sale, cash payment, ticket code and invoice for each accepted ticket."""
    decided = adm.admit_tickets(t) if decided is None else decided
    accepted = decided.filter(F.col("status") == "accepted").select(
        "request_id", "request_ts", "attendee_id", "screening_id", "tariff_id", "price_paid")
    return ticket_documents(dense_keys(accepted, "request_id", _next_sale_id(t), "sale_id"))


def ticket_documents(keyed: DataFrame) -> DataFrame:
    """Ticket code, payment, invoice and message of ticket sales that have their sale id."""
    ticket = F.concat(F.lit("ENT-"), tx.padded_number(F.col("sale_id"), 8))
    invoice = F.concat(F.lit("F-"), F.year("request_ts").cast("string"), F.lit("-"),
                       tx.padded_number(F.col("sale_id"), 6))
    whole = num.grouped_thousands(F.col("price_paid"), 0)
    message = F.concat(F.lit("OK: entrada "), ticket, F.lit(" emitida con factura "), invoice,
                       F.lit(". Total pagado: $"), whole)
    return keyed.select(
        "request_id", "sale_id", "attendee_id", "screening_id", "tariff_id",
        F.col("request_ts").alias("sold_at"), "price_paid", ticket.alias("ticket_code"),
        invoice.alias("invoice_number"), num.net_of_vat(F.col("price_paid")).alias("subtotal"),
        num.vat_of(F.col("price_paid")).alias("tax"),
        F.lit("Efectivo").alias("payment_method"), F.lit("Aprobado").alias("payment_status"),
        message.alias("message"))


def ticket_receipt_rows(docs: DataFrame) -> DataFrame:
    """Issued ticket documents in the shape of the receipts store."""
    return docs.select(
        "sale_id", "attendee_id", F.lit("Entrada").alias("sale_type"), "sold_at",
        F.col("price_paid").alias("total"), "tariff_id", "price_paid", "screening_id",
        F.lit(None).cast("long").alias("pass_type_id"), F.col("ticket_code").alias("line_code"),
        F.lit(None).cast("string").alias("pass_status"), "payment_method",
        F.col("price_paid").alias("payment_amount"), "payment_status",
        F.col("sold_at").alias("paid_at"), "invoice_number", F.col("sold_at").alias("invoiced_at"),
        F.col("subtotal").alias("invoice_subtotal"), F.col("tax").alias("invoice_tax"),
        F.col("price_paid").alias("invoice_total"))


def pass_sales(t: Tables, decided: DataFrame | None = None) -> DataFrame:
    """Accepted pass requests with new sale ids in request order."""
    decided = adm.sell_passes(t) if decided is None else decided
    accepted = decided.filter(F.col("status") == "accepted").select(
        "request_id", "request_ts", "attendee_id", "pass_type_id", "tariff_id", "price_paid",
        "codes_granted")
    return dense_keys(accepted, "request_id", _next_sale_id(t), "sale_id")


def pass_receipt_rows(keyed: DataFrame) -> DataFrame:
    """Pass sales in the shape of the receipts store: online payment, active
    pass and VAT invoice."""
    invoice = F.concat(F.lit("F-"), F.year("request_ts").cast("string"), F.lit("-"),
                       tx.padded_number(F.col("sale_id"), 6))
    return keyed.select(
        "sale_id", "attendee_id", F.lit("Abono").alias("sale_type"),
        F.col("request_ts").alias("sold_at"), F.col("price_paid").alias("total"), "tariff_id",
        "price_paid", F.lit(None).cast("long").alias("screening_id"), "pass_type_id",
        F.concat(F.lit("ABO-"), tx.padded_number(F.col("sale_id"), 6)).alias("line_code"),
        F.lit("Activo").alias("pass_status"), F.lit("Online").alias("payment_method"),
        F.col("price_paid").alias("payment_amount"), F.lit("Aprobado").alias("payment_status"),
        F.col("request_ts").alias("paid_at"), invoice.alias("invoice_number"),
        F.col("request_ts").alias("invoiced_at"),
        num.net_of_vat(F.col("price_paid")).alias("invoice_subtotal"),
        num.vat_of(F.col("price_paid")).alias("invoice_tax"),
        F.col("price_paid").alias("invoice_total"))


def issue_pass_codes(t: Tables, keyed: DataFrame | None = None) -> DataFrame:
    """Pass code and numbered access codes of every accepted pass request."""
    keyed = pass_sales(t) if keyed is None else keyed
    serial = F.explode(F.sequence(F.lit(1), F.col("codes_granted")))
    rows = keyed.filter(F.col("codes_granted") > 0).select(
        "request_id", "sale_id", "pass_type_id", serial.alias("serial"))
    return rows.select(
        "request_id", "sale_id", "pass_type_id",
        F.concat(F.lit("ABO-"), tx.padded_number(F.col("sale_id"), 6)).alias("pass_code"),
        F.col("serial").cast("int").alias("serial"),
        F.concat(F.lit("ACC-"), tx.padded_number(F.col("sale_id"), 4), F.lit("-"),
                 tx.padded_number(F.col("serial"), 3)).alias("code"),
        F.lit(False).alias("used"))


def seats_after_admission(t: Tables, decided: DataFrame | None = None) -> DataFrame:
    """Seat counter of every screening before and after the accepted tickets."""
    decided = adm.admit_tickets(t) if decided is None else decided
    taken = (decided.filter(F.col("status") == "accepted").groupBy("screening_id")
             .agg(F.count(F.lit(1)).alias("tickets_accepted")))
    rooms = t.rooms.select("room_id", "capacity")
    s = t.screenings.join(rooms, "room_id", "left").select(
        "screening_id",
        F.coalesce(F.col("seats_left"), F.col("capacity").cast("int")).alias("seats_before"))
    r = s.join(taken, "screening_id", "left")
    tickets = F.coalesce("tickets_accepted", F.lit(0))
    return r.select("screening_id", "seats_before", tickets.alias("tickets_accepted"),
                    (F.col("seats_before") - tickets).cast("int").alias("seats_after"))


def occupancy_after_replay(t: Tables) -> DataFrame:
    """Seats and occupancy of each screening after the replayed request log."""
    out = adm.replay_box_office(t).filter(F.col("status") == "accepted")
    per = out.groupBy("screening_id").agg(
        F.count_if(F.col("kind") == "ticket").alias("tickets_accepted"),
        F.count_if(F.col("kind") == "code").alias("codes_accepted"))
    s = t.screenings.join(t.rooms.select("room_id", "capacity"), "room_id")
    r = s.join(per, "screening_id", "left")
    start = F.coalesce(F.col("seats_left").cast("long"), F.col("capacity"))
    tk = F.coalesce("tickets_accepted", F.lit(0))
    cd = F.coalesce("codes_accepted", F.lit(0))
    end = start - tk - cd
    return r.select("screening_id", "capacity", start.alias("seats_start"),
                    tk.alias("tickets_accepted"), cd.alias("codes_accepted"),
                    end.alias("seats_end"),
                    num.half_up_ratio((F.col("capacity") - end) * 100, F.col("capacity"), 1,
                                      "decimal(10,1)").alias("occupancy_pct"))


def rejection_summary(t: Tables) -> DataFrame:
    """Replayed requests counted per kind and outcome."""
    out = adm.replay_box_office(t)
    return (out.groupBy("kind", F.coalesce("reason", F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests")))


def sold_out_waitlist(t: Tables) -> DataFrame:
    """Ticket requests turned away as sold out, numbered per screening.

    Positions are dense ranks in request order per screening, computed with
    the same range-partitioned numbering as sale ids: rows are ordered by
    (screening, request) and each row's position is its global number minus
    the number of its screening's first row.
    """
    out = adm.replay_box_office(t).filter(
        (F.col("kind") == "ticket") & (F.col("reason") == "sold_out"))
    rows = out.select("screening_id", "request_id", "attendee_id")
    keyed = dense_keys(rows.withColumn("_o", F.struct("screening_id", "request_id")), "_o", 0, "_n")
    first = keyed.groupBy("screening_id").agg(F.min("_n").alias("_first"))
    return (keyed.join(first, "screening_id")
            .select("screening_id", "request_id", "attendee_id",
                    (F.col("_n") - F.col("_first") + 1).cast("int").alias("position")))


def screening_demand(t: Tables) -> DataFrame:
    """Requests, acceptances and sold-out turn-aways per requested screening."""
    out = adm.replay_box_office(t)
    per = out.filter(F.col("screening_id").isNotNull()).groupBy("screening_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("reason") == "sold_out").alias("sold_out"))
    seats = adm.seats_at_start(t).select("screening_id", "seats_start")
    return per.join(seats, "screening_id").select("screening_id", "requests", "accepted",
                                                  "sold_out", "seats_start")


def event_registration_documents(decisions: DataFrame, next_sale_id: int) -> DataFrame:
    """Sale, online payment and 'EVT-' ticket for each accepted registration;
    event registrations carry no invoice."""
    accepted = decisions.filter(F.col("status") == "accepted")
    keyed = dense_keys(accepted, "request_id", next_sale_id, "sale_id")
    return keyed.select(
        "request_id", "sale_id", "attendee_id", "event_id", "tariff_id",
        F.col("request_ts").alias("sold_at"), "price_paid",
        F.concat(F.lit("EVT-"), tx.padded_number(F.col("sale_id"), 8)).alias("ticket_code"),
        F.lit("Online").alias("payment_method"), F.lit("Aprobado").alias("payment_status"))


def register_event_attendance(t: Tables, requests: DataFrame, events: DataFrame) -> DataFrame:
    """Decisions and issued tickets of a batch of event registrations, with the
    events' remaining places after the batch."""
    decided = adm.register_event_attendance(requests, events, t.attendees, t.tariffs)
    docs = event_registration_documents(decided, _next_sale_id(t)).select(
        "request_id", "sale_id", "ticket_code")
    taken = (decided.filter(F.col("status") == "accepted").groupBy("event_id")
             .agg(F.count(F.lit(1)).alias("_taken")))
    left = events.select("event_id", "seats_left").join(taken, "event_id", "left").select(
        "event_id", (F.col("seats_left") - F.coalesce("_taken", F.lit(0))).alias("seats_after"))
    return (decided.join(docs, "request_id", "left").join(left, "event_id", "left")
            .select("request_id", "attendee_id", "event_id", "status", "reason", "price_paid",
                    "sale_id", "ticket_code", "seats_after"))


def waitlist_conversion(t: Tables) -> DataFrame:
    """Per screening with sold-out ticket requests: attendees turned away, and
    how many of them got an accepted ticket later in the log for another
    screening of the same film (an existence test, no pairs are built)."""
    out = adm.replay_box_office(t)
    film = t.screenings.select("screening_id", "film_id")
    tickets = out.filter(F.col("kind") == "ticket").join(film, "screening_id")
    away = (tickets.filter(F.col("reason") == "sold_out")
            .select("screening_id", "film_id", "attendee_id", "request_id"))
    later = tickets.filter(F.col("status") == "accepted").select(
        F.col("film_id").alias("_f"), F.col("attendee_id").alias("_a"),
        F.col("request_id").alias("_r"), F.col("screening_id").alias("_s"))
    converted = away.join(
        later, (F.col("film_id") == F.col("_f")) & (F.col("attendee_id") == F.col("_a"))
        & (F.col("_r") > F.col("request_id")) & (F.col("_s") != F.col("screening_id")),
        "left_semi")
    per_away = away.groupBy("screening_id", "film_id").agg(
        F.count_distinct("attendee_id").alias("turned_away"))
    per_conv = converted.groupBy("screening_id").agg(
        F.count_distinct("attendee_id").alias("converted"))
    r = per_away.join(per_conv, "screening_id", "left")
    conv = F.coalesce("converted", F.lit(0))
    return r.select("screening_id", "film_id", "turned_away", conv.alias("converted"),
                    num.half_up_ratio(conv * 100, F.col("turned_away"), 1, "decimal(10,1)")
                    .alias("conversion_pct"))


def event_registrations(t: Tables) -> DataFrame:
    """Registrations to festival events, first come first served, with sale ids and tickets."""
    requests = t.registration_requests.filter(F.col("kind") == "event").select(
        "request_id", "request_ts", "attendee_id", "event_id", "tariff_id")
    return register_event_attendance(t, requests, t.festival_events).select(
        "request_id", "event_id", "status", "reason", "price_paid", "sale_id", "ticket_code")


def signup_outcomes(t: Tables) -> DataFrame:
    """Sign-up requests with their outcome; accepted ones get the next attendee ids in request order."""
    fields = ["first_name", "last_name", "email", "username", "password", "phone"]
    requests = t.registration_requests.filter(F.col("kind") == "account").select(
        "request_id", *(F.coalesce(c, F.lit("")).alias(c) for c in fields))
    decided = signup.register_attendees(requests, t.attendees).checkpoint()
    last = t.attendees.agg(F.max("attendee_id")).first()[0] or 0
    ids = dense_keys(decided.filter("status = 'accepted'").select("request_id"), "request_id", int(last), "attendee_id")
    return decided.join(ids, "request_id", "left").select(
        "request_id", "status", "reason", "attendee_id", "full_name", "email", "username", "phone", "password_hash")
