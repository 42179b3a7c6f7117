"""Integrity audits of the stored festival tables.

Each audit returns counts or offending keys and never changes the data.  A
row rule that evaluates to null passes, as a SQL CHECK does; only rows where
it is false are counted.  Counting audits compute all their rules of one
table in a single aggregate pass.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import numeric as num
from marquee.functions import text as tx
from marquee.sources.schemas import ENUMS
from marquee.sources.tables import Tables


def _enum_ok(table: str, column: str) -> Column:
    return tx.in_labels(F.col(column), ENUMS[f"{table}.{column}"])


# Row rules: name -> (table, rule builder).  Shared with the validated ingest.
CHECK_RULES: dict[str, tuple[str, Callable[[], Column]]] = {
    "editions_dates": ("editions", lambda: F.col("ends_on") >= F.col("starts_on")),
    "editions_year": ("editions", lambda: F.col("year").between(1990, 2100)),
    "films_duration": ("films", lambda: F.col("duration_min") > 0),
    "films_year": ("films", lambda: F.col("production_year").between(1890, 2100)),
    "rooms_capacity": ("rooms", lambda: F.col("capacity") > 0),
    "screenings_price": ("screenings", lambda: F.col("base_price") >= 0),
    "screenings_seats": ("screenings", lambda: F.col("seats_left") >= 0),
    "receipts_total": ("receipts", lambda: F.col("total") >= 0),
    "receipts_price": ("receipts", lambda: F.col("price_paid") >= 0),
    "receipts_payment": ("receipts", lambda: F.col("payment_amount") >= 0),
    "tariffs_discount": ("tariffs", lambda: F.col("discount_pct").between(0, 100)),
    "pass_types_price": ("pass_types", lambda: F.col("base_price") >= 0),
    "pass_types_accesses": ("pass_types", lambda: F.col("accesses") > 0),
    "codes_use": ("access_codes", lambda: F.col("used") | F.col("screening_id").isNull()),
}

# Label rules applied at ingest on top of the row rules.
INGEST_LABEL_RULES: dict[str, tuple[str, Callable[[], Column]]] = {
    "films_rating": ("films", lambda: _enum_ok("films", "rating")),
    "films_format": ("films", lambda: _enum_ok("films", "format")),
    "films_status": ("films", lambda: _enum_ok("films", "status")),
}


def broken(rule: Column) -> Column:
    """True where a rule is false (a null result passes)."""
    return ~F.coalesce(rule, F.lit(True))


def _counts_per_table(t: Tables, rules: dict, label: str) -> DataFrame:
    parts = []
    tables = sorted({tbl for tbl, _ in rules.values()})
    for tbl in tables:
        mine = [(name, rule()) for name, (tb, rule) in rules.items() if tb == tbl]
        row = t.get(tbl).agg(*[F.count_if(broken(rule)).alias(name) for name, rule in mine])
        stack = ", ".join(f"'{name}', '{tbl}', `{name}`" for name, _ in mine)
        parts.append(row.selectExpr(f"stack({len(mine)}, {stack}) as (rule, table_name, {label})"))
    return reduce(DataFrame.unionByName, parts)


def check_violations(t: Tables) -> DataFrame:
    """Broken rows per row rule; every rule of a table counted in one aggregate pass."""
    return _counts_per_table(t, CHECK_RULES, "violations")


# ------------------------------------------------------------- uniqueness

# key name -> (table, columns); text columns compare folded.
UNIQUE_KEYS: list[tuple[str, str, list[str]]] = [
    ("editions.edition_id", "editions", ["edition_id"]),
    ("tariffs.tariff_id", "tariffs", ["tariff_id"]),
    ("pass_types.pass_type_id", "pass_types", ["pass_type_id"]),
    ("categories.category_id", "categories", ["category_id"]),
    ("rooms.room_id", "rooms", ["room_id"]),
    ("films.film_id", "films", ["film_id"]),
    ("screenings.screening_id", "screenings", ["screening_id"]),
    ("attendees.attendee_id", "attendees", ["attendee_id"]),
    ("receipts.sale_id", "receipts", ["sale_id"]),
    ("access_codes.code_id", "access_codes", ["code_id"]),
    ("editions.year", "editions", ["year"]),
    ("tariffs.name", "tariffs", ["name"]),
    ("pass_types.name", "pass_types", ["name"]),
    ("categories.edition_id+name", "categories", ["edition_id", "name"]),
    ("rooms.venue_id+room_name", "rooms", ["venue_id", "room_name"]),
    ("attendees.email", "attendees", ["email"]),
    ("attendees.username", "attendees", ["username"]),
    ("receipts.line_code", "receipts", ["line_code"]),
    ("receipts.invoice_number", "receipts", ["invoice_number"]),
    ("access_codes.code", "access_codes", ["code"]),
]


def duplicate_keys(t: Tables) -> DataFrame:
    """Per key, values held by several rows and the rows holding them; text keys
    grouped under a case-, accent- and trailing-blank-blind collation."""
    parts = []
    for key_name, tbl, cols in UNIQUE_KEYS:
        df = t.get(tbl)
        keyed = []
        for c in cols:
            col = F.col(c)
            if df.schema[c].dataType.typeName() == "string":
                col = tx.folded(col)
            keyed.append(col.alias(c))
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        g = (df.filter(present).groupBy(*keyed).agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > 1))
        parts.append(g.agg(F.count(F.lit(1)).alias("duplicate_values"),
                           F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_involved"))
                     .select(F.lit(key_name).alias("key_name"), "duplicate_values",
                             "rows_involved"))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------- references

def _orphans(name: str, child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
    refs = child.select(F.col(col).alias("_ref")).filter(F.col("_ref").isNotNull())
    keys = parent.select(F.col(pcol).alias("_ref")).distinct()
    return (refs.join(keys, "_ref", "left_anti").agg(F.count(F.lit(1)).alias("orphans"))
            .select(F.lit(name).alias("relation"), "orphans"))


def orphans(t: Tables) -> DataFrame:
    """References without a parent row per relation (anti joins; null references
    exempt), plus category winners that do not compete in their category."""
    e, f, c = t.editions, t.films, t.categories
    listed = f.select(F.explode("category_ids").alias("category_ids"))
    parts = [
        _orphans("films.edition_id", f, "edition_id", e, "edition_id"),
        _orphans("categories.edition_id", c, "edition_id", e, "edition_id"),
        _orphans("attendees.accreditation_edition_id", t.attendees,
                 "accreditation_edition_id", e, "edition_id"),
        _orphans("categories.winner_film_id", c, "winner_film_id", f, "film_id"),
        _orphans("screenings.film_id", t.screenings, "film_id", f, "film_id"),
        _orphans("films.category_ids", listed, "category_ids", c, "category_id"),
        _orphans("screenings.room_id", t.screenings, "room_id", t.rooms, "room_id"),
        _orphans("receipts.attendee_id", t.receipts, "attendee_id", t.attendees, "attendee_id"),
        _orphans("receipts.tariff_id", t.receipts, "tariff_id", t.tariffs, "tariff_id"),
        _orphans("receipts.screening_id", t.receipts, "screening_id", t.screenings,
                 "screening_id"),
        _orphans("access_codes.screening_id", t.access_codes, "screening_id", t.screenings,
                 "screening_id"),
        _orphans("receipts.pass_type_id", t.receipts, "pass_type_id", t.pass_types,
                 "pass_type_id"),
        _orphans("access_codes.sale_id", t.access_codes, "sale_id", t.receipts, "sale_id"),
    ]
    # a winner whose film is missing or does not list the category
    competing = f.select("film_id", F.explode(F.array_distinct("category_ids"))
                         .alias("category_id")).withColumn("_ok", F.lit(True))
    winners = c.filter(F.col("winner_film_id").isNotNull()).select(
        "category_id", F.col("winner_film_id").alias("film_id"))
    bad = (winners.join(competing, ["film_id", "category_id"], "left")
           .agg(F.count_if(F.col("_ok").isNull()).alias("orphans"))
           .select(F.lit("categories.winner_competes").alias("relation"), "orphans"))
    return reduce(DataFrame.unionByName, parts + [bad])


# ------------------------------------------------------------- side tables

# Row rules and references of events, sponsors, registrations and schedule changes.
SIDE_RULES: dict[str, tuple[str, Callable[[], Column]]] = {
    "events_kind": ("festival_events", lambda: tx.in_labels(F.col("kind"), ("Masterclass", "Taller", "Coctel"))),
    "events_fee": ("festival_events", lambda: F.col("fee") >= 0),
    "events_seats": ("festival_events", lambda: (F.col("seats_left") >= 0) & (F.col("seats_left") <= F.col("capacity"))),
    "sponsorships_kind": ("sponsorships", lambda: tx.in_labels(F.col("kind"), ("Economica", "Especie"))),
    "sponsorships_amount": ("sponsorships", lambda: tx.in_labels(F.col("kind"), ("Especie",)) | F.col("amount").isNotNull()),
}
SIDE_REFERENCES = [
    ("festival_events", "edition_id", "editions"), ("festival_events", "venue_id", "rooms"), ("sponsorships", "edition_id", "editions"),
    ("registration_requests", "attendee_id", "attendees"), ("registration_requests", "event_id", "festival_events"),
    ("registration_requests", "tariff_id", "tariffs"), ("schedule_changes", "screening_id", "screenings"),
    ("schedule_changes", "room_id", "rooms"), ("schedule_changes", "film_id", "films"),
]


def side_tables(t: Tables) -> DataFrame:
    """Rows of the side tables that break a rule or name something that does not exist;
    requests sent twice count once."""
    t = t.with_table("registration_requests", t.registration_requests.dropDuplicates(["request_id"]))
    parts = [_counts_per_table(t, SIDE_RULES, "violations")]
    for table, column, parent in SIDE_REFERENCES:
        found = _orphans(f"{table}.{column}", t.get(table), column, t.get(parent), column)
        parts.append(found.select(F.col("relation").alias("rule"), F.lit(table).alias("table_name"), F.col("orphans").alias("violations")))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------- requests

REQUIRED_FIELDS = [
    ("ticket", "attendee_id"), ("ticket", "screening_id"), ("ticket", "tariff_id"),
    ("pass", "attendee_id"), ("pass", "pass_type_id"), ("pass", "tariff_id"),
    ("pass", "payment_approved"), ("code", "code"), ("code", "screening_id"),
]


def request_fields(t: Tables) -> DataFrame:
    """Distinct requests missing a field their kind needs, all pairs in one pass."""
    r = t.box_office_requests.dropDuplicates(["request_id"])

    def missing(field: str) -> Column:
        if field == "code":
            return F.col("code").isNull() | (F.trim(F.col("code")) == "")
        return F.col(field).isNull()

    aggs = [F.count_if((F.col("kind") == k) & missing(f)).alias(f"{k}__{f}")
            for k, f in REQUIRED_FIELDS]
    stack = ", ".join(f"'{k}', '{f}', `{k}__{f}`" for k, f in REQUIRED_FIELDS)
    return r.agg(*aggs).selectExpr(f"stack({len(REQUIRED_FIELDS)}, {stack}) as (kind, field, missing)")


def enum_domains(t: Tables) -> DataFrame:
    """Values outside each enumerated column's labels (case and trailing blanks
    ignored), one pass per table."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for key in ENUMS:
        tbl, col = key.split(".")
        by_table.setdefault(tbl, []).append(col)
    for tbl, cols in by_table.items():
        row = t.get(tbl).agg(*[
            F.count_if(F.col(c).isNotNull() & ~_enum_ok(tbl, c)).alias(c) for c in cols])
        stack = ", ".join(f"'{tbl}.{c}', `{c}`" for c in cols)
        parts.append(row.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, invalid)"))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------- filled columns

# Columns that may be null in any row.
OPTIONAL = {
    "pass_types": ["description"], "categories": ["description"], "films": ["synopsis", "poster"],
    "screenings": ["seats_left"], "attendees": ["phone", "birth_date", "username"],
    "receipts": ["screening_id", "pass_type_id"], "access_codes": ["screening_id", "used_at"]}
# Columns that are null together or filled together.
TOGETHER = {
    "categories": [["winner_film_id", "awarded_on"]],
    "attendees": [["accreditation_kind", "accreditation_edition_id"]],
    "receipts": [["payment_method", "payment_amount", "payment_status", "paid_at"],
                 ["invoice_number", "invoiced_at", "invoice_subtotal", "invoice_tax", "invoice_total"]]}
STORED = ["editions", "tariffs", "pass_types", "categories", "rooms", "films", "screenings", "attendees",
          "receipts", "access_codes"]


def missing_values(t: Tables) -> DataFrame:
    """Per column that must be filled, the rows where it is null though needed; one scan per table."""
    parts = []
    for table in STORED:
        df = t.get(table)
        needed = {c: F.lit(True) for c in df.columns if c not in OPTIONAL.get(table, [])}
        for group in TOGETHER.get(table, []):
            needed |= {c: F.coalesce(*(F.col(o).cast("string") for o in group if o != c)).isNotNull() for c in group}
        if table == "receipts":
            needed["pass_status"] = F.coalesce(tx.in_labels(F.col("sale_type"), ["Abono"]), F.lit(False))
        counts = df.agg(*(F.count_if(F.col(c).isNull() & need).alias(c) for c, need in needed.items()))
        rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in needed))
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(rows)))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------- money

def sale_lines(t: Tables) -> DataFrame:
    """Sales whose line does not name exactly one thing of the right kind: a screening
    or an event for a ticket, a pass type for a pass."""
    shown = F.col("screening_id").isNotNull().cast("int")
    event = F.coalesce(F.col("line_code").startswith("EVT-"), F.lit(False)).cast("int")
    passed = F.col("pass_type_id").isNotNull().cast("int")
    named = shown + event + passed
    wrong = F.when(passed == 1, tx.in_labels(F.col("sale_type"), ["Entrada"])).otherwise(
        tx.in_labels(F.col("sale_type"), ["Abono"]))
    issue = F.when(named == 0, "names_nothing").when(named > 1, "names_several").when(wrong, "names_wrong_kind")
    return t.receipts.select("sale_id", "sale_type", issue.alias("issue")).filter("issue is not null")


def sale_reconciliation(t: Tables) -> DataFrame:
    """(sale_id, issue) for every payment, invoice or line mismatch of a sale."""
    r = t.receipts
    issues = F.array(
        F.when(F.col("payment_status").isNull(), F.lit("no_payment")),
        F.when(F.col("payment_status") == "Rechazado", F.lit("payment_declined")),
        F.when(F.col("payment_amount") != F.col("total"), F.lit("payment_mismatch")),
        F.when(F.col("price_paid") != F.col("total"), F.lit("line_mismatch")),
        F.when(F.col("invoice_number").isNull(), F.lit("no_invoice")),
        F.when(F.col("invoice_total") != F.col("total"), F.lit("invoice_mismatch")))
    return (r.select("sale_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")))


def invoice_arithmetic(t: Tables) -> DataFrame:
    """(sale_id, issue) for invoices whose parts or net amount are wrong."""
    r = t.receipts.filter(F.col("invoice_number").isNotNull())
    issues = F.array(
        F.when((F.col("invoice_subtotal") + F.col("invoice_tax")) != F.col("invoice_total"),
               F.lit("parts_do_not_add")),
        F.when(F.col("invoice_subtotal") != num.net_of_vat(F.col("invoice_total")),
               F.lit("subtotal_wrong")))
    return r.select("sale_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))


# ------------------------------------------------------------- seats, codes, dates

def seat_reconciliation(t: Tables) -> DataFrame:
    """Screenings whose stored counter is null or differs from capacity minus
    tickets and redeemed codes."""
    from marquee.plans.reports import attendance_by_screening
    s = t.screenings.join(t.rooms.select("room_id", "capacity"), "room_id")
    att = attendance_by_screening(t)
    r = s.join(att, "screening_id", "left").select(
        "screening_id", "capacity",
        F.coalesce("tickets", F.lit(0)).alias("tickets"),
        F.coalesce("redeemed", F.lit(0)).alias("redeemed"), "seats_left")
    r = r.withColumn("expected", F.col("capacity") - F.col("tickets") - F.col("redeemed"))
    return (r.filter(F.col("seats_left").isNull() | (F.col("seats_left") != F.col("expected")))
            .select("screening_id", "capacity", "tickets", "redeemed", "expected", "seats_left"))


def code_lifecycle(t: Tables) -> DataFrame:
    """(issue, id) for inconsistent code use records and over-issued passes."""
    c = t.access_codes
    status = t.receipts.select("sale_id", "pass_status")
    cc = c.join(status, "sale_id", "left")
    issues = F.array(
        F.when(F.col("used") & F.col("screening_id").isNull(), F.lit("used_without_screening")),
        F.when(F.col("used") & F.col("used_at").isNull(), F.lit("used_without_time")),
        F.when(~F.col("used") & F.col("screening_id").isNotNull(), F.lit("screening_without_use")),
        F.when(F.col("used") & (F.lower(F.col("pass_status")) == "anulado"),
               F.lit("used_on_void_pass")))
    code_rows = cc.select(F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
                          F.col("code_id").alias("id"))
    granted = (t.receipts.select("sale_id", "pass_type_id")
               .join(F.broadcast(t.pass_types.select("pass_type_id", "accesses")), "pass_type_id"))
    counts = c.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_n"))
    too_many = (counts.join(granted, "sale_id").filter(F.col("_n") > F.col("accesses"))
                .select(F.lit("too_many_codes").alias("issue"), F.col("sale_id").alias("id")))
    return code_rows.unionByName(too_many)


def screening_dates(t: Tables) -> DataFrame:
    """Screenings whose start date lies outside their film's edition."""
    films = t.films.select("film_id", "edition_id")
    eds = F.broadcast(t.editions.select("edition_id", "starts_on", "ends_on"))
    s = t.screenings.join(films, "film_id").join(eds, "edition_id")
    day = F.to_date("starts_at")
    return (s.filter((day < F.col("starts_on")) | (day > F.col("ends_on")))
            .select("screening_id", "starts_at", "starts_on", "ends_on"))
