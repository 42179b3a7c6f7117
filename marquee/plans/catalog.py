"""Catalogue views: billboard, rooms, tariffs, pass types, attendees, categories.

Each function takes a ``Tables`` handle and returns an unordered DataFrame.
The fixed set-up tables (editions, tariffs, pass types, categories) are
broadcast; growing tables are left to the planner and AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import numeric as num
from marquee.functions import text as tx
from marquee.sources.schemas import SHOWABLE_STATUSES
from marquee.sources.tables import Tables

PUBLIC_ACCREDITATION = "Público General"  # label of attendees without accreditation


def current_edition(t: Tables) -> DataFrame:
    """The one editions row with the greatest year (edition_id, year, dates)."""
    e = t.editions
    latest = e.agg(F.max("year").alias("year"))
    return F.broadcast(e.join(latest, "year").select(
        "edition_id", "year", "name", "starts_on", "ends_on"))


def showable(status) -> "F.Column":
    """True for film statuses that may be put on screen (case ignored)."""
    return F.lower(status).isin([s.lower() for s in SHOWABLE_STATUSES])


def billboard_films(t: Tables) -> DataFrame:
    """Films of the current edition that may be shown, with ``edition`` = year."""
    cur = current_edition(t).select("edition_id", F.col("year").alias("edition"))
    return t.films.filter(showable(F.col("status"))).join(cur, "edition_id")


def _genre_list(genres) -> "F.Column":
    """Distinct genres sorted ignoring case and accents, joined with ', '."""
    distinct = F.array_distinct(genres)
    ordered = F.array_sort(
        distinct,
        lambda a, b: F.when(tx.folded(a) < tx.folded(b), -1)
        .when(tx.folded(a) > tx.folded(b), 1)
        .when(a < b, -1).when(a > b, 1).otherwise(0))
    return F.when(F.size(distinct) > 0, F.array_join(ordered, ", "))


def billboard(t: Tables) -> DataFrame:
    """Billboard films with their fields, edition year and sorted genre list."""
    return billboard_films(t).select(
        "film_id", "title", "production_year", "duration_min", "country", "synopsis",
        "rating", "format", "status", "poster", "edition",
        _genre_list(F.col("genres")).alias("genres"))


def room_list(t: Tables) -> DataFrame:
    """Rooms with venue and capacity."""
    return t.rooms.select("room_id", "room_name", "venue_name", "capacity")


def tariff_list(t: Tables) -> DataFrame:
    """Tariffs with their purchase label."""
    return t.tariffs.select("tariff_id", "name", "discount_pct",
                            tx.tariff_label(F.col("name"), F.col("discount_pct")).alias("label"))


def pass_type_list(t: Tables) -> DataFrame:
    """Pass types with price and accesses."""
    return t.pass_types.select("pass_type_id", "name", "description", "base_price", "accesses")


def attendee_accreditation(t: Tables) -> DataFrame:
    """Attendees with their current-edition accreditation or general public."""
    cur = current_edition(t).select(F.col("edition_id").alias("_cur"))
    a = t.attendees.join(cur, F.col("accreditation_edition_id") == F.col("_cur"), "left")
    accredited = F.col("_cur").isNotNull() & F.col("accreditation_kind").isNotNull()
    return a.select(
        "attendee_id",
        tx.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email",
        F.when(accredited, F.col("accreditation_kind"))
        .otherwise(F.lit(PUBLIC_ACCREDITATION)).alias("accreditation"))


def current_category_rows(t: Tables) -> DataFrame:
    """Categories of the current edition (a fixed, broadcast table)."""
    cur = current_edition(t).select("edition_id", F.col("year").alias("edition"))
    return F.broadcast(t.categories.join(cur, "edition_id"))


def current_categories(t: Tables) -> DataFrame:
    """Current-edition categories with the edition year."""
    return current_category_rows(t).select("category_id", "name", "description", "edition")


def category_competitors(t: Tables) -> DataFrame:
    """(category, film) for each current category listed in a film's category_ids."""
    listed = (t.films.select("film_id", "title", "country",
                             F.explode(F.array_distinct("category_ids")).alias("category_id")))
    cats = current_category_rows(t).select("category_id")
    return listed.join(cats, "category_id").select("category_id", "film_id", "title", "country")


def category_jurors(t: Tables) -> DataFrame:
    """Distinct jurors of each current-edition category."""
    return (current_category_rows(t)
            .select("category_id", F.explode(F.array_distinct("juror_ids")).alias("juror_id"))
            .filter(F.col("juror_id").isNotNull()))


def category_feed(t: Tables) -> DataFrame:
    """Per current category, JSON arrays of its competing films and its jurors."""
    comp = (category_competitors(t)
            .groupBy("category_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("title").alias("t"), F.col("film_id").alias("f"),
                F.col("country").alias("c")))).alias("films")))
    cats = current_category_rows(t).select("category_id", "name", "juror_ids")
    out = cats.join(comp, "category_id", "left")
    films_json = F.to_json(F.transform(
        F.coalesce(F.col("films"), F.array().cast(
            "array<struct<t:string,f:bigint,c:string>>")),
        lambda s: F.struct(s["f"].alias("film_id"), s["t"].alias("title"),
                           s["c"].alias("country"))))
    jurors = F.array_sort(F.array_distinct(F.filter("juror_ids", lambda j: j.isNotNull())))
    return out.select("category_id", "name", films_json.alias("competitors"),
                      F.to_json(jurors).alias("jurors"))


def gala_banners(t: Tables) -> DataFrame:
    """Poster-to-banner map of the galas: each gala poster has a banner named after it."""
    return (t.films.filter(F.col("poster").startswith("gala_"))
            .select("poster", F.concat(F.lit("banner_"), "poster").alias("banner")).distinct())


def promoted_films(t: Tables, banners: DataFrame) -> DataFrame:
    """Billboard films whose poster is in the poster-to-banner map."""
    return (billboard_films(t).join(banners, "poster")
            .select("film_id", "title", "banner"))


def _screenings_full(t: Tables) -> DataFrame:
    """Screenings joined to their film and room (both must exist)."""
    films = t.films.select("film_id", "title", "duration_min", "edition_id", "status")
    return t.screenings.join(films, "film_id").join(t.rooms, "room_id")


def screening_agenda(t: Tables) -> DataFrame:
    """Screenings with film, room, venue, end and free times and attendance."""
    s = _screenings_full(t)
    dur = F.col("duration_min").cast("int")
    return s.select(
        "screening_id", "film_id", "title", "duration_min", "starts_at",
        F.timestamp_add("MINUTE", dur, F.col("starts_at")).alias("ends_at"),
        F.timestamp_add("MINUTE", dur + 30, F.col("starts_at")).alias("free_at"),
        "room_id", "room_name", "venue_name", "venue_address", "capacity", "seats_left",
        (F.col("capacity") - F.col("seats_left")).alias("attendance"),
        "base_price", "has_qa")


def screening_labels(t: Tables) -> DataFrame:
    """Duration, start, price and availability labels of each screening."""
    s = _screenings_full(t)
    return s.select(
        "screening_id",
        tx.duration_label(F.col("duration_min")).alias("duration_label"),
        F.date_format("starts_at", "dd/MM/yyyy HH:mm").alias("starts_label"),
        tx.money_label(F.col("base_price")).alias("price_label"),
        tx.availability_band(F.col("seats_left"), F.col("capacity")).alias("availability"))


def film_timetable(t: Tables, as_of) -> DataFrame:
    """Screenings of billboard films by day, with Spanish labels and availability."""
    films = billboard_films(t).select("film_id")
    s = t.screenings.join(films, "film_id").join(t.rooms, "room_id")
    day = F.to_date("starts_at")
    weekday = tx.weekday_label(day)
    date_lbl = tx.date_label(day)
    time = F.date_format("starts_at", "HH:mm")
    info = F.concat(weekday, F.lit(" "), date_lbl, F.lit(" · "), time, F.lit(" · "),
                    F.col("room_name"), F.lit(" ("), F.col("venue_name"), F.lit(") · "),
                    tx.money_label(F.col("base_price")))
    return s.select(
        "film_id", "screening_id", day.alias("day"),
        F.when(day == F.lit(as_of).cast("date"), F.lit("HOY")).otherwise(weekday).alias("day_label"),
        date_lbl.alias("date_label"), time.alias("time"),
        "venue_name", "venue_address", "room_name", "has_qa",
        tx.availability_band(F.col("seats_left"), F.col("capacity")).alias("availability"),
        info.alias("info"))


# The levels of a film's timetable from the inside out, each with what its entries hold, in sort order.
TIMETABLE_LEVELS = {
    "showings": ["time", "screening_id", "has_qa", "availability", "info"],
    "rooms": ["room_name", "showings"],
    "venues": ["venue_name", "venue_address", "rooms"],
    "days": ["day", "day_label", "date_label", "venues"],
}


def nested_timetable(t: Tables, as_of) -> DataFrame:
    """One row per billboard film: its days, their venues, their rooms, their showings.

    Every level is sorted by day, name or time.  A film without showings has no days.
    """
    rows = film_timetable(t, as_of)
    for level, columns in TIMETABLE_LEVELS.items():
        entry = F.array_sort(F.collect_list(F.struct(*columns))).alias(level)
        rows = rows.groupBy(*(c for c in rows.columns if c not in columns)).agg(entry)
    none = F.array().cast(rows.schema["days"].dataType)
    return (billboard_films(t).select("film_id", "title").join(rows, "film_id", "left")
            .select("film_id", "title", F.coalesce("days", none).alias("days")))


def price_list(t: Tables) -> DataFrame:
    """Every screening of the current edition and every pass type at every tariff."""
    shows = t.screenings.join(billboard_edition_films(t), "film_id", "left_semi").select(
        F.lit("Entrada").alias("kind"), F.col("screening_id").alias("item_id"), "base_price")
    passes = t.pass_types.select(F.lit("Abono").alias("kind"), F.col("pass_type_id").alias("item_id"), "base_price")
    tariffs = t.tariffs.agg(F.collect_list(F.struct("tariff_id", "name", "discount_pct")).alias("tariffs"))
    items = shows.unionByName(passes).join(tariffs).select("kind", "item_id", "base_price", F.inline("tariffs"))
    return items.select("kind", "item_id", "tariff_id", F.col("name").alias("tariff"),
                        num.final_price(F.col("base_price"), F.col("discount_pct")).alias("price"))


def billboard_edition_films(t: Tables) -> DataFrame:
    """Ids of the films entered in the current edition."""
    current = t.editions.agg(F.max_by("edition_id", "year").alias("edition_id"))
    return t.films.join(current, "edition_id").select("film_id")


def register_price_function(t: Tables, name: str = "final_price") -> None:
    """Offer ``final_price(base_price, tariff_id)`` to SQL text; an unknown tariff is an error.

    The few tariffs become part of the function.
    """
    cases = " ".join(f"WHEN {r['tariff_id']} THEN {r['discount_pct']}" for r in t.tariffs.collect())
    t.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(base_price DECIMAL(10,2), tariff BIGINT) RETURNS DECIMAL(10,2)
        RETURN round(base_price * (1 - CAST(CASE tariff {cases or "WHEN NULL THEN 0"}
            ELSE raise_error(concat('unknown tariff ', coalesce(CAST(tariff AS STRING), 'NULL'))) END AS DECIMAL(5,2)) / 100), 2)""")
