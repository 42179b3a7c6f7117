"""Reports over the festival tables: occupancy, awards, revenue, sales, reviews.

All reports return unordered rows; display orders are given separately by
``display_order`` and applied only where a sink writes a sorted report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import numeric as num
from marquee.functions import text as tx
from marquee.operators import ratings
from marquee.plans.catalog import (billboard_films, category_competitors,
                                   current_category_rows, current_edition)
from marquee.sources.tables import Tables


# ----------------------------------------------------------- attendance

def attendance_by_screening(t: Tables) -> DataFrame:
    """Seats taken per screening: receipts naming it plus used codes naming it."""
    sold = t.receipts.filter(F.col("screening_id").isNotNull()).select("screening_id")
    redeemed = (t.access_codes.filter(F.col("used") & F.col("screening_id").isNotNull())
                .select("screening_id"))
    tickets = sold.groupBy("screening_id").agg(F.count(F.lit(1)).alias("tickets"))
    codes = redeemed.groupBy("screening_id").agg(F.count(F.lit(1)).alias("redeemed"))
    return (tickets.join(codes, "screening_id", "full_outer")
            .select("screening_id",
                    F.coalesce("tickets", F.lit(0)).alias("tickets"),
                    F.coalesce("redeemed", F.lit(0)).alias("redeemed"),
                    (F.coalesce("tickets", F.lit(0)) + F.coalesce("redeemed", F.lit(0)))
                    .alias("attendance")))


def _screenings_in_rooms(t: Tables) -> DataFrame:
    rooms = t.rooms.select("room_id", "venue_id", "capacity")
    return t.screenings.join(rooms, "room_id")


def occupancy_by_film(t: Tables, films: DataFrame, attendance: DataFrame | None = None) -> DataFrame:
    """Per film of ``films`` with screenings in existing rooms: screenings,
    attendance, capacity_total, occupancy_pct.  ``attendance`` has the seats taken
    per screening where they are known already."""
    s = _screenings_in_rooms(t).join(films.select("film_id"), "film_id")
    att = (attendance_by_screening(t) if attendance is None else attendance).select("screening_id", "attendance")
    per = s.join(att, "screening_id", "left")
    g = per.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("screenings"),
        F.sum(F.coalesce("attendance", F.lit(0))).alias("attendance"),
        F.sum("capacity").alias("capacity_total"))
    return g.withColumn("occupancy_pct", num.half_up_ratio(
        F.col("attendance") * 100, F.col("capacity_total"), 1, "decimal(10,1)"))


def occupancy_ranking(t: Tables, attendance: DataFrame | None = None) -> DataFrame:
    """Current-edition films with screenings, attendance, capacity and occupancy."""
    cur = current_edition(t).select("edition_id")
    films = t.films.join(cur, "edition_id").select("film_id", "title")
    occ = occupancy_by_film(t, films, attendance)
    return occ.join(films, "film_id").select(
        "film_id", "title", "screenings", "attendance", "capacity_total", "occupancy_pct")


def screening_occupancy(t: Tables) -> DataFrame:
    """Occupancy of each screening from its seat counter, as a percent label."""
    films = t.films.select("film_id", "title")
    s = t.screenings.join(films, "film_id").join(t.rooms.select("room_id", "room_name", "capacity"),
                                                 "room_id")
    attendance = F.col("capacity") - F.col("seats_left")
    pct = num.half_up_ratio(attendance * 100, F.col("capacity"), 1, "decimal(20,1)")
    return s.select("screening_id", "title", "room_name", "starts_at", "capacity",
                    attendance.alias("attendance"),
                    F.concat(pct.cast("string"), F.lit(" %")).alias("occupancy"))


def venue_daily_load(t: Tables) -> DataFrame:
    """Screenings, seats offered and taken and occupancy per venue and day."""
    s = _screenings_in_rooms(t).withColumn("day", F.to_date("starts_at"))
    att = attendance_by_screening(t).select("screening_id", "attendance")
    g = (s.join(att, "screening_id", "left").groupBy("venue_id", "day")
         .agg(F.count(F.lit(1)).alias("screenings"),
              F.sum("capacity").alias("seats_offered"),
              F.sum(F.coalesce("attendance", F.lit(0))).alias("seats_taken")))
    return g.withColumn("occupancy_pct", num.half_up_ratio(
        F.col("seats_taken") * 100, F.col("seats_offered"), 1, "decimal(10,1)"))


# ----------------------------------------------------------- jury

def _score_stats(scores: DataFrame, keys: list[str]) -> DataFrame:
    return scores.groupBy(*keys).agg(F.count(F.lit(1)).alias("votes"),
                                     F.sum(F.col("score").cast("long")).alias("_sum"))


def award_minutes(t: Tables) -> DataFrame:
    """Winning film of each awarded category with jury average and votes."""
    cats = t.categories.filter(F.col("winner_film_id").isNotNull())
    eds = F.broadcast(t.editions.select("edition_id", F.col("year").alias("edition")))
    films = t.films.select(F.col("film_id").alias("winner_film_id"),
                           F.col("title").alias("winner"), "country")
    base = F.broadcast(cats).join(eds, "edition_id").join(films, "winner_film_id")
    stats = _score_stats(ratings.accepted_scores(t), ["category_id", "film_id"]) \
        .withColumnRenamed("film_id", "winner_film_id")
    r = base.join(stats, ["category_id", "winner_film_id"], "left")
    return r.select("category_id", "edition", F.col("name").alias("category"), "winner",
                    "country",
                    num.half_up_ratio(F.col("_sum"), F.col("votes"), 2).alias("jury_average"),
                    F.coalesce("votes", F.lit(0)).alias("votes"), "awarded_on")


def category_standings(t: Tables) -> DataFrame:
    """Jury average, votes and rank of each film in each current category;
    ranks compare exact means, not rounded ones."""
    cats = current_category_rows(t).select("category_id", F.col("name").alias("category"))
    films = t.films.select("film_id", "title")
    stats = _score_stats(ratings.accepted_scores(t).join(cats.select("category_id"), "category_id"),
                         ["category_id", "film_id"]).join(films, "film_id")
    # position: 1 + films of the category with a strictly higher exact mean;
    # rank() over sum/votes as an exact fraction via a decimal of ample scale
    mean = F.col("_sum").cast("decimal(38,18)") / F.col("votes").cast("decimal(38,0)")
    w = Window.partitionBy("category_id").orderBy(F.desc("_mean"))
    return (stats.withColumn("_mean", mean).join(cats, "category_id")
            .select("category_id", "category", "film_id", "title",
                    num.half_up_ratio(F.col("_sum"), F.col("votes"), 2).alias("average"),
                    "votes", F.rank().over(w).cast("int").alias("position")))


def jury_score_log(t: Tables) -> DataFrame:
    """Accepted current-edition jury scores with category, film and juror."""
    cats = current_category_rows(t).select("category_id", F.col("name").alias("category"))
    films = t.films.select("film_id", "title")
    s = ratings.accepted_scores(t).join(cats, "category_id").join(films, "film_id")
    return s.select(F.col("request_id").alias("evaluation_id"), "category", "title",
                    "juror_id", "score", "comment", F.col("request_ts").alias("scored_at"))


# ----------------------------------------------------------- reviews

def _review_stats(t: Tables) -> DataFrame:
    return (ratings.final_reviews(t).groupBy("film_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.sum(F.col("stars").cast("long")).alias("_stars")))


def review_summary(t: Tables) -> DataFrame:
    """Final review count and average stars per film."""
    s = _review_stats(t)
    return s.select("film_id", "reviews",
                    num.half_up_ratio(F.col("_stars"), F.col("reviews"), 1).alias("average"))


def review_list(t: Tables) -> DataFrame:
    """Final reviews with the reviewer's name."""
    people = t.attendees.select("attendee_id", "first_name", "last_name")
    r = ratings.final_reviews(t).join(people, "attendee_id")
    return r.select("review_id", "film_id", "attendee_id",
                    tx.full_name(F.col("first_name"), F.col("last_name")).alias("reviewer"),
                    "stars", "comment", "reviewed_at")


def rated_billboard(t: Tables) -> DataFrame:
    """Billboard films with review count, average and star string."""
    films = billboard_films(t).select("film_id", "title", "poster")
    r = films.join(_review_stats(t), "film_id", "left")
    avg = num.half_up_ratio(F.col("_stars"), F.col("reviews"), 1)
    return r.select("film_id", "title", "poster",
                    F.coalesce("reviews", F.lit(0)).alias("reviews"),
                    avg.alias("average"), tx.star_label(avg).alias("star_label"))


# ----------------------------------------------------------- money

def _receipts_with_tariff(t: Tables) -> DataFrame:
    tariffs = F.broadcast(t.tariffs.select("tariff_id", F.col("name").alias("tariff")))
    return t.receipts.join(tariffs, "tariff_id")


def revenue_by_type_tariff(t: Tables) -> DataFrame:
    """Units and total per sale type and tariff (folded text grouping)."""
    r = _receipts_with_tariff(t)
    g = r.groupBy(tx.folded(F.col("sale_type")).alias("_st"), tx.folded(F.col("tariff")).alias("_tn")) \
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price_paid").alias("total"))
    return g.select(F.collate("_st", "UTF8_BINARY").alias("sale_type"),
                    F.collate("_tn", "UTF8_BINARY").alias("tariff"), "units",
                    F.col("total").cast("decimal(20,2)").alias("total"))


def revenue_rollup(t: Tables) -> DataFrame:
    """Rollup of units and totals by sale type and tariff, labelled by grouping()."""
    r = _receipts_with_tariff(t).select(
        tx.folded(F.col("sale_type")).alias("_st"), tx.folded(F.col("tariff")).alias("_tn"),
        "price_paid")
    g = r.rollup("_st", "_tn").agg(
        F.count("price_paid").alias("units"), F.sum("price_paid").alias("total"),
        F.grouping("_st").alias("_g0"), F.grouping("_tn").alias("_g1"))
    sale_type = F.when(F.col("_g0") == 1, F.lit("TOTAL GENERAL")) \
        .otherwise(F.collate("_st", "UTF8_BINARY"))
    tariff = (F.when(F.col("_g0") == 1, F.lit(""))
              .when(F.col("_g1") == 1, F.lit("Subtotal"))
              .otherwise(F.collate("_tn", "UTF8_BINARY")))
    return g.select(sale_type.alias("sale_type"), tariff.alias("tariff"), "units",
                    F.col("total").cast("decimal(20,2)").alias("total"))


def sale_type_ordinal(c) -> "F.Column":
    """Declared order of sale types: Entrada (ticket) before Abono (pass)."""
    key = F.lower(F.rtrim(c))
    return F.when(key == "entrada", 1).when(key == "abono", 2).otherwise(3)


def vat_split(t: Tables) -> DataFrame:
    """Net amount and VAT of every sale total."""
    return t.receipts.select("sale_id", "total",
                             num.net_of_vat(F.col("total")).alias("subtotal"),
                             num.vat_of(F.col("total")).alias("tax"))


def ticket_price_quotes(t: Tables) -> DataFrame:
    """Quoted price of every ticket request, or why it cannot be quoted."""
    req = (t.box_office_requests.filter(F.col("kind") == "ticket")
           .select("request_id", "screening_id", "tariff_id").dropDuplicates(["request_id"]))
    s = t.screenings.select("screening_id", "base_price").withColumn("_s", F.lit(True))
    tar = F.broadcast(t.tariffs.select("tariff_id", "discount_pct").withColumn("_t", F.lit(True)))
    r = req.join(s, "screening_id", "left").join(tar, "tariff_id", "left")
    error = (F.when(F.col("_s").isNull(), "screening_not_found")
             .when(F.col("_t").isNull(), "tariff_not_found"))
    return r.select("request_id", "base_price", "discount_pct",
                    num.final_price(F.col("base_price"), F.col("discount_pct")).alias("price"),
                    error.alias("error"))


def sales_list(t: Tables) -> DataFrame:
    """Sales with buyer name, type, payment and total."""
    people = t.attendees.select("attendee_id", "first_name", "last_name")
    r = t.receipts.join(people, "attendee_id")
    return r.select("sale_id", "sold_at",
                    tx.full_name(F.col("first_name"), F.col("last_name")).alias("buyer"),
                    "sale_type", "payment_method", "payment_status", "total")


def pass_concept(name, accesses) -> "F.Column":
    """What a pass is called on a sale."""
    return F.concat(name, F.lit(" · "), accesses.cast("string"), F.lit(" accesos"))


def attendee_purchases(t: Tables) -> DataFrame:
    """Every purchase with its concept, showing, code, tariff and price."""
    r = _receipts_with_tariff(t)
    types = F.broadcast(t.pass_types.select("pass_type_id", F.col("name").alias("_pname"),
                                            "accesses").withColumn("_pt", F.lit(True)))
    shows = (t.screenings.select("screening_id", "film_id", "starts_at")
             .join(t.films.select("film_id", "title"), "film_id", "left"))
    r = r.join(types, "pass_type_id", "left").join(shows, "screening_id", "left")
    is_pass = F.col("sale_type") == "Abono"
    r = r.filter(~is_pass | F.col("_pt").isNotNull())
    concept = F.when(is_pass, pass_concept(F.col("_pname"), F.col("accesses"))) \
        .otherwise(F.col("title"))
    showing = F.when(is_pass, F.lit(None)).otherwise(F.col("starts_at"))
    return r.select("attendee_id", "sale_id", "sold_at", "sale_type", concept.alias("concept"),
                    showing.alias("showing"), F.col("line_code").alias("code"), "tariff",
                    "price_paid")


def invoice_detail(t: Tables) -> DataFrame:
    """Every invoice joined to buyer, item, film, showing, room, venue, tariff."""
    people = t.attendees.select("attendee_id", "first_name", "last_name", "email")
    tariffs = F.broadcast(t.tariffs.select("tariff_id", F.col("name").alias("tariff")))
    types = F.broadcast(t.pass_types.select("pass_type_id", F.col("name").alias("_pname"),
                                            "accesses"))
    films = t.films.select("film_id", "title", "poster", "rating", "duration_min")
    rooms = t.rooms.select("room_id", "room_name", "venue_name")
    shows = (t.screenings.select("screening_id", "film_id", "room_id", "starts_at")
             .join(films, "film_id", "left").join(rooms, "room_id", "left"))
    r = (t.receipts.filter(F.col("invoice_number").isNotNull()).join(people, "attendee_id")
         .join(tariffs, "tariff_id", "left").join(types, "pass_type_id", "left")
         .join(shows, "screening_id", "left"))
    is_pass = F.col("sale_type") == "Abono"

    def film(c):
        return F.when(is_pass, F.lit(None)).otherwise(F.col(c))

    return r.select(
        "invoice_number", "invoiced_at", F.col("invoice_subtotal").alias("subtotal"),
        F.col("invoice_tax").alias("tax"), F.col("invoice_total").alias("total"),
        "sale_id", "sale_type", "attendee_id",
        tx.full_name(F.col("first_name"), F.col("last_name")).alias("buyer"), "email",
        F.col("line_code").alias("code"),
        F.when(is_pass, pass_concept(F.col("_pname"), F.col("accesses")))
        .otherwise(F.col("title")).alias("concept"),
        film("poster").alias("poster"), film("rating").alias("rating"),
        film("duration_min").cast("smallint").alias("duration_min"),
        film("starts_at").alias("showing"), film("room_name").alias("room_name"),
        film("venue_name").alias("venue_name"), "tariff", "payment_method")


# ----------------------------------------------------------- per entity

def film_scorecard(t: Tables) -> DataFrame:
    """Per current-edition film: occupancy, public rating, jury scores, awards."""
    cur = current_edition(t).select("edition_id")
    films = t.films.join(cur, "edition_id").select("film_id", "title")
    occ = occupancy_by_film(t, films)
    rev = _review_stats(t)
    jury = _score_stats(ratings.accepted_scores(t), ["film_id"])
    awards = (t.categories.filter(F.col("winner_film_id").isNotNull())
              .groupBy(F.col("winner_film_id").alias("film_id"))
              .agg(F.count(F.lit(1)).alias("awards")))
    r = (films.join(occ, "film_id", "left").join(rev, "film_id", "left")
         .join(jury.withColumnRenamed("_sum", "_jsum"), "film_id", "left")
         .join(awards, "film_id", "left"))
    return r.select(
        "film_id", "title", F.coalesce("screenings", F.lit(0)).alias("screenings"),
        F.coalesce("attendance", F.lit(0)).alias("attendance"),
        F.when(F.col("capacity_total") > 0, F.col("occupancy_pct")).alias("occupancy_pct"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        num.half_up_ratio(F.col("_stars"), F.col("reviews"), 1).alias("avg_stars"),
        F.coalesce("votes", F.lit(0)).alias("jury_votes"),
        num.half_up_ratio(F.col("_jsum"), F.col("votes"), 2).alias("jury_average"),
        F.coalesce("awards", F.lit(0)).alias("awards"))


def attendee_activity(t: Tables) -> DataFrame:
    """Per attendee: tickets, passes, spend, codes redeemed, reviews, last buy."""
    buys = t.receipts.groupBy("attendee_id").agg(
        F.count_if(F.col("sale_type") == "Entrada").alias("tickets"),
        F.count_if(F.col("sale_type") == "Abono").alias("passes"),
        F.sum("price_paid").alias("spent"),
        F.max("sold_at").alias("last_purchase_at"))
    owners = t.receipts.select("sale_id", "attendee_id")
    codes = (t.access_codes.filter(F.col("used")).join(owners, "sale_id")
             .groupBy("attendee_id").agg(F.count(F.lit(1)).alias("codes_redeemed")))
    reviews = (ratings.final_reviews(t).groupBy("attendee_id")
               .agg(F.count(F.lit(1)).alias("reviews")))
    r = (t.attendees.select("attendee_id").join(buys, "attendee_id", "left")
         .join(codes, "attendee_id", "left").join(reviews, "attendee_id", "left"))
    return r.select("attendee_id", F.coalesce("tickets", F.lit(0)).alias("tickets"),
                    F.coalesce("passes", F.lit(0)).alias("passes"),
                    F.coalesce("spent", F.lit(0)).cast("decimal(20,2)").alias("spent"),
                    F.coalesce("codes_redeemed", F.lit(0)).alias("codes_redeemed"),
                    F.coalesce("reviews", F.lit(0)).alias("reviews"), "last_purchase_at")


def _ticket_receipts_in_editions(t: Tables) -> DataFrame:
    shows = t.screenings.select("screening_id", "film_id", "starts_at")
    films = t.films.select("film_id", "edition_id")
    eds = F.broadcast(t.editions.select("edition_id", F.col("year").alias("edition"), "starts_on"))
    return (t.receipts.filter(F.col("screening_id").isNotNull())
            .join(shows, "screening_id").join(films, "film_id").join(eds, "edition_id"))


def presale_curve(t: Tables) -> DataFrame:
    """Tickets and revenue by days before opening with the running total
    (a window over one edition's days, a small group)."""
    r = _ticket_receipts_in_editions(t).withColumn(
        "days_before", F.datediff(F.col("starts_on"), F.to_date("sold_at")).cast("int"))
    g = r.groupBy("edition", "days_before").agg(F.count(F.lit(1)).alias("tickets"),
                                                F.sum("price_paid").alias("revenue"))
    w = (Window.partitionBy("edition").orderBy(F.desc("days_before"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return g.select("edition", "days_before", "tickets",
                    F.col("revenue").cast("decimal(20,2)").alias("revenue"),
                    F.sum("tickets").over(w).alias("cumulative_tickets"))


def approx_lead_time_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate lead-time quantiles per edition (percentile_approx)."""
    r = _ticket_receipts_in_editions(t).withColumn(
        "lead_hours",
        F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("starts_at")) / F.lit(3.6e9))
    q = F.percentile_approx("lead_hours", [0.5, 0.9, 0.99], accuracy)
    g = r.groupBy("edition").agg(q.alias("_q"))
    return g.select("edition", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_distinct_buyers(t: Tables, precision: int = 14) -> DataFrame:
    """Approximate distinct ticket holders per film.

    The sketch lists the buyers of a small film one by one, which keeps it small
    and its count exact, and turns into 2^``precision`` registers beyond that.
    """
    shows = t.screenings.select("screening_id", "film_id")
    r = t.receipts.filter(F.col("screening_id").isNotNull()).join(shows, "screening_id")
    return r.groupBy("film_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("attendee_id", precision)).cast("double").alias("buyers"))


def account_email_collisions(t: Tables) -> DataFrame:
    """Accounts sharing a trimmed, lower-cased e-mail, with the kept account."""
    a = t.attendees.select("attendee_id",
                           F.lower(F.trim(F.col("email"), F.lit(" "))).alias("normalized_email"))
    g = a.groupBy("normalized_email").agg(F.min("attendee_id").alias("keeper_id"),
                                          F.count(F.lit(1)).alias("group_size"))
    return (a.join(g.filter(F.col("group_size") > 1), "normalized_email")
            .select("attendee_id", "normalized_email", "keeper_id", "group_size"))


def top_requested_screenings(t: Tables, top: int = 20) -> DataFrame:
    """Top screenings by distinct ticket and code requests; the ranked limit
    runs as a distributed top-k."""
    r = (t.box_office_requests.filter(F.col("kind").isin("ticket", "code")
                                      & F.col("screening_id").isNotNull())
         .select("request_id", "screening_id").distinct())
    g = r.groupBy("screening_id").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.orderBy(F.desc("requests"), F.asc("screening_id"))
    # the rank filter becomes a per-partition top-k before one small final sort
    return (g.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top))


def edition_summary(t: Tables, sponsorships: DataFrame | None = None) -> DataFrame:
    """Per edition: films entered and cash sponsorship collected.

    ``sponsorships`` has edition_id, kind ('Economica' cash or 'Especie' in kind)
    and amount; without it the cash column is null.
    """
    films = t.films.groupBy("edition_id").agg(F.count(F.lit(1)).alias("films_entered"))
    r = F.broadcast(t.editions).join(films, "edition_id", "left")
    if sponsorships is not None:
        cash = (sponsorships.filter(F.lower(F.rtrim("kind")) == "economica")
                .groupBy("edition_id").agg(F.sum("amount").alias("cash_sponsorship")))
        r = r.join(cash, "edition_id", "left")
    else:
        r = r.withColumn("cash_sponsorship", F.lit(None).cast("decimal(20,2)"))
    return r.select("edition_id", F.col("year").alias("edition"), "name",
                    F.coalesce("films_entered", F.lit(0)).alias("films_entered"),
                    F.col("cash_sponsorship").cast("decimal(20,2)").alias("cash_sponsorship"))


def pass_usage(t: Tables) -> DataFrame:
    """Per pass sale: pass type, accesses granted, codes issued, codes used,
    remaining codes and the first and last use.  Passes whose sale names no
    existing pass type keep null type fields."""
    passes = t.receipts.filter(F.col("pass_type_id").isNotNull()).select(
        "sale_id", "attendee_id", "pass_type_id", "pass_status", "sold_at")
    types = F.broadcast(t.pass_types.select("pass_type_id", F.col("name").alias("pass_type"),
                                            "accesses"))
    codes = t.access_codes.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("codes_issued"),
        F.count_if(F.col("used")).alias("codes_used"),
        F.min(F.when(F.col("used"), F.col("used_at"))).alias("first_use"),
        F.max(F.when(F.col("used"), F.col("used_at"))).alias("last_use"))
    r = passes.join(types, "pass_type_id", "left").join(codes, "sale_id", "left")
    issued = F.coalesce("codes_issued", F.lit(0))
    used = F.coalesce("codes_used", F.lit(0))
    return r.select("sale_id", "attendee_id", "pass_type_id", "pass_type", "pass_status",
                    "sold_at", "accesses", issued.alias("codes_issued"), used.alias("codes_used"),
                    (issued - used).alias("codes_left"), "first_use", "last_use")


# ----------------------------------------------------------- display orders

def display_order(name: str) -> list:
    """The sort keys with which a report is shown; together they leave no ties.  Rows
    themselves are unordered."""
    def up(*names):
        return [F.col(c).asc_nulls_last() for c in names]

    def down(*names):
        return [F.col(c).desc_nulls_last() for c in names]

    if name == "revenue_rollup":
        # sale types in declared order (tickets first), details by total
        # descending, each subtotal after its details, grand total last
        return [(F.col("sale_type") == "TOTAL GENERAL").cast("int"), sale_type_ordinal(F.col("sale_type")), F.col("sale_type"),
                (F.col("tariff") == "Subtotal").cast("int"), F.desc("total"), F.col("tariff")]
    return {
        "occupancy_ranking": down("attendance", "occupancy_pct") + up("film_id"),
        "award_minutes": down("edition") + [tx.folded(F.col("category")).asc_nulls_last()] + up("category_id"),
        "category_standings": up("category", "position", "title", "film_id"),
        "jury_score_log": down("scored_at", "evaluation_id"),
        "review_list": down("reviewed_at", "review_id"),
        "attendee_purchases": up("attendee_id") + down("sold_at", "sale_id"),
        "sales_list": down("sold_at", "sale_id"),
        "screening_occupancy": up("starts_at", "screening_id"),
        "top_requested_screenings": up("rank"),
    }[name]


def in_display_order(name: str, df: DataFrame) -> DataFrame:
    """Sort a report for display (a final sort, applied at the sink)."""
    return df.orderBy(*display_order(name))


# ----------------------------------------------------------- per-person views

def purchases_of(t: Tables, attendee_id: int) -> DataFrame:
    """One attendee's purchases, newest first (the filter reaches the scan)."""
    return attendee_purchases(t).filter(F.col("attendee_id") == attendee_id) \
        .orderBy(F.desc("sold_at"), F.desc("sale_id"))


def film_reviews_for(t: Tables, film_id: int, viewer_id: int | None = None) -> DataFrame:
    """Reviews of one film, newest first, with ``own`` marking the viewer's."""
    r = review_list(t).filter(F.col("film_id") == film_id)
    own = F.lit(False) if viewer_id is None else (F.col("attendee_id") == viewer_id)
    return r.withColumn("own", own).orderBy(F.desc("reviewed_at"), F.desc("review_id"))


def visible_invoices(t: Tables, viewer_id: int | None, is_admin: bool) -> DataFrame:
    """Invoice detail rows a viewer may see: all for an administrator, only
    their own otherwise."""
    rows = invoice_detail(t)
    if is_admin:
        return rows
    return rows.filter(F.col("attendee_id") == F.lit(viewer_id))


# ----------------------------------------------------------- follow-up reports

def jury_progress(t: Tables) -> DataFrame:
    """Per current-edition category and competing film: jurors of the
    category and how many of them have an accepted score for the film."""
    comp = category_competitors(t)
    jurors = current_category_rows(t).select(
        "category_id", F.size(F.array_distinct(F.filter("juror_ids", lambda j: j.isNotNull())))
        .alias("jurors"))
    scored = (ratings.accepted_scores(t).groupBy("category_id", "film_id")
              .agg(F.count_distinct("juror_id").alias("scored")))
    r = comp.join(jurors, "category_id").join(scored, ["category_id", "film_id"], "left")
    return r.select("category_id", "film_id", "title", "jurors",
                    F.coalesce("scored", F.lit(0)).alias("scored"),
                    (F.col("jurors") - F.coalesce("scored", F.lit(0))).alias("missing"))


def also_watched(t: Tables, top: int = 5) -> DataFrame:
    """Per film, the ``top`` other films that most of its audience has tickets for.

    Pairs are counted per attendee, whose number of films is small.
    """
    seen = (t.receipts.join(t.screenings.select("screening_id", "film_id"), "screening_id")
            .select("attendee_id", "film_id").distinct())
    other = seen.select("attendee_id", F.col("film_id").alias("other_film_id"))
    pairs = (seen.join(other, "attendee_id").filter("film_id != other_film_id")
             .groupBy("film_id", "other_film_id").agg(F.count(F.lit(1)).alias("shared")))
    order = Window.partitionBy("film_id").orderBy(F.desc("shared"), "other_film_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def attendance_facts(t: Tables) -> DataFrame:
    """One row per seat taken, by ticket or pass code, with where, when and who."""
    tickets = t.receipts.select(F.lit("ticket").alias("source"), F.col("sale_id").alias("source_id"), "screening_id",
                                "attendee_id", "price_paid")
    buyers = t.receipts.select("sale_id", "attendee_id")
    codes = (t.access_codes.filter("used").join(buyers, "sale_id", "left")
             .select(F.lit("code").alias("source"), F.col("code_id").alias("source_id"), "screening_id", "attendee_id",
                     F.lit(None).cast("decimal(10,2)").alias("price_paid")))
    return (tickets.unionByName(codes)
            .join(t.screenings.select("screening_id", "film_id", "room_id", F.to_date("starts_at").alias("day")), "screening_id")
            .join(t.films.select("film_id", "edition_id"), "film_id", "left")
            .join(t.rooms.select("room_id", "venue_id"), "room_id", "left")
            .select("source", "source_id", "screening_id", "film_id", "edition_id", "room_id", "venue_id", "day",
                    "attendee_id", "price_paid"))
