"""One function per named job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the festival tables as ``<name>.parquet``.
Every job reads whole tables and returns an unordered DataFrame; nothing is
collected.  Jobs with parameters take them as keyword arguments with the
defaults a client would use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from marquee import session
from marquee.operators import admission, audits, ratings
from marquee.plans import accounts, box_office, catalog, commands, people, references, reports, schedule, views
from marquee.sources import ingest
from marquee.streaming import sources
from marquee.sources.tables import Tables

def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ------------------------------------------------------------------ audits

def dq_check_violations(spark, data_dir):
    """Rows breaking each row rule of the stored tables (a null rule passes), one row per rule."""
    return audits.check_violations(_t(spark, data_dir))


def dq_duplicate_keys(spark, data_dir):
    """Key and unique-column values held by more than one row; text compared ignoring case,
    accents and trailing blanks."""
    return audits.duplicate_keys(_t(spark, data_dir))


def dq_orphans(spark, data_dir):
    """References to missing parent rows, one count per relation, plus winners that do not
    compete in their category."""
    return audits.orphans(_t(spark, data_dir))


def dq_request_fields(spark, data_dir):
    """Box-office requests missing a field their kind needs, per kind and field."""
    return audits.request_fields(_t(spark, data_dir))


def dq_enum_domains(spark, data_dir):
    """Values outside the allowed labels of each enumerated column."""
    return audits.enum_domains(_t(spark, data_dir))


def dq_sale_reconciliation(spark, data_dir):
    """Sales whose payment, invoice or line price does not match the sale total, one row per
    issue."""
    return audits.sale_reconciliation(_t(spark, data_dir))


def dq_seat_reconciliation(spark, data_dir):
    """Screenings whose stored seat counter differs from capacity minus tickets and redeemed
    codes."""
    return audits.seat_reconciliation(_t(spark, data_dir))


def dq_code_lifecycle(spark, data_dir):
    """Access codes with an inconsistent use record and passes with more codes than their type
    grants."""
    return audits.code_lifecycle(_t(spark, data_dir))


def dq_invoice_arithmetic(spark, data_dir):
    """Invoices whose parts do not add up or whose net amount is not total / 1.19."""
    return audits.invoice_arithmetic(_t(spark, data_dir))


def dq_screening_dates(spark, data_dir):
    """Screenings scheduled outside their film's edition dates."""
    return audits.screening_dates(_t(spark, data_dir))


def ingest_festival_tables(spark, data_dir, out_dir: str | None = None):
    """Validate every table, write kept and quarantined rows under ``out_dir``
    (a new folder under the shared checkpoint dir by default), return counts."""
    out_dir = out_dir or session.scratch_path(spark, "ingest")
    return ingest.ingest_festival_tables(_t(spark, data_dir), out_dir)


# ------------------------------------------------------------------ box office

def _decision(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols)


def admit_tickets(spark, data_dir):
    """Ticket requests decided first come, first served per screening: status, reason, price
    paid."""
    return _decision(admission.admit_tickets(_t(spark, data_dir)),
                     "request_id", "status", "reason", "price_paid")


def issue_ticket_documents(spark, data_dir):
    """Sale, cash payment, ENT- ticket and VAT invoice for each accepted ticket, sale ids in
    request order."""
    return box_office.issue_ticket_documents(_t(spark, data_dir))


def seats_after_admission(spark, data_dir):
    """Each screening's seat counter before and after the accepted tickets of the batch."""
    return box_office.seats_after_admission(_t(spark, data_dir))


def sell_passes(spark, data_dir):
    """Pass requests decided in order: status, reason, price after the tariff, codes granted."""
    return _decision(admission.sell_passes(_t(spark, data_dir)),
                     "request_id", "status", "reason", "price_paid", "codes_granted")


def issue_pass_codes(spark, data_dir):
    """ABO- pass code and numbered ACC- access codes of every accepted pass."""
    return box_office.issue_pass_codes(_t(spark, data_dir))


def redeem_codes(spark, data_dir):
    """Pass-code redemptions decided in request order: each code once, seats limited per
    screening."""
    return _decision(admission.redeem_codes(_t(spark, data_dir)),
                     "request_id", "status", "reason", "code_id")


def replay_box_office(spark, data_dir):
    """Ticket purchases and code redemptions replayed together over one seat ledger per
    screening."""
    return _decision(admission.replay_box_office(_t(spark, data_dir)),
                     "request_id", "kind", "status", "reason")


def occupancy_after_replay(spark, data_dir):
    """Seats and occupancy of every screening after the replayed request log."""
    return box_office.occupancy_after_replay(_t(spark, data_dir))


def rejection_summary(spark, data_dir):
    """Replayed ticket and code requests counted by kind and outcome (accepted or rejection
    reason)."""
    return box_office.rejection_summary(_t(spark, data_dir))


def sold_out_waitlist(spark, data_dir):
    """Ticket requests turned away as sold out, numbered per screening in arrival order."""
    return box_office.sold_out_waitlist(_t(spark, data_dir))


def screening_demand(spark, data_dir):
    """Per screening: requests received, accepted and turned away for lack of seats, against
    seats at start."""
    return box_office.screening_demand(_t(spark, data_dir))


def ticket_price_quotes(spark, data_dir):
    """Final price of every ticket request from the screening price and tariff discount."""
    return reports.ticket_price_quotes(_t(spark, data_dir))


def top_requested_screenings(spark, data_dir):
    """The twenty screenings with the most ticket and code requests."""
    return reports.top_requested_screenings(_t(spark, data_dir))


# ------------------------------------------------------------------ schedule

def schedule_conflicts(spark, data_dir):
    """Pairs of screenings of one room whose occupancy (film plus cleaning) overlaps."""
    return schedule.schedule_conflicts(_t(spark, data_dir))


def schedule_screenings(spark, data_dir):
    """Conflict-free schedule admitted in screening id order, with reasons for the rejected ones."""
    return schedule.schedule_screenings(_t(spark, data_dir)).select(
        "screening_id", "status", "reason", "free_at")


def screening_agenda(spark, data_dir):
    """Agenda of screenings with film, room, venue, end and room-free times and attendance."""
    return catalog.screening_agenda(_t(spark, data_dir))


def screening_labels(spark, data_dir):
    """Display labels per screening: duration, start, price in bolivianos, availability band."""
    return catalog.screening_labels(_t(spark, data_dir))


def screening_occupancy(spark, data_dir):
    """Occupancy of each screening from its seat counter, with a percent label."""
    return reports.screening_occupancy(_t(spark, data_dir))


def venue_daily_load(spark, data_dir):
    """Per venue and day: screenings, seats offered and taken, occupancy."""
    return reports.venue_daily_load(_t(spark, data_dir))


# ------------------------------------------------------------------ catalogue

def billboard(spark, data_dir):
    """Showable films of the current edition with a sorted genre list."""
    return catalog.billboard(_t(spark, data_dir))


def room_list(spark, data_dir):
    """Rooms with venue and capacity."""
    return catalog.room_list(_t(spark, data_dir))


def tariff_list(spark, data_dir):
    """Tariffs with discount and purchase label."""
    return catalog.tariff_list(_t(spark, data_dir))


def pass_type_list(spark, data_dir):
    """Pass types with price and accesses."""
    return catalog.pass_type_list(_t(spark, data_dir))


def attendee_accreditation(spark, data_dir):
    """Attendees with full name, e-mail and current-edition accreditation or general public."""
    return catalog.attendee_accreditation(_t(spark, data_dir))


def current_categories(spark, data_dir):
    """Competition categories of the current edition."""
    return catalog.current_categories(_t(spark, data_dir))


def category_competitors(spark, data_dir):
    """Films competing in each current-edition category."""
    return catalog.category_competitors(_t(spark, data_dir))


def category_jurors(spark, data_dir):
    """Jurors of each current-edition category."""
    return catalog.category_jurors(_t(spark, data_dir))


def category_feed(spark, data_dir):
    """Per current-edition category, JSON arrays of competing films and jurors for the scoring
    form."""
    return catalog.category_feed(_t(spark, data_dir))


def film_timetable(spark, data_dir, as_of: _dt.date | str | None = None):
    """Screenings of billboard films by day with Spanish labels, places and
    availability; ``as_of`` is "today" (default: the current edition's
    opening day)."""
    t = _t(spark, data_dir)
    return catalog.film_timetable(t, as_of or _opening_day(t))


def nested_timetable(spark, data_dir, as_of: _dt.date | str | None = None):
    """One row per billboard film with its days, venues, rooms and showings nested in
    each other; ``as_of`` as in ``film_timetable``."""
    t = _t(spark, data_dir)
    return catalog.nested_timetable(t, as_of or _opening_day(t))


def _opening_day(t) -> _dt.date:
    """The day a festival report takes as "today" unless told otherwise."""
    return catalog.current_edition(t).first()["starts_on"]


def promoted_films(spark, data_dir, banners: dict[str, str] | None = None):
    """Billboard films whose poster has a banner in the poster-to-banner map (default: the galas')."""
    t = _t(spark, data_dir)
    known = spark.createDataFrame(list(banners.items()), "poster string, banner string") if banners else catalog.gala_banners(t)
    return catalog.promoted_films(t, known)


def read_published_view(spark, data_dir, name: str = "billboard"):
    """A published view by whitelisted name (default: the billboard)."""
    return views.read_published_view(_t(spark, data_dir), name)


def report_by_kind(spark, data_dir, kind: str = "ranking"):
    """The report chosen by kind word: ranking, acta (award minutes) or financiero (revenue)."""
    return views.report_by_kind(_t(spark, data_dir), kind)


# ------------------------------------------------------------------ ratings

def record_jury_scores(spark, data_dir):
    """Jury score requests decided in order; the first valid score per juror, film and category
    wins."""
    return ratings.jury_score_decisions(_t(spark, data_dir)).select(
        "request_id", "status", "reason", "category_id", "film_id", "juror_id", "score",
        "comment")


def upsert_reviews(spark, data_dir):
    """One review per attendee and film: latest valid stars and comment, first review id kept."""
    return ratings.upsert_reviews(_t(spark, data_dir))


def review_outcomes(spark, data_dir):
    """Per public review request: rejected, inserted or updated, with the reply message."""
    return ratings.review_outcomes(_t(spark, data_dir))


def review_summary(spark, data_dir):
    """Per film, number of final reviews and average stars."""
    return reports.review_summary(_t(spark, data_dir))


def review_list(spark, data_dir):
    """Final reviews with reviewer names, for the film page."""
    return reports.review_list(_t(spark, data_dir))


def rated_billboard(spark, data_dir):
    """Billboard films with public rating and star string; films without reviews kept."""
    return reports.rated_billboard(_t(spark, data_dir))


def award_minutes(spark, data_dir):
    """Each category's winning film with the jury's average score and votes for it."""
    return reports.award_minutes(_t(spark, data_dir))


def category_standings(spark, data_dir):
    """Current-edition standings: jury average, votes and rank per film and category."""
    return reports.category_standings(_t(spark, data_dir))


def jury_score_log(spark, data_dir):
    """Accepted jury scores of the current edition with category, film and juror."""
    return reports.jury_score_log(_t(spark, data_dir))


# ------------------------------------------------------------------ money and people

def occupancy_ranking(spark, data_dir):
    """Films of the current edition ranked by attendance (tickets plus redeemed codes) and room
    occupancy."""
    return reports.occupancy_ranking(_t(spark, data_dir))


def revenue_by_type_tariff(spark, data_dir):
    """Units and money per sale type and tariff."""
    return reports.revenue_by_type_tariff(_t(spark, data_dir))


def revenue_rollup(spark, data_dir):
    """Revenue per sale type and tariff with subtotals per sale type and a grand total."""
    return reports.revenue_rollup(_t(spark, data_dir))


def sales_list(spark, data_dir):
    """Sales with buyer, sale type, payment method and status, and total."""
    return reports.sales_list(_t(spark, data_dir))


def attendee_purchases(spark, data_dir):
    """Every purchase with its concept (film and showing, or pass type), code, tariff and price."""
    return reports.attendee_purchases(_t(spark, data_dir))


def invoice_detail(spark, data_dir):
    """Full detail of every invoice: amounts, buyer, item, film, showing, room, venue, tariff,
    payment."""
    return reports.invoice_detail(_t(spark, data_dir))


def vat_split(spark, data_dir):
    """Every sale total split into net amount and the 19 % VAT it includes."""
    return reports.vat_split(_t(spark, data_dir))


def edition_summary(spark, data_dir):
    """Per edition: films entered and cash sponsorship collected."""
    t = _t(spark, data_dir)
    return reports.edition_summary(t, t.sponsorships)


def film_scorecard(spark, data_dir):
    """Per current-edition film: screenings, attendance, occupancy, public rating, jury scores,
    awards."""
    return reports.film_scorecard(_t(spark, data_dir))


def attendee_activity(spark, data_dir):
    """Per attendee: tickets, passes, money spent, codes redeemed, reviews, last purchase."""
    return reports.attendee_activity(_t(spark, data_dir))


def presale_curve(spark, data_dir):
    """Tickets and revenue per edition by days before opening, with the running total."""
    return reports.presale_curve(_t(spark, data_dir))


def account_email_collisions(spark, data_dir):
    """Accounts whose e-mails collide once trimmed and lower-cased, with the account kept."""
    return reports.account_email_collisions(_t(spark, data_dir))


def approx_distinct_buyers(spark, data_dir):
    """Estimated distinct ticket holders per film (HyperLogLog, about 1 % error)."""
    return reports.approx_distinct_buyers(_t(spark, data_dir))


def approx_lead_time_quantiles(spark, data_dir):
    """Estimated median, 90th and 99th percentile hours from purchase to screening per edition."""
    return reports.approx_lead_time_quantiles(_t(spark, data_dir))


def pass_usage(spark, data_dir):
    """Per pass sale: accesses granted, codes issued and used, codes left, first and last use."""
    return reports.pass_usage(_t(spark, data_dir))


# ------------------------------------------------------------------ streaming
# Each job streams the request table of ``data_dir`` to its end (available-now
# trigger) and returns the final result.  ``out_dir`` holds the sink and the
# stream checkpoint; by default a new folder under the shared checkpoint dir.

def _out(spark, out_dir, label):
    return out_dir or session.scratch_path(spark, label)


def stream_ticket_admission(spark, data_dir, out_dir: str | None = None):
    """Ticket admission as a stream with seats per screening kept as state; equals the batch
    result."""
    from marquee.streaming import tickets as st
    return st.stream_ticket_admission(
        spark, data_dir, sources.table_glob(data_dir, "box_office_requests"),
        _out(spark, out_dir, "stream-tickets"))


def stream_box_office_replay(spark, data_dir, out_dir: str | None = None):
    """Tickets and redemptions as a stream over one shared seat ledger; equals the batch replay."""
    from marquee.streaming import admission as st
    return st.stream_box_office_replay(
        spark, data_dir, sources.table_glob(data_dir, "box_office_requests"),
        _out(spark, out_dir, "stream-replay"))


def stream_review_upsert(spark, data_dir, out_dir: str | None = None):
    """Reviews merged continuously into the reviews table; equals the batch merge."""
    from marquee.streaming import ratings as st
    return st.stream_review_upsert(
        spark, data_dir, sources.table_glob(data_dir, "rating_requests"),
        _out(spark, out_dir, "stream-reviews"))


def stream_jury_scores(spark, data_dir, out_dir: str | None = None):
    """Jury scores recorded continuously, first valid score per key wins; equals the batch
    result."""
    from marquee.streaming import ratings as st
    return st.stream_jury_scores(
        spark, data_dir, sources.table_glob(data_dir, "rating_requests"),
        _out(spark, out_dir, "stream-jury"))


def stream_request_counts(spark, data_dir, out_dir: str | None = None):
    """Requests per kind and day, counted continuously and corrected when late rows arrive."""
    from marquee.streaming import counts as st
    return st.stream_request_counts(
        spark, sources.table_glob(data_dir, "box_office_requests"),
        _out(spark, out_dir, "stream-counts"))


def jury_progress(spark, data_dir):
    """Per current-edition category and competing film: jurors, jurors who
    scored it, and jurors still missing."""
    return reports.jury_progress(_t(spark, data_dir))


def waitlist_conversion(spark, data_dir):
    """Per screening: attendees turned away as sold out and how many later got
    a ticket for another screening of the same film."""
    return box_office.waitlist_conversion(_t(spark, data_dir))


def dq_missing_values(spark, data_dir):
    """Missing values per column that must be filled, always or together with its group."""
    return audits.missing_values(_t(spark, data_dir))


def dq_sale_lines(spark, data_dir):
    """Sales whose line names nothing, several things, or one of the wrong kind."""
    return audits.sale_lines(_t(spark, data_dir))


def price_list(spark, data_dir):
    """The current edition's screenings and all pass types at every tariff."""
    return catalog.price_list(_t(spark, data_dir))


def also_watched(spark, data_dir):
    """The five other films that most of each film's audience has tickets for."""
    return reports.also_watched(_t(spark, data_dir))


def attendance_facts(spark, data_dir):
    """One row per seat taken, for analysis by film, room, day and attendee."""
    return reports.attendance_facts(_t(spark, data_dir))


def event_registrations(spark, data_dir):
    """Registrations to events in request order: seats per event, price by tariff, ticket code."""
    return box_office.event_registrations(_t(spark, data_dir))


def signup_outcomes(spark, data_dir):
    """Sign-up requests accepted or turned away, with the accounts that come of them."""
    return box_office.signup_outcomes(_t(spark, data_dir))


def merge_attendee_accounts(spark, data_dir):
    """One row per person of the attendee accounts that share an e-mail."""
    return accounts.merged_attendees(_t(spark, data_dir))


def reschedule_outcomes(spark, data_dir):
    """Changes to stored screenings accepted or rejected in order, with the place each leaves."""
    return schedule.reschedule_outcomes(_t(spark, data_dir))


def box_office_ledger(spark, data_dir, out_dir: str | None = None, batches: int = 2):
    """The whole request log served in successive batches over one store of sales, seats and
    codes; one decision per request."""
    return commands.serve_in_batches(_t(spark, data_dir), _out(spark, out_dir, "box-office"), batches)


def dq_side_tables(spark, data_dir):
    """Events, sponsorships, registrations and schedule changes that break a rule or name
    something that does not exist."""
    return audits.side_tables(_t(spark, data_dir))


def consistent_tables(spark, data_dir, out_dir: str | None = None):
    """Rows dropped, with all that hangs on them, so that the tables fit a relational schema."""
    return references.consistent_tables(_t(spark, data_dir), _out(spark, out_dir, "consistent"))


def withdraw_films(spark, data_dir, out_dir: str | None = None):
    """Screenings cancelled, tickets refunded and codes released for films that may not be shown."""
    return references.withdraw_films(_t(spark, data_dir), _out(spark, out_dir, "withdrawn"))


def account_exports(spark, data_dir):
    """One document per attendee with their purchases, pass codes and reviews."""
    return people.account_exports(_t(spark, data_dir))


def attendee_agendas(spark, data_dir):
    """Each attendee's showings and events, with a warning where two clash."""
    return people.attendee_agendas(_t(spark, data_dir))


def publish_reports(spark, data_dir, out_dir: str | None = None):
    """Sales, ranking, award minutes and revenue written in display order; one row per line."""
    return commands.publish_reports(_t(spark, data_dir), _out(spark, out_dir, "reports"))


def repair_schedule(spark, data_dir, out_dir: str | None = None):
    """The schedule with screenings whose room is busy moved to the earliest free place."""
    return commands.repair_schedule(_t(spark, data_dir), _out(spark, out_dir, "schedule"))


def stream_film_ranking(spark, data_dir, out_dir: str | None = None):
    """The occupancy ranking kept up to date while seats are sold and screenings moved."""
    from marquee.streaming import ranking as st
    return st.stream_film_ranking(spark, data_dir, {name: sources.table_glob(data_dir, name) for name in st.TABLES},
                                  _out(spark, out_dir, "stream-ranking"))
