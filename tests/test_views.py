"""Published views, report dispatch, SQL access and per-person filters."""

import pytest
from pyspark.sql import functions as F

from festival_data import make_tables, ts
from marquee.plans import reports, views
from marquee.sources import sinks
from marquee.sources.tables import Tables


def test_unknown_view_and_kind_fail(spark, sf001):
    t = Tables(spark, sf001)
    with pytest.raises(ValueError):
        views.read_published_view(t, "passwords")
    with pytest.raises(ValueError):
        views.report_by_kind(t, "ventas")
    assert views.report_by_kind(t, "  ACTA ").columns == reports.award_minutes(t).columns


def test_sql_over_registered_views(spark, sf001):
    t = Tables(spark, sf001)
    names = views.register_views(t)
    assert "billboard" in names and "films" in names
    n = spark.sql("SELECT count(*) AS n FROM billboard b JOIN films f USING (film_id)").first().n
    assert n == reports.billboard_films(t).count()


def test_person_views(spark, sf001):
    t = Tables(spark, sf001)
    someone = t.receipts.select("attendee_id").first().attendee_id
    mine = reports.purchases_of(t, someone).collect()
    assert mine and all(r.attendee_id == someone for r in mine)
    assert [r.sold_at for r in mine] == sorted((r.sold_at for r in mine), reverse=True)
    own = reports.visible_invoices(t, someone, is_admin=False)
    assert own.filter(F.col("attendee_id") != someone).count() == 0
    assert reports.visible_invoices(t, None, is_admin=True).count() == reports.invoice_detail(t).count()
    film = reports.review_list(t).first().film_id
    rows = reports.film_reviews_for(t, film, viewer_id=reports.review_list(t).first().attendee_id)
    assert rows.filter("own").count() >= 1


def test_cascade_delete_and_insert_ignore(spark):
    t = make_tables(spark, films=[
        (1, 8, "F", 2025, 90, "Chile", None, "TP", "Digital", "Premiada", None, [], []),
        (2, 8, "G", 2025, 90, "Chile", None, "TP", "Digital", "Premiada", None, [], [])])
    screenings = spark.createDataFrame(
        [(1, 1, 1, ts("2026-06-10 10:00")), (2, 2, 1, ts("2026-06-10 10:00"))],
        "screening_id long, film_id long, room_id long, starts_at timestamp_ntz")
    left = sinks.cascade_delete(screenings, t.films.filter("film_id = 1"), "film_id")
    assert [r.screening_id for r in left.collect()] == [2]
    new = spark.createDataFrame([(1, 10), (1, 11), (3, 12), (2, 13), (2, 9)], "k long, o long")
    old = spark.createDataFrame([(1,)], "k long")
    kept = sorted(tuple(r) for r in sinks.insert_ignore(new, old, ["k"], order="o").collect())
    assert kept == [(2, 9), (3, 12)]
