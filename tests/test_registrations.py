"""Registrations served one by one, missing values and the SQL price function."""

import hashlib
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest
from festival_data import duck
from pyspark.errors import PySparkException

from marquee import jobs
from marquee.operators import audits
from marquee.plans import catalog
from marquee.sources.tables import Tables


def table(folder, sql):
    return duck(folder).execute(sql).fetchall()


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_event_registrations(spark, folder):
    people = {r[0] for r in table(folder, "SELECT attendee_id FROM attendees")}
    events = {r[0]: list(r[1:]) for r in table(folder, "SELECT event_id, seats_left, fee FROM festival_events")}
    tariffs = dict(table(folder, "SELECT tariff_id, discount_pct FROM tariffs"))
    sale = table(folder, "SELECT max(sale_id) FROM receipts")[0][0]
    expected = {}
    for i, who, event, tariff in table(folder, """SELECT DISTINCT request_id, attendee_id, event_id, tariff_id
            FROM registration_requests WHERE kind = 'event' ORDER BY request_id"""):
        reason = ("attendee_not_found" if who not in people else "event_not_found" if event not in events
                  else "sold_out" if events[event][0] <= 0 else "tariff_not_found" if tariff not in tariffs else None)
        price = code = None
        if not reason:
            events[event][0] -= 1
            sale += 1
            price = (events[event][1] * (1 - tariffs[tariff] / Decimal(100))).quantize(Decimal("0.01"), ROUND_HALF_UP)
            code = f"EVT-{sale:08d}"
        expected[i] = (event, "rejected" if reason else "accepted", reason, price, None if reason else sale, code)
    got = {r[0]: tuple(r)[1:] for r in jobs.event_registrations(spark, folder).collect()}
    assert got == expected


def test_signup_outcomes(spark, folder):
    def key(text):
        return "".join(c for c in unicodedata.normalize("NFD", text.strip(" ").lower()) if not unicodedata.combining(c))

    emails, names = set(), set()
    last = 0
    for i, email, name in table(folder, "SELECT attendee_id, email, username FROM attendees"):
        last = max(last, i or 0)
        emails |= {key(email)} if email is not None else set()
        names |= {key(name)} if name is not None else set()
    expected = {}
    for i, *row in table(folder, """SELECT DISTINCT request_id, first_name, last_name, email, username, password, phone
            FROM registration_requests WHERE kind = 'account' ORDER BY request_id"""):
        first, family, email, name, password, phone = (c or "" for c in row)
        reason = ("password_too_short" if len(password.strip(" ")) < 6 else "username_too_short" if len(name.strip(" ")) < 3
                  else "email_taken" if key(email) in emails else "username_taken" if key(name) in names else None)
        if reason:
            expected[i] = ("rejected", reason, *[None] * 6)
            continue
        emails.add(key(email))
        names.add(key(name))
        last += 1
        expected[i] = ("accepted", None, last, f"{first.strip(' ')} {family.strip(' ')}", email.strip(" ").lower(),
                       name.strip(" "), phone.strip(" ") or None, hashlib.sha256(password.encode()).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in jobs.signup_outcomes(spark, folder).collect()}
    assert got == expected


def test_missing_values(spark, folder):
    got = {(r[0], r[1]): r[2] for r in jobs.dq_missing_values(spark, folder).collect()}
    for (name, column), missing in got.items():
        need = "TRUE"
        for group in audits.TOGETHER.get(name, []):
            if column in group:
                need = " OR ".join(f"{c} IS NOT NULL" for c in group if c != column)
        if column == "pass_status":
            need = "lower(rtrim(sale_type)) = 'abono'"
        assert missing == table(folder, f"SELECT count(*) FROM {name} WHERE {column} IS NULL AND ({need})")[0][0]
    assert ("screenings", "seats_left") not in got and len(got) == sum(
        len(Tables(spark, folder).get(t).columns) - len(audits.OPTIONAL.get(t, [])) for t in audits.STORED)


def test_price_function_in_sql(spark, sf001):
    t = Tables(spark, sf001)
    catalog.register_price_function(t)
    half = t.tariffs.filter("discount_pct = 12.50").first()["tariff_id"]
    assert spark.sql(f"SELECT final_price(35.00, {half})").first()[0] == Decimal("30.63")
    with pytest.raises(PySparkException, match="unknown tariff"):
        spark.sql("SELECT final_price(35.00, 99999)").collect()
