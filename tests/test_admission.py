"""Box-office admission equals serving the requests one by one."""

import pytest
from pyspark.sql import functions as F

from festival_data import dec, load_box_office, make_tables, ts
from marquee.operators import admission as adm
from sequential import replay


def _reasons(df):
    return {r.request_id: r.reason for r in df.select("request_id", "reason").collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("kinds", [("ticket",), ("code",), ("ticket", "code")])
def test_matches_one_by_one_replay(spark, folder, kinds, sf001, odd_dir):
    from marquee.sources.tables import Tables
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    reqs, scr, rooms, att, tar, codes = load_box_office(data_dir)
    expected = replay(reqs, scr, rooms, att, tar, codes, kinds)
    t = Tables(spark, data_dir)
    if kinds == ("ticket",):
        got = _reasons(adm.admit_tickets(t))
    elif kinds == ("code",):
        got = _reasons(adm.redeem_codes(t))
    else:
        got = _reasons(adm.replay_box_office(t))
    assert got == expected


def _small_festival(spark, requests):
    # names, e-mails and access codes are made up for the test
    return make_tables(
        spark,
        rooms=[(1, 1, "V", "addr", "city", "Sala A", 2), (2, 1, "V", "addr", "city", "Sala B", 0)],
        screenings=[
            (10, 1, 1, ts("2026-06-10 18:00"), dec("30.00"), False, None),  # 2 seats from the room
            (11, 1, 1, ts("2026-06-11 18:00"), dec("35.00"), False, 1),
            (12, 1, 2, ts("2026-06-12 18:00"), dec("10.00"), False, None),  # capacity 0
            (13, 1, 99, ts("2026-06-13 18:00"), dec("10.00"), False, None),  # no room: no limit
            (14, 1, 1, ts("2026-06-14 18:00"), dec("10.00"), False, -3),  # negative counter
        ],
        attendees=[(1, "Ana", "Paz", "a@x", None, None, None, None, None, ts("2026-01-01 00:00")),
                   (2, "Luis", "Rojas", "l@x", None, None, None, None, None, ts("2026-01-01 00:00"))],
        tariffs=[(1, "General", dec("0.00")), (6, "Cine Club", dec("12.50"))],
        access_codes=[(100, 900, "ACC-0900-001", False, None, None),
                      (101, 900, "ACC-0900-002", True, 11, ts("2026-06-11 18:00")),
                      (102, 900, "ACC-0900-003", False, None, None)],
        box_office_requests=requests)


def _req(rid, kind, attendee=None, screening=None, tariff=None, code=None):
    return (rid, ts("2026-06-01 10:00"), kind, attendee, screening, tariff, None, None, code)


def test_small_ledger_with_odd_rows(spark):
    requests = [
        _req(1, "ticket", 1, 10, 6),           # accepted: 35 * 0.875 -> 26.25? base 30 -> 26.25
        _req(1, "ticket", 1, 10, 6),           # an identical copy counts once
        _req(2, "code", screening=10, code="acc-0900-001  "),  # case and trailing blanks ignored
        _req(3, "ticket", 2, 10, 1),           # screening 10 is full now
        _req(4, "ticket", 2, 10, 77),          # full wins over the unknown tariff
        _req(5, "code", screening=11, code="ACC-0900-001"),   # already redeemed by request 2
        _req(6, "code", screening=11, code=" ACC-0900-003"),  # leading blank counts
        _req(7, "code", screening=11, code="ACC-0900-002"),   # stored as used
        _req(8, "code", screening=12, code="ACC-0900-003"),   # capacity 0: sold out ...
        _req(9, "code", screening=11, code="ACC-0900-003"),   # ... so the code is still free
        _req(10, "ticket", 1, 11, 1),          # the one seat went to request 9
        _req(11, "ticket", 1, 13, 1),          # no room and no counter: no limit
        _req(12, "ticket", 1, 14, 1),          # negative counter: sold out
        _req(13, "ticket", 3, 10, 1),          # unknown attendee
        _req(14, "ticket", None, 10, 1),       # null attendee
        _req(15, "code", screening=None, code="nope"),
        _req(16, "code", screening=None, code=None),
        _req(17, "ticket", 1, 55, 1),          # unknown screening
        _req(18, "pass", 1, None, 1),          # other kinds are ignored
    ]
    t = _small_festival(spark, requests)
    got = _reasons(adm.replay_box_office(t))
    assert got == {
        1: None, 2: None, 3: "sold_out", 4: "sold_out", 5: "code_used", 6: "code_not_found",
        7: "code_used", 8: "sold_out", 9: None, 10: "sold_out", 11: None, 12: "sold_out",
        13: "attendee_not_found", 14: "attendee_not_found", 15: "code_not_found",
        16: "code_not_found", 17: "screening_not_found",
    }
    prices = {r.request_id: r.price_paid for r in adm.admit_tickets(t).collect()}
    assert prices[1] == dec("26.25")


def test_accepted_never_exceed_seats(spark, sf001):
    from marquee.sources.tables import Tables
    t = Tables(spark, sf001)
    out = adm.replay_box_office(t).filter(F.col("status") == "accepted")
    per = out.groupBy("screening_id").count()
    seats = adm.seats_at_start(t)
    bad = per.join(seats, "screening_id").filter(F.col("count") > F.col("seats_start"))
    assert bad.count() == 0
    codes = out.filter(F.col("kind") == "code").groupBy("code_id").count()
    assert codes.filter(F.col("count") > 1).count() == 0


def test_pass_sales_checks_in_order(spark):
    t = make_tables(
        spark,
        attendees=[(1, "Ana", "Paz", "a@x", None, None, None, None, None, ts("2026-01-01 00:00"))],
        tariffs=[(1, "General", dec("0.00")), (6, "Cine Club", dec("12.50"))],
        pass_types=[(3, "Pase Joven", "Tres funciones", dec("75.00"), 3)],
        box_office_requests=[
            (1, ts("2026-06-01 10:00"), "pass", 1, None, 6, 3, True, None),
            (2, ts("2026-06-01 10:00"), "pass", 1, None, 6, 3, False, None),
            (3, ts("2026-06-01 10:00"), "pass", 1, None, 6, 3, None, None),
            (4, ts("2026-06-01 10:00"), "pass", 2, None, 9, 9, False, None),
            (5, ts("2026-06-01 10:00"), "pass", 1, None, 9, 9, False, None),
            (6, ts("2026-06-01 10:00"), "pass", 1, None, 9, 3, False, None),
        ])
    rows = {r.request_id: (r.reason, r.price_paid, r.codes_granted)
            for r in adm.sell_passes(t).collect()}
    assert rows == {
        1: (None, dec("65.63"), 3), 2: ("payment_declined", None, 0), 3: (None, dec("65.63"), 3),
        4: ("attendee_not_found", None, 0), 5: ("pass_type_not_found", None, 0),
        6: ("tariff_not_found", None, 0),
    }
