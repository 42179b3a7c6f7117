"""The shared ledger of sales and codes, schedule changes and merged accounts
against one-by-one versions."""

import datetime as dt
import os
import random
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from festival_data import dec, duck, make_tables, ts
from marquee import jobs
from marquee.operators import admission
from marquee.plans import accounts, commands, schedule
from marquee.sources.tables import Tables


def serve(con) -> dict:
    """Requests served one by one: (reason, sale id) by request id."""
    def rows(sql):
        return con.execute(sql).fetchall()

    seats = dict(rows("SELECT screening_id, coalesce(seats_left, capacity) FROM screenings LEFT JOIN rooms USING (room_id)"))
    people = {r[0] for r in rows("SELECT attendee_id FROM attendees")}
    tariffs = {r[0] for r in rows("SELECT tariff_id FROM tariffs")}
    passes = dict(rows("SELECT pass_type_id, accesses FROM pass_types"))
    sale = rows("SELECT coalesce(max(sale_id), 0) FROM receipts")[0][0]
    used = {}
    for code, was in rows("SELECT code, used FROM access_codes"):
        key = code.rstrip(" ").lower()
        used[key] = used.get(key, False) or was
    out = {}
    for rid, kind, who, where, tariff, kind_of_pass, paid, code in rows(
            "SELECT DISTINCT request_id, kind, attendee_id, screening_id, tariff_id, pass_type_id, payment_approved, code "
            "FROM box_office_requests ORDER BY request_id"):
        key = code and code.rstrip(" ").lower()
        full = where in seats and seats[where] is not None and seats[where] <= 0
        if kind == "code":
            checks = [(key not in used, "code_not_found"), (used.get(key), "code_used"),
                      (where not in seats, "screening_not_found"), (full, "sold_out")]
        elif kind == "ticket":
            checks = [(who not in people, "attendee_not_found"), (where not in seats, "screening_not_found"),
                      (full, "sold_out"), (tariff not in tariffs, "tariff_not_found")]
        else:
            checks = [(who not in people, "attendee_not_found"), (kind_of_pass not in passes, "pass_type_not_found"),
                      (tariff not in tariffs, "tariff_not_found"), (paid is False, "payment_declined")]
        reason = next((name for wrong, name in checks if wrong), None)
        number = None
        if reason is None:
            if kind != "pass" and seats[where] is not None:
                seats[where] -= 1
            if kind == "code":
                used[key] = True
            else:
                sale += 1
                number = sale
            if kind == "pass":
                for i in range(1, passes[kind_of_pass] + 1):
                    used.setdefault(f"acc-{sale:04}-{i:03}", False)
        out[rid] = (reason, number)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_box_office_equals_serving_one_by_one(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    got = jobs.box_office_ledger(spark, data_dir).collect()
    assert len(got) == len({r["request_id"] for r in got})
    assert {r["request_id"]: (r["reason"], r["sale_id"]) for r in got} == serve(duck(data_dir))


def box_office(spark):
    """Two seats and made-up requests that redeem codes of passes sold in the same log."""
    at = ts("2026-05-01T10:00")

    def ticket(i):
        return (i, at, "ticket", 1, 1, 1, None, None, None)

    def code(i, text, where=2):
        return (i, at, "code", None, where, None, None, None, text)

    return make_tables(
        spark, attendees=[(1, "Ana", "Paz", "a@x", None, None, None, None, None, at)], tariffs=[(1, "General", dec("0"))],
        pass_types=[(1, "Abono", "", dec("100"), 2)], rooms=[(1, 1, "", "", "", "", 2), (2, 1, "", "", "", "", 9)],
        screenings=[(1, 1, 1, at, dec("10"), False, None), (2, 1, 2, at, dec("10"), False, None)],
        box_office_requests=[
            code(1, "ACC-0002-001"),  # before its pass is sold
            ticket(2), (3, at, "pass", 1, None, 1, 1, None, None),
            code(4, "acc-0002-001 ", 1), code(5, "ACC-0002-001"), code(6, "ACC-0002-003"), code(7, "ACC-2-002"),
            ticket(8),  # the redeemed code took the last seat
            (9, at, "pass", 1, None, 1, 1, True, None), code(10, "ACC-0003-002"), code(11, "ACC-0004-001")])


def test_codes_of_new_passes_can_be_redeemed(spark):
    t = box_office(spark)
    got = {r["request_id"]: (r["reason"], r["sale_id"]) for r in admission.serve_box_office(t).collect()}
    assert got == {1: ("code_not_found", None), 2: (None, 1), 3: (None, 2), 4: (None, None), 5: ("code_used", None),
                   6: ("code_not_found", None), 7: ("code_not_found", None), 8: ("sold_out", None), 9: (None, 3),
                   10: (None, None), 11: ("code_not_found", None)}


@pytest.mark.parametrize("seed", [1, 2])
def test_redeemed_new_codes_move_later_sales(spark, monkeypatch, seed):
    """Codes take last seats, so sales drop out, later passes get other numbers and other codes
    exist.  The whole ledger is solved once; only what such codes change is settled again."""
    # requests and codes are made up for the test
    at, pick = ts("2026-05-01T10:00"), random.Random(seed)

    def request(i):
        where = pick.randint(1, 8)
        return pick.choice([
            (i, at, "ticket", 1, where, 1, None, None, None), (i, at, "pass", 1, None, 1, 1, None, None),
            *2 * [(i, at, "code", None, where, None, None, None, f"ACC-{pick.randint(i // 6, i // 2 + 3):04}-{pick.randint(1, 3):03}")]])

    t = make_tables(
        spark, attendees=[(1, "Ana", "Paz", "a@x", None, None, None, None, None, at)], tariffs=[(1, "General", dec("0"))],
        pass_types=[(1, "Abono", "", dec("100"), 3)], rooms=[(i, 1, "", "", "", "", 3 * i) for i in range(1, 9)],
        screenings=[(i, 1, i, at, dec("10"), False, None) for i in range(1, 9)],
        box_office_requests=[request(i) for i in range(1, 301)])
    con = duckdb.connect()
    for name in ("attendees", "tariffs", "pass_types", "rooms", "screenings", "receipts", "access_codes", "box_office_requests"):
        con.register(name, t.get(name).toArrow())
    solved, solve = [], admission.solve_ledger
    monkeypatch.setattr(admission, "solve_ledger", lambda *args: solved.append(1) or solve(*args))
    got = {r["request_id"]: (r["reason"], r["sale_id"]) for r in admission.serve_box_office(t).collect()}
    assert got == serve(con)
    assert len(solved) == 1


@pytest.mark.parametrize("batches", [1, 4])
def test_where_batches_end_makes_no_difference(spark, batches):
    t, out = box_office(spark), tempfile.mkdtemp(prefix="marquee-ledger-")
    got = commands.serve_in_batches(t, out, batches).collect()
    whole = admission.serve_box_office(t).select("request_id", "kind", "status", "reason", "sale_id").collect()
    assert sorted(got, key=lambda r: r[0]) == sorted(whole, key=lambda r: r[0])
    last = commands.stored_tables(t, out, "~").access_codes
    codes = {r["code"]: (r["used"], r["screening_id"]) for r in last.collect()}
    assert codes == {"ACC-0002-001": (True, 1), "ACC-0002-002": (False, None),
                     "ACC-0003-001": (False, None), "ACC-0003-002": (True, 2)}
    assert last.select("code_id").distinct().count() == 4


def change_one_by_one(con) -> dict:
    films = dict(con.execute("SELECT film_id, duration_min FROM films").fetchall())
    rooms = {r[0] for r in con.execute("SELECT room_id FROM rooms").fetchall()}
    place = {r[0]: r[1:] for r in con.execute("SELECT screening_id, room_id, film_id, starts_at FROM screenings").fetchall()}
    out = {}
    for cid, sid, *new in con.execute("SELECT change_id, screening_id, room_id, film_id, starts_at "
                                      "FROM schedule_changes ORDER BY change_id").fetchall():
        if sid not in place:
            out[cid] = ("screening_not_found", None, None, None)
            continue
        room, film, start = wanted = tuple(b if a is None else a for a, b in zip(new, place[sid]))

        def end(film, start):
            return start + dt.timedelta(minutes=films[film] + 30)

        reason = None
        if wanted != place[sid]:
            if film not in films:
                reason = "film_not_found"
            elif any(other != sid and r == room and f in films and start < end(f, s) and s < end(film, start)
                     for other, (r, f, s) in place.items()):
                reason = "room_busy"
            elif room not in rooms:
                reason = "room_not_found"
        if reason is None:
            place[sid] = wanted
        out[cid] = (reason, *place[sid])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_equal_serving_one_by_one(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    got = {r["change_id"]: (r["reason"], r["room_id"], r["film_id"], r["starts_at"])
           for r in jobs.reschedule_outcomes(spark, data_dir).collect()}
    assert got == change_one_by_one(duck(data_dir))


def test_changes_free_and_take_places(spark):
    def at(hour):
        return ts(f"2026-05-01T{hour:02}:00")

    film = (1, 1, "", 2020, 90, "", None, "TP", "Digital", "Premiada", None, [], [])
    t = make_tables(
        spark, films=[film], rooms=[(1, 1, "", "", "", "", 2)],
        screenings=[(1, 1, 1, at(10), dec("1"), False, 7), (2, 1, 1, at(12), dec("1"), False, None), (3, 9, 1, at(14), dec("1"), False, 1)],
        schedule_changes=[(1, at(1), 2, None, None, at(11)), (2, at(1), 1, None, None, at(16)), (3, at(1), 2, None, None, at(11)),
                          (4, at(1), 2, 1, None, None), (5, at(1), 1, None, None, at(12)), (6, at(1), 1, None, None, at(13)),
                          (7, at(1), 1, 8, None, None), (8, at(1), 5, 1, None, None), (9, at(1), 2, None, 9, None)])
    got = {r["change_id"]: (r["reason"], r["room_id"], r["starts_at"]) for r in schedule.reschedule_outcomes(t).collect()}
    assert got == {1: ("room_busy", 1, at(12)), 2: (None, 1, at(16)), 3: (None, 1, at(11)), 4: (None, 1, at(11)),
                   5: ("room_busy", 1, at(16)), 6: (None, 1, at(13)), 7: ("room_not_found", 1, at(13)),
                   8: ("screening_not_found", None, None), 9: ("film_not_found", 1, at(11))}
    out = tempfile.mkdtemp(prefix="marquee-changes-")
    commands.run_changes_batch(t, out, "b1")
    left = commands.stored_tables(t, out, "b2").screenings.collect()
    assert {r["screening_id"]: (r["starts_at"], r["seats_left"]) for r in left} == {1: (at(13), 7), 2: (at(11), None), 3: (at(14), 1)}


def test_merged_accounts_take_their_rows_along(spark, sf001):
    t, out = Tables(spark, sf001), tempfile.mkdtemp(prefix="marquee-merged-")
    accounts.write_merged(t, out)
    merged = Tables(spark, out)
    kept = {r["attendee_id"]: r["kept_id"] for r in spark.read.parquet(os.path.join(out, "account_map.parquet")).collect()}
    assert merged.attendees.count() == len(set(kept.values())) < len(kept) == t.attendees.count()
    for name, column in accounts.REFERENCES.items():
        old, new = (sorted(map(str, x.get(name).select("*").collect())) for x in (t, merged))
        assert len(old) == len(new)
        ids = {r[0] for r in merged.get(name).filter("source = 'public'" if column == "rater_id" else "true").select(column).distinct().collect()}
        assert not any(kept.get(i, i) != i for i in ids)
    jury = "source = 'jury'"
    assert (merged.rating_requests.filter(jury).exceptAll(t.rating_requests.filter(jury))).isEmpty()
