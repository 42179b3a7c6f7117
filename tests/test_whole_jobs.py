"""Jobs over several tables against plain versions in Python, on the sample tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from festival_data import data_root, duck
from marquee import jobs
from marquee.operators.intervals import BusyTimes
from marquee.plans import references
from marquee.sources.ingest import failed_rules
from marquee.sources.tables import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else os.path.join(data_root(), request.param)


def test_kept_tables_are_consistent(spark):
    folder, out = os.path.join(data_root(), "sf0.01"), tempfile.mkdtemp(prefix="marquee-consistent-")
    t = Tables(spark, folder)
    short = F.when(F.col("film_id") % 7 == 0, F.lit(0)).otherwise(F.col("duration_min")).cast("short")  # some more broken rows
    t = t.with_table("films", t.films.withColumn("duration_min", short))
    dropped = {(r["table_name"], r["row_id"]): r["reason"] for r in references.consistent_tables(t, out).collect()}
    kept, con = references.kept_tables(t, out), duck(folder)
    broken = {(r["table"], r["id"]) for r in _broken(t)}
    stays: dict[str, set] = {}
    for table, parents in references.REFERENCES.items():
        key = references.key_of(t, table)
        stays[table] = set()
        for row_id, *refs in con.execute(f"SELECT {', '.join([key, *parents])} FROM {table}").fetchall():
            named = [(parent, ref) for parent, ref in zip(parents.values(), refs) if ref is not None]
            reason = ("rule" if (table, row_id) in broken
                      else "missing_parent" if any(ref not in stays[p] and (p, ref) not in dropped for p, ref in named)
                      else "dropped_parent" if any(ref not in stays[p] for p, ref in named) else None)
            assert dropped.get((table, row_id)) == reason
            if reason is None:
                stays[table].add(row_id)
        assert kept.get(table).count() == len(stays[table])
    assert {"rule", "missing_parent", "dropped_parent"} == set(dropped.values())
    assert references.consistent_tables(kept, tempfile.mkdtemp(prefix="marquee-consistent-")).isEmpty()


def _broken(t):
    for table in references.REFERENCES:
        for r in t.get(table).filter(F.size(failed_rules(table)) > 0).select(references.key_of(t, table)).collect():
            yield {"table": table, "id": r[0]}


def test_withdrawn_films_leave_nothing_behind(spark):
    folder, out = os.path.join(data_root(), "sf0.01"), tempfile.mkdtemp(prefix="marquee-withdrawn-")
    rows = jobs.withdraw_films(spark, folder, out).collect()
    gone = {r["row_id"] for r in rows if r["table_name"] == "screenings"}
    before, after = Tables(spark, folder), Tables(spark, out)
    assert gone and not gone & {r[0] for table in ("screenings", "receipts", "access_codes")
                                for r in after.get(table).select("screening_id").distinct().collect()}
    assert after.access_codes.count() == before.access_codes.count()
    assert after.receipts.count() == before.receipts.count() - sum(r["table_name"] == "receipts" for r in rows)


def test_account_exports_hold_every_row_once(spark, folder):
    con = duck(folder)
    got = jobs.account_exports(spark, folder).collect()
    people = con.execute("SELECT count(*) FROM attendees").fetchone()[0]
    assert len(got) == people and all(r[c] is not None for r in got for c in ("purchases", "pass_codes", "reviews"))
    shown = {r["attendee_id"]: ([p["sale_id"] for p in r["purchases"]], [c["code_id"] for c in r["pass_codes"]]) for r in got}
    sales = con.execute("SELECT attendee_id, list(sale_id ORDER BY sold_at DESC, sale_id DESC) FROM receipts SEMI JOIN attendees USING (attendee_id) GROUP BY 1")
    assert dict(sales.fetchall()) == {k: v[0] for k, v in shown.items() if v[0]}
    codes = con.execute("""SELECT attendee_id, list(code_id ORDER BY code_id) FROM access_codes JOIN
        (SELECT DISTINCT ON (sale_id) sale_id, attendee_id FROM receipts) USING (sale_id) SEMI JOIN attendees USING (attendee_id) GROUP BY 1""")
    assert dict(codes.fetchall()) == {k: v[1] for k, v in shown.items() if v[1]}
    concepts = {(p["sale_id"], p["concept"], p["showing"]) for r in got for p in r["purchases"]}
    known = {(r["sale_id"], r["concept"], r["showing"]) for r in jobs.attendee_purchases(spark, folder).collect() if r["attendee_id"] in shown}
    assert known <= concepts
    reviews = {(r["attendee_id"], v["review_id"]) for r in got for v in r["reviews"]}
    assert reviews == {(r["attendee_id"], r["review_id"]) for r in jobs.upsert_reviews(spark, folder).collect()}


def test_published_files_give_the_display_order(spark):
    folder, out = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="marquee-reports-")
    lines = jobs.publish_reports(spark, folder, out).collect()
    for report, job in (("ventas", jobs.sales_list), ("ranking", jobs.occupancy_ranking), ("acta", jobs.award_minutes), ("financiero", jobs.revenue_rollup)):
        files = sorted(f for f in os.listdir(os.path.join(out, report)) if f.startswith("part-"))
        rows = [r for f in files for r in spark.read.parquet(os.path.join(out, report, f)).collect()]
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == job(spark, folder).count() == sum(line["report"] == report for line in lines)
        if report == "ventas":
            assert [(r["sold_at"], r["sale_id"]) for r in rows] == sorted(((r["sold_at"], r["sale_id"]) for r in rows), reverse=True)
        if report == "financiero":
            assert (rows[-1]["sale_type"], rows[0]["sale_type"]) == ("TOTAL GENERAL", "Entrada")
            assert [r["sale_type"] for r in rows if r["tariff"] == "Subtotal"] == ["Entrada", "Abono"]


def test_repaired_schedule_equals_trying_all_gaps(spark, folder):
    con, minute = duck(folder), dt.timedelta(minutes=1)
    decided = {r["screening_id"]: r for r in jobs.schedule_screenings(spark, folder).collect()}
    got = {r["screening_id"]: (r["status"], r["room_id"], r["starts_at"]) for r in jobs.repair_schedule(spark, folder).collect()}
    rooms = {r[0]: r[1:] for r in con.execute("SELECT room_id, venue_id, capacity FROM rooms").fetchall()}
    films = {r[0]: r[1:] for r in con.execute("SELECT film_id, duration_min, starts_on, ends_on FROM films LEFT JOIN editions USING (edition_id)").fetchall()}
    shows = sorted(con.execute("SELECT screening_id, film_id, room_id, starts_at, base_price FROM screenings").fetchall())
    taken, wanted = {room: [] for room in rooms}, {}
    for sid, film, room, start, _ in shows:
        if decided[sid]["status"] == "accepted":
            taken[room].append((start, start + (films[film][0] + 30) * minute))
            wanted[sid] = ("kept", room, start)
    for sid, film, room, start, price in shows:
        if decided[sid]["status"] == "accepted":
            continue
        wanted[sid] = ("rejected", None, None)
        if decided[sid]["reason"] == "room_busy" and room in rooms and price >= 0:
            length, first, last = (films[film][0] + 30) * minute, films[film][1], films[film][2]
            options = []
            for other, (venue, capacity) in rooms.items():
                if first is not None and venue == rooms[room][0] and capacity >= rooms[room][1]:
                    earliest = max(start, dt.datetime.combine(first, dt.time()))
                    for at in [earliest, *(end for _, end in taken[other] if end > earliest)]:
                        if at.date() <= last and all(at >= end or begin >= at + length for begin, end in taken[other]):
                            options.append((at, other != room, other))
            if options:
                at, _, other = min(options)
                taken[other].append((at, at + length))
                wanted[sid] = ("moved", other, at)
            else:
                wanted[sid] = ("no_slot", None, None)
    assert got == wanted


def test_busy_times_merge():
    busy = BusyTimes()
    for start, end in ((10, 20), (30, 40), (20, 25), (5, 7)):
        busy.add(start, end)
    assert (busy.starts, busy.ends) == ([5, 10, 30], [7, 25, 40])
    assert [busy.first_gap(0, n) for n in (3, 5, 6)] == [0, 0, 40] and busy.first_gap(12, 5) == 25


def test_ranking_stream_equals_full_report(spark):
    from marquee.sources.tables import table_path
    from marquee.streaming import ranking
    folder, source = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="marquee-ranking-")
    t, out = Tables(spark, folder), tempfile.mkdtemp(prefix="marquee-ranking-")
    paths = {}
    for table, key in (("box_office_requests", "request_id"), ("schedule_changes", "change_id")):
        ids = sorted(r[0] for r in t.get(table).select(key).distinct().collect())
        cut, paths[table] = ids[len(ids) // 2], os.path.join(source, table)
        t.get(table).filter(f"{key} <= {cut}").coalesce(1).write.parquet(paths[table])
    first = ranking.stream_film_ranking(spark, folder, paths, out).collect()
    for table, key in (("box_office_requests", "request_id"), ("schedule_changes", "change_id")):
        known = spark.read.parquet(paths[table]).select(key).distinct()
        t.get(table).join(known, key, "left_anti").select(*t.get(table).columns).coalesce(1).write.mode("append").parquet(paths[table])
    got = [tuple(r) for r in ranking.stream_film_ranking(spark, folder, paths, out).select(
        "film_id", "title", "screenings", "attendance", "capacity_total", "occupancy_pct", "rank").collect()]
    # the full report: accepted requests counted one by one, screenings where their last accepted change left them
    con = duck(folder)
    place = {r[0]: (r[1], r[2]) for r in con.execute("SELECT screening_id, film_id, room_id FROM screenings").fetchall()}
    for r in sorted(jobs.reschedule_outcomes(spark, folder).collect()):
        if r["status"] == "accepted":
            place[r["screening_id"]] = (r["film_id"], r["room_id"])
    seats = dict(con.execute("""SELECT screening_id, count(*) FROM (SELECT screening_id FROM receipts UNION ALL
        SELECT screening_id FROM access_codes WHERE used) WHERE screening_id IS NOT NULL GROUP BY 1""").fetchall())
    from marquee.operators.admission import replay_box_office
    for r in replay_box_office(t).filter("status = 'accepted'").collect():
        seats[r["screening_id"]] = seats.get(r["screening_id"], 0) + 1
    rooms = dict(con.execute("SELECT room_id, capacity FROM rooms").fetchall())
    films = dict(con.execute("SELECT film_id, title FROM films WHERE edition_id = (SELECT arg_max(edition_id, year) FROM editions)").fetchall())
    rows: dict = {}
    for sid, (film, room) in place.items():
        if film in films and room in rooms:
            n, a, c = rows.get(film, (0, 0, 0))
            rows[film] = (n + 1, a + seats.get(sid, 0), c + rooms[room])
    assert {r[0]: r[2:5] for r in got} == rows and first
    key = {r[0]: (r[3], -1 if r[5] is None else r[5]) for r in got}
    assert all(r[6] == 1 + sum(k > key[r[0]] for k in key.values()) for r in got)
    assert os.path.exists(table_path(folder, "films"))
