"""Reports built on the replay, the estimators and the JSON feed, against
brute-force versions."""

import json
from collections import Counter, defaultdict

import pytest

from festival_data import duck, load_box_office
from marquee.plans import box_office, catalog, reports
from marquee.sources.tables import Tables
from sequential import replay


@pytest.fixture(scope="module")
def replayed(sf001):
    reqs, scr, rooms, att, tar, codes = load_box_office(sf001)
    outcome = replay(reqs, scr, rooms, att, tar, codes)
    firsts = {}
    for r in sorted(reqs, key=lambda r: r["request_id"]):
        firsts.setdefault(r["request_id"], r)
    return outcome, firsts, scr, rooms


def test_rejection_summary(spark, sf001, replayed):
    outcome, firsts, _, _ = replayed
    expected = Counter((firsts[rid]["kind"], reason or "accepted") for rid, reason in outcome.items())
    got = {(r.kind, r.outcome): r.requests
           for r in box_office.rejection_summary(Tables(spark, sf001)).collect()}
    assert got == dict(expected)


def test_waitlist_positions(spark, sf001, replayed):
    outcome, firsts, _, _ = replayed
    per = defaultdict(list)
    for rid in sorted(outcome):
        r = firsts[rid]
        if r["kind"] == "ticket" and outcome[rid] == "sold_out":
            per[r["screening_id"]].append(rid)
    expected = {rid: (sid, pos + 1) for sid, ids in per.items() for pos, rid in enumerate(ids)}
    got = {r.request_id: (r.screening_id, r.position)
           for r in box_office.sold_out_waitlist(Tables(spark, sf001)).collect()}
    assert got == expected


def test_demand_and_occupancy_after_replay(spark, sf001, replayed):
    outcome, firsts, scr, rooms = replayed
    requests, accepted, sold_out = Counter(), Counter(), Counter()
    tickets, codes = Counter(), Counter()
    for rid, reason in outcome.items():
        r = firsts[rid]
        sid = r["screening_id"]
        if sid is not None:
            requests[sid] += 1
            accepted[sid] += reason is None
            sold_out[sid] += reason == "sold_out"
        if reason is None and sid is not None:
            (tickets if r["kind"] == "ticket" else codes)[sid] += 1
    t = Tables(spark, sf001)
    demand = {r.screening_id: (r.requests, r.accepted, r.sold_out)
              for r in box_office.screening_demand(t).collect()}
    assert demand == {sid: (requests[sid], accepted[sid], sold_out[sid])
                      for sid in requests if sid in scr}
    occ = {r.screening_id: (r.tickets_accepted, r.codes_accepted, r.seats_end)
           for r in box_office.occupancy_after_replay(t).collect()}
    for sid, (tk, cd, end) in occ.items():
        start = scr[sid] if scr[sid] is not None else rooms[sid]
        assert (tk, cd, end) == (tickets[sid], codes[sid], start - tickets[sid] - codes[sid])


def test_estimators_stay_within_bounds(spark, sf001):
    t = Tables(spark, sf001)
    con = duck(sf001)
    exact = dict(con.execute("""
        SELECT s.film_id, count(DISTINCT r.attendee_id) FROM receipts r
        JOIN screenings s ON s.screening_id = r.screening_id GROUP BY 1""").fetchall())
    est = {r.film_id: r.buyers for r in reports.approx_distinct_buyers(t).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[f] - exact[f]) / exact[f] for f in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors) and max(errors) <= 0.15
    leads = defaultdict(list)
    for edition, hours in con.execute("""
        SELECT e.year, date_diff('microsecond', r.sold_at, s.starts_at) / 3.6e9
        FROM receipts r JOIN screenings s ON s.screening_id = r.screening_id
        JOIN films f ON f.film_id = s.film_id JOIN editions e ON e.edition_id = f.edition_id
    """).fetchall():
        leads[edition].append(hours)
    for r in reports.approx_lead_time_quantiles(t).collect():
        values = sorted(leads[r.edition])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # some rank fraction within q +/- 0.01 gives exactly this value
            lo, hi = max(0, int((q - 0.01) * n) - 1), min(n - 1, int((q + 0.01) * n) + 1)
            assert any(abs(values[i] - got) < 1e-9 for i in range(lo, hi + 1))


def test_category_feed_matches_tables(spark, sf001):
    con = duck(sf001)
    current = con.execute("SELECT edition_id FROM editions ORDER BY year DESC LIMIT 1").fetchone()[0]
    cats = con.execute("SELECT category_id, name, juror_ids FROM categories WHERE edition_id = ?",
                       [current]).fetchall()
    films = con.execute("SELECT film_id, title, country, category_ids FROM films").fetchall()
    got = {r.category_id: (r.name, json.loads(r.competitors), json.loads(r.jurors))
           for r in catalog.category_feed(Tables(spark, sf001)).collect()}
    expected = {}
    for cid, name, jurors in cats:
        comp = sorted(({"film_id": f, "title": ti, "country": co}
                       for f, ti, co, ids in films if cid in (ids or [])),
                      key=lambda d: (d["title"], d["film_id"]))
        expected[cid] = (name, comp, sorted({j for j in jurors or [] if j is not None}))
    assert got == expected


def test_waitlist_conversion(spark, sf001, replayed):
    outcome, firsts, _, _ = replayed
    con = duck(sf001)
    film_of = dict(con.execute("SELECT screening_id, film_id FROM screenings").fetchall())
    accepted = defaultdict(list)
    for rid, reason in outcome.items():
        r = firsts[rid]
        if r["kind"] == "ticket" and reason is None and r["screening_id"] in film_of:
            accepted[(r["attendee_id"], film_of[r["screening_id"]])].append(
                (rid, r["screening_id"]))
    away, conv = defaultdict(set), defaultdict(set)
    for rid, reason in outcome.items():
        r = firsts[rid]
        if r["kind"] != "ticket" or reason != "sold_out" or r["screening_id"] not in film_of:
            continue
        sid, att = r["screening_id"], r["attendee_id"]
        away[sid].add(att)
        if any(other > rid and s2 != sid for other, s2 in accepted[(att, film_of[sid])]):
            conv[sid].add(att)
    got = {r.screening_id: (r.turned_away, r.converted)
           for r in box_office.waitlist_conversion(Tables(spark, sf001)).collect()}
    assert got == {sid: (len(a), len(conv[sid])) for sid, a in away.items()}
