"""A screening that receives most requests: same answer, bounded tasks."""

import pytest
from pyspark.sql import functions as F

from festival_data import dec, make_tables, ts
from marquee.operators import admission as adm
from marquee.operators.ordering import first_k_per_group
from sequential import replay


def _hot_festival(spark, n=4000):
    screenings = [(1, 1, 1, ts("2026-06-10 19:30"), dec("60.00"), False, 25),
                  (2, 1, 2, ts("2026-06-10 19:30"), dec("30.00"), False, None),
                  (3, 1, 2, ts("2026-06-11 19:30"), dec("30.00"), False, 3)]
    rooms = [(1, 1, "V", "a", "c", "Gala", 450), (2, 1, "V", "a", "c", "Sala", 5)]
    # attendees, e-mails and codes below are made up for the test
    attendees = [(i, "A", "B", f"a{i}@x", None, None, None, None, None, ts("2026-01-01 00:00"))
                 for i in range(1, 50)]
    tariffs = [(1, "General", dec("0.00")), (6, "Cine Club", dec("12.50"))]
    codes = [(100 + i, 900, f"ACC-0900-{i:03d}", False, None, None) for i in range(1, 40)]
    requests = []
    for rid in range(1, n + 1):
        when = ts("2026-06-01 10:00")
        if rid % 7 == 0:   # a code, most of them at the gala, some retried elsewhere
            code = f"acc-0900-{rid % 39 + 1:03d}" + (" " if rid % 2 else "")
            requests.append((rid, when, "code", None, 1 if rid % 3 else 1 + rid % 3, None, None, None, code))
        else:              # most tickets ask for the gala
            sid = 1 if rid % 5 else 2 + rid % 2
            requests.append((rid, when, "ticket", rid % 60, sid, 1 + 5 * (rid % 2), None, None, None))
        if rid % 97 == 0:  # an identical copy
            requests.append(requests[-1])
    tables = make_tables(spark, screenings=screenings, rooms=rooms, attendees=attendees,
                         tariffs=tariffs, access_codes=codes, box_office_requests=requests)
    plain = dict(
        requests=[dict(request_id=r[0], kind=r[2], attendee_id=r[3], screening_id=r[4],
                       tariff_id=r[5], code=r[8]) for r in requests],
        screenings={s[0]: s[6] for s in screenings},
        rooms={1: 450, 2: 5, 3: 5},
        attendees={a[0] for a in attendees}, tariffs={1, 6},
        codes={c[2].lower(): False for c in codes})
    return tables, plain


def test_hot_screening_matches_one_by_one(spark):
    t, p = _hot_festival(spark)
    expected = replay(p["requests"], p["screenings"], p["rooms"], p["attendees"],
                      p["tariffs"], p["codes"])
    got = {r.request_id: r.reason for r in adm.replay_box_office(t).collect()}
    assert got == expected
    accepted_gala = sum(1 for r in p["requests"] if r["screening_id"] == 1
                        and expected.get(r["request_id"]) is None)
    assert accepted_gala == 25


@pytest.mark.parametrize("k", [3, 5000])
def test_first_k_is_the_same_at_any_size(spark, k):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 50).alias("g"),
        F.col("id").alias("o"), F.when(F.col("id") % 50 != 9, k).alias("k"))
    got = {}
    for r in first_k_per_group(df, "g", "o", F.col("k")).select("g", "o").collect():
        got.setdefault(r["g"], []).append(r["o"])
    expected = {}
    for i in range(20000):
        g = 1 if i % 10 < 8 else i % 50
        if i % 50 != 9 and len(expected.setdefault(g, [])) < k:  # a null k gives no row
            expected[g].append(i)
    assert {g: sorted(o) for g, o in got.items()} == expected
