"""Schedule conflicts and the id-order schedule against brute force."""

import pytest

from festival_data import dec, duck, make_tables, ts
from marquee.plans import schedule
from marquee.sources.tables import Tables
from sequential import greedy_schedule


def _rows_for_greedy(data_dir):
    con = duck(data_dir)
    rows = con.execute("""
        SELECT s.screening_id, s.room_id, s.starts_at,
               s.starts_at + to_minutes(CAST(f.duration_min AS BIGINT) + 30),
               f.film_id IS NULL, lower(f.status) IN ('seleccionada', 'premiada'),
               r.room_id IS NULL, s.base_price < 0
        FROM screenings s LEFT JOIN films f USING (film_id) LEFT JOIN rooms r USING (room_id)
    """).fetchall()
    out = []
    for sid, room, start, end, no_film, showable, no_room, bad_price in rows:
        static = "film_not_found" if no_film else (None if showable else "film_not_showable")
        late = "room_not_found" if no_room else ("invalid_price" if bad_price else None)
        out.append(dict(screening_id=sid, room_id=room, start=start, end=end,
                        static_reason=static, late_reason=late))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schedule_matches_greedy_pass(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    expected = greedy_schedule(_rows_for_greedy(data_dir))
    got = {r.screening_id: r.reason
           for r in schedule.schedule_screenings(Tables(spark, data_dir)).collect()}
    assert got == expected


def _film(fid, duration, status="Seleccionada"):
    return (fid, 8, f"Film {fid}", 2025, duration, "Chile", None, "TP", "Digital", status,
            None, [], [])


def test_conflicts_touching_and_long_intervals(spark):
    t = make_tables(
        spark,
        films=[_film(1, 90), _film(2, 0), _film(3, 3000)],
        screenings=[
            (1, 1, 1, ts("2026-06-10 10:00"), dec("1.00"), False, None),  # busy until 12:00
            (2, 1, 1, ts("2026-06-10 12:00"), dec("1.00"), False, None),  # touches 1
            (3, 2, 1, ts("2026-06-10 11:59"), dec("1.00"), False, None),  # 0 + 30 min: overlaps 1 and 2
            (4, 3, 1, ts("2026-06-08 12:00"), dec("1.00"), False, None),  # spans three days
            (5, 1, 2, ts("2026-06-10 10:00"), dec("1.00"), False, None),  # other room
            (6, 9, 1, ts("2026-06-10 10:00"), dec("1.00"), False, None),  # film missing
        ])
    got = {(r.screening_a, r.screening_b): r.overlap_minutes
           for r in schedule.schedule_conflicts(t).collect()}
    assert got == {(1, 3): 1, (2, 3): 29, (1, 4): 120, (2, 4): 120, (3, 4): 30}
