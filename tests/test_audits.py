"""Audits on small hand-built tables with odd rows."""

from festival_data import dec, make_tables, ts
from marquee.operators import audits


def _attendee(aid, email, username=None):
    return (aid, "Ana", "Paz", email, None, None, username, None, None, ts("2026-01-01 00:00"))


def test_duplicate_keys_fold_case_accents_and_trailing_blanks(spark):
    # the e-mail addresses and usernames are made up for the test
    t = make_tables(spark, attendees=[
        _attendee(1, "ana@x.org", "josé"),
        _attendee(2, "ANA@X.ORG  ", "Jose"),    # same e-mail once folded
        _attendee(3, " ana@x.org", None),        # a leading blank counts
        _attendee(4, "luis@x.org", None),        # null usernames are exempt
        _attendee(4, "otro@x.org", "zoe"),       # repeated id
    ])
    rows = {r.key_name: (r.duplicate_values, r.rows_involved)
            for r in audits.duplicate_keys(t).collect()}
    assert rows["attendees.email"] == (1, 2)
    assert rows["attendees.username"] == (1, 2)
    assert rows["attendees.attendee_id"] == (1, 2)
    assert rows["films.film_id"] == (0, 0)


def test_null_rules_pass_and_labels_ignore_case(spark):
    t = make_tables(
        spark,
        rooms=[(1, 1, "V", "a", "c", "Sala", 0), (2, 1, "V", "a", "c", "Sala 2", None)],
        screenings=[(1, 1, 1, ts("2026-06-10 10:00"), dec("-1.00"), False, None),
                    (2, 1, 1, ts("2026-06-10 10:00"), None, False, -2)],
        films=[(1, 8, "F", 2025, 90, "Chile", None, "tp ", "digital", "PREMIADA", None, [], []),
               (2, 8, "G", 1850, 0, "Chile", None, "21+", "VHS", "Otro", None, [], [])],
        box_office_requests=[(1, ts("2026-06-01 10:00"), "Ticket ", None, None, None, None, None, None)])
    checks = {r.rule: r.violations for r in audits.check_violations(t).collect()}
    assert checks["rooms_capacity"] == 1
    assert checks["screenings_price"] == 1
    assert checks["screenings_seats"] == 1
    assert checks["films_duration"] == 1 and checks["films_year"] == 1
    enums = {r.column_name: r.invalid for r in audits.enum_domains(t).collect()}
    assert enums["films.rating"] == 1 and enums["films.format"] == 1
    assert enums["films.status"] == 1 and enums["box_office_requests.kind"] == 0


def test_orphans_count_each_listed_category(spark):
    t = make_tables(
        spark,
        editions=[(8, 2026, "E", None, None)],
        categories=[(1, 8, "A", None, [], 10, None), (2, 9, "B", None, [], 11, None)],
        films=[(10, 8, "F", 2025, 90, "Chile", None, "TP", "Digital", "Premiada", None, [], [1, 3, 3]),
               (11, 7, "G", 2025, 90, "Chile", None, "TP", "Digital", "Premiada", None, [], [2])])
    rows = {r.relation: r.orphans for r in audits.orphans(t).collect()}
    assert rows["films.category_ids"] == 2        # 3 listed twice
    assert rows["films.edition_id"] == 1
    assert rows["categories.edition_id"] == 1
    assert rows["categories.winner_competes"] == 0
