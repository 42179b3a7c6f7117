"""Sign-up, event registration and rescheduling on hand-built rows."""

import hashlib

from pyspark.sql import functions as F

from festival_data import dec, make_tables, ts
from marquee.functions import text as tx
from marquee.operators import admission, signup
from marquee.plans import schedule


def _attendee(aid, email, username):
    return (aid, "Ana", "Paz", email, None, None, username, None, None, ts("2026-01-01 00:00"))


def test_signup_checks_in_order_and_first_wins(spark):
    t = make_tables(spark, attendees=[_attendee(1, "ana@x.org", "anapaz")])
    # e-mails, usernames and passwords below are made up for the test
    requests = spark.createDataFrame([
        (1, " Luis ", "Rojas", "  LUIS@X.ORG ", "luisr", "secreto1", " 555 "),
        (2, "Eva", "Mar", "eva@x.org", "luisr", "secreto2", None),      # username taken by 1
        (3, "Eva", "Mar", "eva@x.org", "evam", "secreto3", ""),         # e-mail free again
        (4, "Ana", "Paz", "ANA@x.org", "otra", "secreto4", None),       # stored e-mail
        (5, "Leo", "Sol", "leo@x.org", "anapaz ", "secreto5", None),    # stored username
        (6, "Leo", "Sol", "leo2@x.org", "lo", "secreto6", None),        # username too short
        (7, "Leo", "Sol", "leo3@x.org", "leos", "  abc  ", None),       # password too short
        (8, "Leo", "Sol", "leo4@x.org", None, None, None),              # nulls pass the lengths
        (8, "Leo", "Sol", "leo4@x.org", None, None, None),              # an identical copy
        (9, "Íker", "Ñu", "luis@x.org", "iker", "secreto9", None),      # e-mail taken by 1
        (10, "Sin", "Correo", None, "sin1", "secreto10", None),          # null e-mails never
        (11, "Sin", "Correo", None, "sin2", "secreto11", None),          # collide
    ], "request_id long, first_name string, last_name string, email string, username string, "
       "password string, phone string")
    rows = {r.request_id: r for r in signup.register_attendees(requests, t.attendees).collect()}
    assert {k: r.reason for k, r in rows.items()} == {
        1: None, 2: "username_taken", 3: None, 4: "email_taken", 5: "username_taken",
        6: "username_too_short", 7: "password_too_short", 8: None, 9: "email_taken",
        10: None, 11: None}
    one = rows[1]
    assert (one.first_name, one.email, one.username, one.phone) == ("Luis", "luis@x.org", "luisr", "555")
    assert one.password_hash == hashlib.sha256(b"secreto1").hexdigest()
    assert len(one.password_hash) == 64 and rows[3].phone is None


REQUEST = ("request_id long, first_name string, last_name string, email string, username string, "
           "password string, phone string")


def test_signup_settles_shared_keys_in_one_round(spark):
    # e-mails, usernames and passwords below are made up for the test
    t = make_tables(spark, attendees=[_attendee(1, "jose@x.org", "pepe")])
    requests = spark.createDataFrame([
        (1, "Eva", "Mar", "núria@x.org", "nuria", "secreto1", None),
        (2, "Eva", "Mar", "NURIA@X.org", "eva", "secreto2", None),      # e-mail of 1, spelled otherwise
        (3, "Eva", "Mar", "eva@x.org", "Núria ", "secreto3", None),     # username of 1, spelled otherwise
        (4, "Eva", "Mar", "josé@x.org", "mar", "secreto4", None),       # stored e-mail, spelled otherwise
        (5, "Eva", "Mar", "mar@x.org", "mar", "secreto5", None)], REQUEST)
    rows = signup.register_attendees(requests, t.attendees, max_rounds=1).collect()
    assert {r.request_id: r.reason for r in rows} == {
        1: None, 2: "email_taken", 3: "username_taken", 4: "email_taken", 5: None}


def test_signup_compares_plain_texts_by_their_bytes(spark, monkeypatch):
    # e-mails, usernames and passwords below are made up for the test
    t = make_tables(spark, attendees=[_attendee(1, "José@x.org", "Peña")])
    requests = spark.createDataFrame([
        (1, "Eva", "Mar", "JOSE@x.org", "eva", "secreto1", None), (2, "Eva", "Mar", "eva@x.org", "PENA", "secreto2", None),
        (3, "Eva", "Mar", "eva@x.org", "Núria", "secreto3", None), (4, "Eva", "Mar", "mar@x.org", "nuria", "secreto4", None)], REQUEST)
    monkeypatch.setattr(tx, "folded", None)  # the slow comparison is not needed
    rows = signup.register_attendees(requests, t.attendees).collect()
    assert {r.request_id: r.reason for r in rows} == {1: "email_taken", 2: "username_taken", 3: None, 4: "username_taken"}


def test_signup_compares_other_texts_too(spark):
    """Wide letters, single accents and ligatures equal plain letters; other alphabets have case."""
    # e-mails, usernames and passwords below are made up for the test
    t = make_tables(spark, attendees=[_attendee(1, "jose@x.org", "Ольга"), _attendee(2, "ｅva@x.org", "afin")])
    requests = spark.createDataFrame([
        (1, "Eva", "Mar", "jose\u0301@x.org", "a111", "secreto1", None), (2, "Eva", "Mar", "b@x.org", "ОЛЬГА", "secreto2", None),
        (3, "Eva", "Mar", "eva@x.org", "a333", "secreto3", None), (4, "Eva", "Mar", "d@x.org", "aﬁn", "secreto4", None),
        (5, "Eva", "Mar", "e@x.org", "ｍar", "secreto5", None), (6, "Eva", "Mar", "f@x.org", "mar", "secreto6", None),
        (7, "Eva", "Mar", "g@x.org", "ＭＡＲ", "secreto7", None)], REQUEST)
    rows = signup.register_attendees(requests, t.attendees).collect()
    assert {r.request_id: r.reason for r in rows} == {
        1: "email_taken", 2: "username_taken", 3: "email_taken", 4: "username_taken", 5: None, 6: "username_taken", 7: "username_taken"}


def test_plain_spelling_equals_where_folded_does(spark):
    letters = spark.createDataFrame([(c,) for c in [*map(chr, range(32, 127)), *tx.LATIN]], "c string").distinct()
    pairs = letters.select(F.concat(F.lit("-"), "c", F.lit("-")).alias("a")).crossJoin(letters.select(F.concat(F.lit("-"), "c", F.lit("-")).alias("b")))
    assert pairs.filter((tx.folded(F.col("a")) == tx.folded(F.col("b"))) != (tx.plain_spelling(F.col("a")) == tx.plain_spelling(F.col("b")))).isEmpty()


def test_signup_chain_closes_two_requests_a_round(spark):
    """Each request shares a key with the next one, so every other one is accepted."""
    # e-mails, usernames and passwords below are made up for the test
    requests = spark.createDataFrame([
        (i, "Eva", "Mar", f"e{i // 2}@x.org", f"user{(i + 1) // 2}", "secreto1", None) for i in range(6)], REQUEST)
    t = make_tables(spark, attendees=[_attendee(1, "ana@x.org", "anapaz")])
    rows = signup.register_attendees(requests, t.attendees, max_rounds=3).collect()
    assert {r.request_id: r.reason for r in rows} == {
        0: None, 1: "email_taken", 2: None, 3: "email_taken", 4: None, 5: "email_taken"}


def test_event_registration_fills_events_in_order(spark):
    # attendees and e-mails are made up for the test
    t = make_tables(spark, attendees=[_attendee(1, "a@x", "a"), _attendee(2, "b@x", "b")],
                    tariffs=[(1, "General", dec("0.00")), (2, "Estudiantil", dec("25.00"))])
    events = spark.createDataFrame([(10, 2, dec("150.00")), (11, 0, dec("250.00"))],
                                   "event_id long, seats_left int, fee decimal(10,2)")
    requests = spark.createDataFrame([
        (1, ts("2026-06-01 10:00"), 1, 10, 1), (2, ts("2026-06-01 10:01"), 2, 10, 2),
        (3, ts("2026-06-01 10:02"), 2, 10, 9), (4, ts("2026-06-01 10:03"), 1, 11, 1),
        (5, ts("2026-06-01 10:04"), 3, 10, 1), (6, ts("2026-06-01 10:05"), 1, 99, 1)],
        "request_id long, request_ts timestamp_ntz, attendee_id long, event_id long, tariff_id long")
    rows = {r.request_id: (r.reason, r.price_paid) for r in
            admission.register_event_attendance(requests, events, t.attendees, t.tariffs).collect()}
    assert rows == {1: (None, dec("150.00")), 2: (None, dec("112.50")), 3: ("sold_out", None),
                    4: ("sold_out", None), 5: ("attendee_not_found", None),
                    6: ("event_not_found", None)}


def test_event_registration_spreads_requests_before_it_removes_copies(spark, monkeypatch):
    # requests made up for the test, all in one partition as those of one hot event
    requests = spark.range(50).coalesce(1).selectExpr(
        "id AS request_id", "timestamp_ntz'2026-06-01 10:00:00' AS request_ts", "1L AS attendee_id", "10L AS event_id", "1L AS tariff_id")
    t = make_tables(spark, attendees=[_attendee(1, "a@x", "a")], tariffs=[(1, "General", dec("0.00"))])
    events = spark.createDataFrame([(10, 20, dec("150.00"))], "event_id long, seats_left int, fee decimal(10,2)")
    parts, distinct = [], admission.distinct_requests
    monkeypatch.setattr(admission, "distinct_requests", lambda df: parts.append(df.rdd.getNumPartitions()) or distinct(df))
    decided = admission.register_event_attendance(requests.unionByName(requests).coalesce(1), events, t.attendees, t.tariffs)
    assert sorted(r.request_id for r in decided.collect() if r.reason is None) == list(range(20))
    assert parts == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def _film(fid, duration):
    return (fid, 8, f"F{fid}", 2025, duration, "Chile", None, "TP", "Digital", "Premiada",
            None, [], [])


def test_reschedule_revalidates_only_moves(spark):
    t = make_tables(
        spark, films=[_film(1, 90)],
        screenings=[(1, 1, 1, ts("2026-06-10 10:00"), dec("1.00"), False, None),
                    (2, 1, 1, ts("2026-06-10 12:00"), dec("1.00"), False, None),
                    (3, 1, 1, ts("2026-06-10 13:00"), dec("1.00"), False, None),   # already overlaps 2
                    (4, 1, 2, ts("2026-06-10 10:00"), dec("1.00"), False, None),
                    (5, 1, 2, ts("2026-06-11 10:00"), dec("1.00"), False, None),
                    (6, 1, 2, ts("2026-06-12 10:00"), dec("1.00"), False, None)])
    changes = spark.createDataFrame([
        (1, 3, None, None, None),                          # no change: accepted unchecked
        (2, 4, 1, ts("2026-06-10 15:00"), None),           # into room 1 after 3: free
        (3, 1, None, ts("2026-06-10 14:30"), None),        # overlaps the earlier move 2
        (4, 2, None, ts("2026-06-10 10:30"), None),        # its own old slot does not count
        (5, 9, None, ts("2026-06-10 10:30"), None),        # unknown screening
        (6, 5, None, None, 77),                            # unknown film
        (7, 6, None, ts("2026-06-10 10:30"), None)],       # room 2 slot freed by move 2
        "change_id long, screening_id long, room_id long, starts_at timestamp_ntz, film_id long")
    rows = {r.change_id: (r.reason, r.action)
            for r in schedule.reschedule_screenings(t, changes).collect()}
    assert rows[1] == (None, "unchanged")
    assert rows[2] == (None, "moved")
    assert rows[3] == ("room_busy", "moved")    # meets screening 3 (13:00-15:00)
    assert rows[4] == ("room_busy", "moved")    # screening 1 stayed at 10:00 after move 3 failed
    assert rows[5][0] == "screening_not_found"
    assert rows[6][0] == "film_not_found"
    assert rows[7] == (None, "moved")
