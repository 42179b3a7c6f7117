"""Jury scores and review merges against plain Python versions."""

import pytest

from festival_data import duck
from marquee.operators import ratings
from marquee.sources.tables import Tables


def _strip(c):
    if c is None:
        return None
    s = c.strip(" ")
    return s or None


def _jury_expected(data_dir):
    con = duck(data_dir)
    cats = {cid: set(j for j in (jur or []) if j is not None)
            for cid, jur in con.execute("SELECT category_id, juror_ids FROM categories").fetchall()}
    films = {fid: set(c or []) for fid, c in
             con.execute("SELECT film_id, category_ids FROM films").fetchall()}
    rows = con.execute("SELECT DISTINCT request_id, category_id, film_id, rater_id, rating "
                       "FROM rating_requests WHERE source = 'jury' ORDER BY request_id").fetchall()
    done, out = set(), {}
    for rid, cat, film, rater, rating in rows:
        if rating is None or not 1 <= rating <= 10:
            out[rid] = "score_out_of_range"
        elif cat is None or cat not in cats:
            out[rid] = "category_not_found"
        elif film not in films or cat not in films[film]:
            out[rid] = "film_not_competing"
        elif rater not in cats[cat]:
            out[rid] = "not_a_juror"
        elif (cat, film, rater) in done:
            out[rid] = "already_scored"
        else:
            out[rid] = None
            done.add((cat, film, rater))
    return out


def _reviews_expected(data_dir):
    con = duck(data_dir)
    people = {r[0] for r in con.execute("SELECT attendee_id FROM attendees").fetchall()}
    films = {r[0] for r in con.execute("SELECT film_id FROM films").fetchall()}
    rows = con.execute("SELECT DISTINCT request_id, request_ts, film_id, rater_id, rating, comment "
                       "FROM rating_requests WHERE source = 'public' ORDER BY request_id").fetchall()
    table, outcome = {}, {}
    for rid, when, film, rater, rating, comment in rows:
        if rating is None or not 1 <= rating <= 5:
            outcome[rid] = ("stars_out_of_range", None)
        elif rater not in people:
            outcome[rid] = ("attendee_not_found", None)
        elif film not in films:
            outcome[rid] = ("film_not_found", None)
        else:
            key = (rater, film)
            action = "update" if key in table else "insert"
            first = table[key][0] if key in table else rid
            table[key] = (first, rating, _strip(comment), when)
            outcome[rid] = (None, action)
    return table, outcome


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jury_scores_match_sequential(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    got = {r.request_id: r.reason
           for r in ratings.jury_score_decisions(Tables(spark, data_dir)).collect()}
    assert got == _jury_expected(data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reviews_match_sequential(spark, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    t = Tables(spark, data_dir)
    table, outcome = _reviews_expected(data_dir)
    got = {(r.attendee_id, r.film_id): (r.review_id, r.stars, r.comment, r.reviewed_at)
           for r in ratings.upsert_reviews(t).collect()}
    assert got == table
    got_outcome = {r.request_id: (r.reason, r.action) for r in ratings.review_outcomes(t).collect()}
    assert got_outcome == outcome


def test_review_merge_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    reviews = ratings.final_reviews(t)
    once = ratings.merge_reviews(reviews.limit(0), reviews)
    twice = ratings.merge_reviews(once, reviews)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(reviews.collect())
