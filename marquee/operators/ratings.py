"""Jury scores and public reviews, validated in request order.

"First valid score wins" and "latest review wins, first id kept" are grouped
minimum / arg-max aggregates per key, which Spark pre-aggregates on the map
side; no key's requests are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.operators.ordering import distinct_requests
from marquee.sources.tables import Tables

SCORE_KEY = ["category_id", "film_id", "rater_id"]
REVIEW_KEY = ["rater_id", "film_id"]


def rating_requests_of(t: Tables, source: str) -> DataFrame:
    """Distinct rating requests of one source ('public' or 'jury')."""
    return distinct_requests(t.rating_requests.filter(F.col("source") == source))


def static_score_checks(t: Tables, jury: DataFrame) -> DataFrame:
    """Jury requests with ``static_reason``: the first failing check among
    score range, category, film competing in it and rater on its jury."""
    cats = F.broadcast(t.categories.select("category_id", "juror_ids")
                       .withColumn("category_ok", F.lit(True)))
    competing = (t.films.select("film_id", F.explode(F.array_distinct("category_ids"))
                                .alias("category_id"))
                 .withColumn("competing", F.lit(True)))
    r = jury.join(cats, "category_id", "left").join(competing, ["film_id", "category_id"], "left")
    in_range = F.col("rating").between(1, 10)
    juror = F.coalesce(F.array_contains("juror_ids", F.col("rater_id")), F.lit(False))
    static = (F.when(~F.coalesce(in_range, F.lit(False)), "score_out_of_range")
              .when(F.col("category_ok").isNull(), "category_not_found")
              .when(F.col("competing").isNull(), "film_not_competing")
              .when(~juror, "not_a_juror"))
    return r.withColumn("static_reason", static)


def jury_score_decisions(t: Tables) -> DataFrame:
    """Every distinct jury request with status and reason.

    Checks, first failure wins: score range, category, film competing in it,
    rater on its jury, then an earlier accepted score for the same key.
    """
    r = static_score_checks(t, rating_requests_of(t, "jury"))
    first = (r.filter(F.col("static_reason").isNull()).groupBy(*SCORE_KEY)
             .agg(F.min("request_id").alias("_first")))
    r = r.join(first, SCORE_KEY, "left")
    reason = F.coalesce(F.col("static_reason"),
                        F.when(F.col("request_id") > F.col("_first"), F.lit("already_scored")))
    return r.select(
        "request_id", "request_ts",
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"), "category_id", "film_id",
        F.col("rater_id").alias("juror_id"), F.col("rating").alias("score"),
        tx.strip_spaces(F.col("comment")).alias("comment"))


def accepted_scores(t: Tables) -> DataFrame:
    """Jury scores accepted in request order (first valid score per key)."""
    return jury_score_decisions(t).filter(F.col("status") == "accepted")


def review_decisions(t: Tables) -> DataFrame:
    """Every distinct public request with status, reason and action.

    action is 'insert' for the first accepted request of an (attendee, film)
    and 'update' for later ones.
    """
    public = rating_requests_of(t, "public")
    attendees = t.attendees.select("attendee_id").distinct() \
        .withColumn("attendee_ok", F.lit(True))
    films = t.films.select("film_id", "title").withColumn("film_ok", F.lit(True))
    r = (public.join(attendees, public.rater_id == attendees.attendee_id, "left")
         .join(films, "film_id", "left"))
    reason = (F.when(~F.coalesce(F.col("rating").between(1, 5), F.lit(False)), "stars_out_of_range")
              .when(F.col("attendee_ok").isNull(), "attendee_not_found")
              .when(F.col("film_ok").isNull(), "film_not_found"))
    r = r.withColumn("reason", reason)
    first = (r.filter(F.col("reason").isNull()).groupBy(*REVIEW_KEY)
             .agg(F.min("request_id").alias("_first")))
    r = r.join(first, REVIEW_KEY, "left")
    ok = F.col("reason").isNull()
    action = F.when(ok, F.when(F.col("request_id") == F.col("_first"), "insert").otherwise("update"))
    return r.select(
        "request_id", "request_ts", "rater_id", "film_id", "title", "rating",
        tx.strip_spaces(F.col("comment")).alias("comment"),
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        "reason", action.alias("action"))


def review_outcomes(t: Tables) -> DataFrame:
    """Per public request: status, reason, insert/update and the reply message."""
    d = review_decisions(t)
    tail = F.concat(F.lit('de "'), F.col("title"), F.lit('": '),
                    F.col("rating").cast("string"), F.lit(" de 5 estrellas"))
    message = (F.when(F.col("action") == "insert", F.concat(F.lit("Gracias por tu resena "), tail))
               .when(F.col("action") == "update", F.concat(F.lit("Actualizaste tu resena "), tail)))
    return d.select("request_id", "status", "reason", "action", message.alias("message"))


def reviews_from_requests(accepted: DataFrame) -> DataFrame:
    """Collapse accepted review requests to one review per (attendee, film).

    Input columns: request_id, request_ts, rater_id, film_id, rating, comment.
    Output keeps ``last_request_id`` so later merges can tell newer values.
    """
    last = F.max_by(F.struct(F.col("rating").alias("stars"), "comment",
                             F.col("request_ts").alias("reviewed_at"),
                             F.col("request_id").alias("last_request_id")),
                    F.col("request_id"))
    g = accepted.groupBy(*REVIEW_KEY).agg(F.min("request_id").alias("review_id"),
                                          last.alias("_last"))
    return g.select("review_id", F.col("rater_id").alias("attendee_id"), "film_id",
                    F.col("_last.stars").alias("stars"), F.col("_last.comment").alias("comment"),
                    F.col("_last.reviewed_at").alias("reviewed_at"),
                    F.col("_last.last_request_id").alias("last_request_id"))


def merge_reviews(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two review tables by (attendee_id, film_id): the earliest
    review_id stays, values come from the newest request.  Idempotent."""
    both = stored.unionByName(incoming)
    newest = F.max_by(F.struct("stars", "comment", "reviewed_at", "last_request_id"),
                      F.col("last_request_id"))
    g = both.groupBy("attendee_id", "film_id").agg(F.min("review_id").alias("review_id"),
                                                   newest.alias("_n"))
    return g.select("review_id", "attendee_id", "film_id", "_n.stars", "_n.comment",
                    "_n.reviewed_at", "_n.last_request_id")


def final_reviews(t: Tables) -> DataFrame:
    """One review per (attendee, film) from the accepted public requests."""
    accepted = review_decisions(t).filter(F.col("status") == "accepted")
    return reviews_from_requests(accepted)


def upsert_reviews(t: Tables) -> DataFrame:
    """The merged reviews table in its stored shape."""
    return final_reviews(t).select("review_id", "attendee_id", "film_id", "stars",
                                   "comment", "reviewed_at")
