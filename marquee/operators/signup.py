"""Batch sign-up of attendee accounts.

Requests arrive in ``request_id`` order.  Names are trimmed, the e-mail is
stored trimmed and in lower case, the password only as its SHA-256 hash.
Checks, first failure wins: password shorter than 6 characters once trimmed,
username shorter than 3 once trimmed (a null password or username passes both
length checks, as a null comparison does), e-mail already held by a stored or
earlier accepted account, username likewise.  E-mails and usernames compare
ignoring case, accents and trailing blanks.

A request rejected for its username does not reserve its e-mail (and the
other way round), so "earlier accepted" couples the two keys.  Rounds settle
that: of the open requests, those that come first for both their e-mail and
their username are accepted, and all that share a key with them are closed.
Only what is still open goes into the next round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import text as tx
from marquee.session import checkpoint_dir


def _email(c: str) -> Column:
    return F.lower(F.trim(c))


def _one_spelling(key: str, requests: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with a single text in ``key`` for all texts there that compare equal.

    Comparing without case and accents costs far more than comparing bytes, and the
    tasks of a process wait for each other in it.  Plain texts can do without: they are
    equal only if their bytes are.  So just the others are looked up among all texts, if
    there are any.  The join hashes, since sorting would fold the texts at every comparison.
    """
    requests, stored = (df.withColumn(key, tx.plain_spelling(F.col(key))) for df in (requests, stored))
    texts = requests.select(key).unionByName(stored.select(key)).filter(F.col(key).isNotNull())
    others = texts.filter(~tx.is_plain(F.col(key))).select(F.col(key).alias("_other")).distinct()
    if others.isEmpty():
        return requests, stored
    # a plain text keeps its spelling, so it comes first
    first = F.min(F.struct((~tx.is_plain(F.col(key))).alias("_odd"), key))
    same = (others.hint("shuffle_hash").join(texts.distinct(), tx.folded(F.col("_other")) == tx.folded(F.col(key)))
            .groupBy("_other").agg(first[key].alias("_same")).checkpoint())
    requests, stored = (df.join(same, F.col(key) == F.col("_other"), "left")
                        .withColumn(key, F.coalesce("_same", key)).drop("_other", "_same") for df in (requests, stored))
    return requests, stored


def _accepted(open_requests: DataFrame, max_rounds: int | None) -> DataFrame:
    """The requests (request_id, _e, _u) that get both their keys when served in order;
    a null key is free for all."""
    won, rounds = [], 0
    while True:
        rounds += 1
        first = {k: open_requests.filter(F.col(k).isNotNull()).groupBy(k).agg(F.min("request_id").alias(f"{k}_first"))
                 for k in ("_e", "_u")}
        wins = reduce(lambda ok, k: ok & (F.col(k).isNull() | (F.col("request_id") == F.col(f"{k}_first"))), first, F.lit(True))
        served = (open_requests.join(first["_e"], "_e", "left").join(first["_u"], "_u", "left")
                  .select("request_id", "_e", "_u", wins.alias("_wins")).checkpoint())
        won.append(served.filter("_wins").drop("_wins"))
        open_requests = (served.filter("not _wins").drop("_wins").join(won[-1].select("_e"), "_e", "left_anti")
                         .join(won[-1].select("_u"), "_u", "left_anti").checkpoint())
        if open_requests.isEmpty():
            return reduce(DataFrame.unionByName, won)
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"sign-ups still open after {rounds} rounds")


def register_attendees(requests: DataFrame, attendees: DataFrame,
                       max_rounds: int | None = None) -> DataFrame:
    """requests: request_id, first_name, last_name, email, username, password,
    phone.  Returns one row per distinct request_id with status, reason and,
    for accepted rows, the normalised account fields and password hash."""
    checkpoint_dir(requests.sparkSession)
    r = requests.dropDuplicates(["request_id"]).checkpoint()
    pw_short = F.char_length(F.trim(F.col("password"))) < 6
    user_short = F.char_length(F.trim(F.col("username"))) < 3
    too_short = F.when(pw_short, "password_too_short").when(user_short, "username_too_short")

    # the keys are settled without the other fields, which join again at the end
    asked = r.filter(too_short.isNull()).select("request_id", _email("email").alias("_e"), F.trim("username").alias("_u"))
    for key, text in (("_e", _email("email")), ("_u", F.trim("username"))):
        asked, held = _one_spelling(key, asked, attendees.select(text.alias(key)))
        asked = asked.join(held.distinct().withColumn(f"{key}_taken", F.lit(True)), key, "left")
    asked = asked.checkpoint()
    ok = _accepted(asked.filter("_e_taken is null and _u_taken is null and request_id is not null")
                   .select("request_id", "_e", "_u"), max_rounds)

    # null e-mails and usernames are exempt from uniqueness, as in SQL
    fe = ok.filter("_e is not null").select("_e", F.col("request_id").alias("_fe"))
    fu = ok.filter("_u is not null").select("_u", F.col("request_id").alias("_fu"))
    taken = (F.when(F.col("_e_taken") | (F.col("_fe") < F.col("request_id")), "email_taken")
             .when(F.col("_u_taken") | (F.col("_fu") < F.col("request_id")), "username_taken"))
    turned_away = (asked.join(fe, "_e", "left").join(fu, "_u", "left")
                   .select(F.col("request_id").alias("_id"), taken.alias("_taken")).filter("_taken is not null"))
    out = r.join(turned_away, F.col("request_id").eqNullSafe(F.col("_id")), "left")
    reason = F.coalesce(too_short, F.col("_taken"))
    ok_col = reason.isNull()
    return out.select(
        "request_id", F.when(ok_col, "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(ok_col, F.trim("first_name")).alias("first_name"),
        F.when(ok_col, F.trim("last_name")).alias("last_name"),
        F.when(ok_col, F.lower(F.trim("email"))).alias("email"),
        F.when(ok_col, F.trim("username")).alias("username"),
        F.when(ok_col, F.nullif(F.trim("phone"), F.lit(""))).alias("phone"),
        F.when(ok_col, F.sha2(F.col("password"), 256)).alias("password_hash"),
        F.when(ok_col, F.concat(F.trim("first_name"), F.lit(" "), F.trim("last_name")))
        .alias("full_name"))
