"""Merging attendee accounts that belong to one person."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import Tables

# Columns of other tables that name an attendee.
REFERENCES = {"receipts": "attendee_id", "box_office_requests": "attendee_id",
              "registration_requests": "attendee_id", "rating_requests": "rater_id"}


def _with_person(attendees: DataFrame) -> DataFrame:
    """Accounts of one person have equal e-mails but for outer spaces and case; an
    account without e-mail is a person of its own."""
    email = F.lower(F.trim("email"))
    return attendees.withColumns({"email": email, "_alone": F.when(email.isNull(), F.col("attendee_id"))})


def account_map(attendees: DataFrame) -> DataFrame:
    """``attendee_id`` of every account and the account ``kept_id`` that it is merged into."""
    rows = _with_person(attendees.select("attendee_id", "email"))
    kept = rows.groupBy("email", "_alone").agg(F.min("attendee_id").alias("kept_id")).alias("k")
    same = F.col("r.email").eqNullSafe(F.col("k.email")) & F.col("r._alone").eqNullSafe(F.col("k._alone"))
    return rows.alias("r").join(kept, same).select("attendee_id", "kept_id")


def merged_attendees(t: Tables) -> DataFrame:
    """One row per person, with the number of accounts and purchases.

    The smallest account id stays, with its names.  Every other field comes from
    the smallest id that has it, an accreditation only whole.
    """
    bought = t.receipts.groupBy("attendee_id").agg(F.count("*").alias("bought"))
    rows = _with_person(t.attendees).join(bought, "attendee_id", "left")

    def first(*columns: str):
        """The columns of the smallest id where all of them are filled."""
        filled = F.lit(True)
        for c in columns:
            filled = filled & F.col(c).isNotNull()
        return F.min(F.when(filled, F.struct("attendee_id", *columns)))

    people = rows.groupBy("email", "_alone").agg(
        F.min(F.struct("attendee_id", "first_name", "last_name")).alias("kept"),
        first("phone").alias("a"), first("birth_date").alias("b"), first("username").alias("c"),
        first("accreditation_kind", "accreditation_edition_id").alias("d"),
        F.min("registered_at").alias("registered_at"), F.count("*").alias("accounts"),
        F.coalesce(F.sum("bought"), F.lit(0)).alias("purchases"))
    return people.select("kept.attendee_id", "email", "kept.first_name", "kept.last_name", "a.phone", "b.birth_date",
                         "c.username", "d.accreditation_kind", "d.accreditation_edition_id", "registered_at",
                         "accounts", "purchases")


def write_merged(t: Tables, out_dir: str) -> DataFrame:
    """Write the merged attendees, the map of accounts, and all tables that name
    an attendee with the kept ids, as ``<name>.parquet`` under ``out_dir``.

    Jurors are no attendees, so jury ratings keep their ids.  Returns the map.
    """
    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.parquet"))

    write(account_map(t.attendees), "account_map")
    accounts = t.spark.read.parquet(os.path.join(out_dir, "account_map.parquet"))
    write(merged_attendees(t).select(t.attendees.columns), "attendees")
    moved = accounts.filter("attendee_id != kept_id").withColumnRenamed("attendee_id", "_old")
    for name, column in REFERENCES.items():
        rows = t.get(name)
        match = F.col(column) == F.col("_old")
        if name == "rating_requests":
            match = match & (F.col("source") == "public")
        write(rows.join(moved, match, "left").withColumn(column, F.coalesce("kept_id", column)).select(rows.columns), name)
    return accounts
