"""Deleting and dropping rows along the references between tables.

``REFERENCES`` names, for each table, the columns that point to another table.
Tables stand in an order in which every parent comes before its children, so one
walk down the list carries a dropped row to everything that hangs on it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.catalog import showable
from marquee.sources.ingest import failed_rules
from marquee.sources.tables import Tables

REFERENCES: dict[str, dict[str, str]] = {
    "editions": {}, "tariffs": {}, "pass_types": {}, "rooms": {}, "attendees": {},
    "categories": {"edition_id": "editions"},
    "films": {"edition_id": "editions"},
    "screenings": {"film_id": "films", "room_id": "rooms"},
    "receipts": {"attendee_id": "attendees", "tariff_id": "tariffs", "screening_id": "screenings", "pass_type_id": "pass_types"},
    "access_codes": {"sale_id": "receipts", "screening_id": "screenings"},
}


def key_of(t: Tables, table: str) -> str:
    return t.get(table).columns[0]


def consistent_tables(t: Tables, out_dir: str) -> DataFrame:
    """Drop rows that break a rule of their table, name a row that never was, or name a dropped row.

    Writes ``<out_dir>/<table>.parquet`` with the rows of each table under
    ``reason=kept`` or the reason why they are dropped, and returns the dropped ones:
    table_name, row_id, reason.  Each table is read and written once; children look up
    their parents' keys in what was written.
    """
    written: dict[str, DataFrame] = {}
    for table, parents in REFERENCES.items():
        rows = t.get(table)
        missing, dropped = F.lit(False), F.lit(False)
        for column, parent in parents.items():
            known = written[parent].groupBy(F.col(key_of(t, parent)).alias(column)).agg(
                F.bool_or(F.col("reason") == "kept").alias(f"_{column}"))
            rows = rows.join(known, column, "left")
            missing = missing | (F.col(column).isNotNull() & F.col(f"_{column}").isNull())
            dropped = dropped | F.coalesce(~F.col(f"_{column}"), F.lit(False))
        reason = (F.when(F.size(failed_rules(table)) > 0, "rule").when(missing, "missing_parent")
                  .when(dropped, "dropped_parent").otherwise("kept"))
        path = os.path.join(out_dir, f"{table}.parquet")
        rows.select(*t.get(table).columns, reason.alias("reason")).write.mode("overwrite").partitionBy("reason").parquet(path)
        schema = t.get(table).schema.add("reason", "string")
        written[table] = t.spark.read.schema(schema).parquet(path)
    return reduce(DataFrame.unionByName, (
        rows.filter("reason != 'kept'").select(F.lit(table).alias("table_name"), F.col(key_of(t, table)).alias("row_id"), "reason")
        for table, rows in written.items()))


def kept_tables(t: Tables, out_dir: str) -> Tables:
    """The consistent tables that ``consistent_tables`` wrote."""
    for table in REFERENCES:
        rows = t.spark.read.schema(t.get(table).schema.add("reason", "string")).parquet(os.path.join(out_dir, f"{table}.parquet"))
        t = t.with_table(table, rows.filter("reason = 'kept'").drop("reason"))
    return t


def withdraw_films(t: Tables, out_dir: str) -> DataFrame:
    """Withdraw the films that may not be shown, with all that hangs on their screenings.

    Screenings are cancelled, tickets refunded (what was paid and approved) and pass
    codes given back.  Writes the tables ``screenings``, ``receipts`` and
    ``access_codes`` as they are afterwards to ``out_dir`` and returns one row per row
    affected: table_name, row_id, film_id, action, refund.
    """
    films = t.films.filter(~showable(F.col("status"))).select("film_id").distinct()
    cancelled = t.screenings.join(films, "film_id").select("screening_id", "film_id").dropDuplicates(["screening_id"])
    paid = F.when(F.lower("payment_status") == "aprobado", F.coalesce("payment_amount", F.lit(0))).otherwise(F.lit(0))
    gone = cancelled.select("screening_id")
    released = t.access_codes.join(gone.withColumn("_gone", F.lit(True)), "screening_id", "left")
    free = F.col("_gone").isNotNull()
    left = {"screenings": t.screenings.join(gone, "screening_id", "left_anti"),
            "receipts": t.receipts.join(gone, "screening_id", "left_anti"),
            "access_codes": released.withColumns({"used": F.col("used") & ~free, **{
                c: F.when(~free, F.col(c)) for c in ("screening_id", "used_at")}})}
    for table, rows in left.items():
        rows.select(*t.get(table).columns).write.mode("overwrite").parquet(os.path.join(out_dir, f"{table}.parquet"))

    def affected(table: str, action: str, refund) -> DataFrame:
        return t.get(table).join(cancelled, "screening_id").select(
            F.lit(table).alias("table_name"), F.col(key_of(t, table)).alias("row_id"), cancelled["film_id"],
            F.lit(action).alias("action"), refund.cast("decimal(10,2)").alias("refund"))

    nothing = F.lit(None)
    screenings = cancelled.select(F.lit("screenings").alias("table_name"), F.col("screening_id").alias("row_id"), "film_id",
                                  F.lit("cancelled").alias("action"), nothing.cast("decimal(10,2)").alias("refund"))
    return (screenings.unionByName(affected("receipts", "refunded", paid))
            .unionByName(affected("access_codes", "released", nothing)))
