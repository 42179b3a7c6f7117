"""Validated ingest: read each festival table with its declared schema, split
rows into kept and quarantined (with the names of the rules they break) and
write both in one pass per table.

Writes are idempotent: each table's output overwrites its own folder, so a
rerun after a stop gives the same files.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marquee.operators.audits import CHECK_RULES, INGEST_LABEL_RULES
from marquee.sources.tables import Tables

INGEST_TABLES = ["editions", "tariffs", "pass_types", "categories", "rooms", "films",
                 "screenings", "attendees", "receipts", "access_codes",
                 "box_office_requests", "rating_requests"]


def rules_of(table: str) -> list[tuple[str, Column]]:
    """(name, rule) pairs checked at ingest for one table."""
    rules = {**CHECK_RULES, **INGEST_LABEL_RULES}
    return [(name, rule()) for name, (tbl, rule) in rules.items() if tbl == table]


def failed_rules(table: str) -> Column:
    """Array of the names of the rules a row breaks (empty when valid)."""
    rules = rules_of(table)
    if not rules:
        return F.array().cast("array<string>")
    flags = [F.when(~F.coalesce(rule, F.lit(True)), F.lit(name)) for name, rule in rules]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_table(t: Tables, table: str) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows with a ``failed_rules`` array)."""
    tagged = t.get(table).withColumn("failed_rules", failed_rules(table))
    kept = tagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    quarantined = tagged.filter(F.size("failed_rules") > 0)
    return kept, quarantined


def ingest_counts(t: Tables) -> DataFrame:
    """rows_read, rows_kept, rows_quarantined per table, one pass per table."""
    parts = []
    for table in INGEST_TABLES:
        bad = F.size(failed_rules(table)) > 0
        parts.append(t.get(table).agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(~bad).alias("rows_kept"),
            F.count_if(bad).alias("rows_quarantined"))
            .select(F.lit(table).alias("table_name"), "rows_read", "rows_kept",
                    "rows_quarantined"))
    return reduce(DataFrame.unionByName, parts)


def ingest_festival_tables(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Validate every table and return rows read, kept and quarantined.

    With ``out_dir`` each table is written once to ``<out_dir>/<table>``,
    partitioned by ``status`` (kept / quarantined, the latter with the names
    of the failed rules); the counts are observed during that same write, so
    every table is scanned once.  Overwrites make a rerun give the same files.
    """
    if out_dir is None:
        return ingest_counts(t)
    counts = []
    for table in INGEST_TABLES:
        failed = failed_rules(table)
        tagged = t.get(table).withColumn("failed_rules", failed).withColumn(
            "status", F.when(F.size("failed_rules") > 0, "quarantined").otherwise("kept"))
        seen = Observation(f"ingest_{table}")
        observed = tagged.observe(
            seen, F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("status") == "kept").alias("rows_kept"),
            F.count_if(F.col("status") == "quarantined").alias("rows_quarantined"))
        observed.write.mode("overwrite").partitionBy("status").parquet(os.path.join(out_dir, table))
        m = seen.get
        counts.append((table, m["rows_read"], m["rows_kept"], m["rows_quarantined"]))
    return t.spark.createDataFrame(
        counts, "table_name string, rows_read long, rows_kept long, rows_quarantined long")
