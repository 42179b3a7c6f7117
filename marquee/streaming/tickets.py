"""Continuous ticket admission with the seats left per screening as keyed state.

The state store keeps for every screening its seats left and the last request it
has served.  Screenings lie in groups by a hash of their id; a micro-batch reads and
writes the groups of the screenings it asks for and nothing else, each in one call, as
a call for every screening costs more than serving its requests.  Requests that fail for another reason
than seats never reach the store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from marquee.operators import admission as adm
from marquee.sources.tables import Tables
from marquee.streaming.sources import request_stream, run_to_end

STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
KEYED_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
NO_LIMIT = 2 ** 62  # seats of a screening whose number is not known
GROUPS = 4096  # of screenings; a stream keeps the number with which it began
DECISION = "request_id long, reason string, price decimal(10,2)"


class Seats(StatefulProcessor):
    """Hands the seats of a group of screenings to their requests in the order of their ids.

    Rows without ``screening_id`` are all for one screening.  A batch's requests come
    in pieces and in any order.  Of the pieces seen so far only requests that may still
    get a seat are held; one that comes after the last seat is taken is turned away at
    once, as earlier requests can only move that point forward.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seats = handle.getValueState("seats", "screening_id array<long>, seats_left array<long>, last_id array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        screenings, left, served = (np.array(c, "int64") for c in self.seats.get() or ([], [], []))
        stored, newest, held = len(screenings), served.copy(), None
        for piece in rows:
            piece = piece.assign(screening_id=piece.get("screening_id", 0))
            first = piece.drop_duplicates("screening_id")
            first = first[~first["screening_id"].isin(screenings)]
            screenings = np.append(screenings, first["screening_id"].to_numpy("int64"))
            left = np.append(left, first["seats_start"].to_numpy("int64"))
            newest = np.append(newest, first["request_id"].to_numpy("int64"))
            piece = piece.assign(place=pd.Index(screenings).get_indexer(piece["screening_id"]))
            if stored:
                place = piece["place"].to_numpy()
                piece = piece[(place >= stored) | (piece["request_id"] > served[np.minimum(place, stored - 1)])]
            np.maximum.at(newest, piece["place"], piece["request_id"])
            held = piece if held is None else pd.concat([held, piece], ignore_index=True)
            held = held.drop_duplicates(["place", "request_id"]).sort_values(["place", "request_id"])
            late = held.groupby("place")["tariff_ok"].cumsum() - held["tariff_ok"] >= left[held["place"]]
            yield _decided(held[late], "sold_out")
            held = held[~late]
        yield _decided(held[held["tariff_ok"]], None)
        yield _decided(held[~held["tariff_ok"]], "tariff_not_found")
        np.subtract.at(left, held["place"][held["tariff_ok"]], 1)
        self.seats.update((screenings.tolist(), left.tolist(), newest.tolist()))

    def close(self) -> None:
        pass


def _decided(rows: pd.DataFrame, reason: str | None) -> pd.DataFrame:
    return pd.DataFrame({"request_id": rows["request_id"], "reason": reason,
                         "price": rows["price"] if reason is None else None})


def ticket_decisions(t: Tables, requests: DataFrame) -> DataFrame:
    """Reason and price of each ticket request of a stream; the reason of an accepted one is null.

    A request that is repeated is never seated twice; if it is turned away, its
    repeats are too, each with a row of its own.
    """
    checked = adm.ticket_checks(t, requests.filter("kind = 'ticket'"))
    known = F.col("attendee_ok") & F.col("screening_ok")
    unknown = checked.filter(~known).select(
        "request_id", F.when(~F.col("attendee_ok"), "attendee_not_found").otherwise("screening_not_found").alias("reason"),
        F.lit(None).cast("decimal(10,2)").alias("price"))
    seated = (checked.filter(known)
              .select("screening_id", "request_id", "tariff_ok", F.coalesce("seats_start", F.lit(NO_LIMIT)).alias("seats_start"), "price")
              .withColumn("part", F.pmod(F.xxhash64("screening_id"), F.lit(GROUPS))).groupBy("part").transformWithStateInPandas(Seats(), DECISION, "append", "none"))
    return unknown.unionByName(seated)


def stream_ticket_admission(spark: SparkSession, data_dir: str, source: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the admission stream over ``source`` to its end; return all decisions.

    Requests arrive in the order of their ids, in any number of batches.  One task serves
    a batch's requests for a group of screenings; ``max_files_per_trigger`` bounds a batch.  A
    run that is started again over the same ``out_dir`` goes on where it stopped.
    """
    decisions = ticket_decisions(Tables(spark, data_dir), request_stream(spark, source, "box_office_requests", max_files_per_trigger))
    before = spark.conf.get(STORE_SETTING)
    spark.conf.set(STORE_SETTING, KEYED_STORE)
    try:
        run_to_end(decisions.writeStream.format("parquet").option("path", f"{out_dir}/decisions"), f"{out_dir}/_checkpoint")
    finally:
        spark.conf.set(STORE_SETTING, before)
    return spark.read.schema(DECISION).parquet(f"{out_dir}/decisions").distinct().select(
        "request_id", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"), "reason",
        F.col("price").alias("price_paid"))
