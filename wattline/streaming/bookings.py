"""Booking admission and cancellation over the request log read as a stream.

Each release of calls (see :mod:`wattline.streaming.releases`) is decided connector by
connector in request order, against the bookings as earlier releases left them. So a
cancellation frees its window for every later call. It names a booking by its id: one of the
table, or one admitted earlier in the stream, also in the same release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.intervals import with_days
from wattline.operators import bookings as bk
from wattline.session import materialize
from wattline.sources import requests as rq
from wattline.sources.schemas import TABLES
from wattline.streaming import releases
from wattline.streaming.folds import Calendar, decide_in_order

ROUTES = [rq.BOOKING, rq.CANCEL]
OUTCOMES = T.StructType([T.StructField("req_id", T.LongType()), T.StructField("reason", T.StringType()),
                         T.StructField("booking_id", T.LongType())])


def _us(c: str):
    return F.unix_micros(F.col(c).cast("timestamp"))


def decide_bookings(calls: DataFrame, bookings: DataFrame, sessions: DataFrame, connectors: DataFrame) -> dict[str, DataFrame]:
    """Apply booking and cancel calls together, one at a time in request order.

    Returns ``outcomes`` and the new and cancelled rows of ``bookings``.
    """
    asked = bk.parse_windows(rq.parse_body(calls.where(F.col("route") == rq.BOOKING), rq.BOOKING))
    asked = bk.check_booking_connector(asked, connectors).withColumn("refused", F.coalesce(
        F.when(~F.col("body_ok"), F.lit("bad_request")).otherwise(bk.window_reason()), F.col("connector_reason")))
    asked = materialize(asked)
    valid = asked.where("refused IS NULL")
    busy = bk.active_session_ids(valid, sessions).withColumn("reason", F.lit("active_session"))
    cancels = calls.where(F.col("route") == rq.CANCEL).select("req_id", "req_ts", "user_id", "path_id")
    # The table may be far larger than a release, so the bookings that it cancels are looked up once.
    named = materialize(bookings.join(cancels.select(F.col("path_id").alias("id")), "id", "left_semi"))
    known = named.select(F.col("id").alias("path_id"), "connector_id", F.lit(True).alias("known"))
    cancels = materialize(cancels.join(known, "path_id", "left"))
    wanted = with_days(valid.select("connector_id", "start_time", "end_time"), "start_time", "end_time", "_").select("connector_id", "_day")
    near = (with_days(bk.blocking_bookings(bookings), "start_time", "end_time", "_")
            .join(wanted, ["connector_id", "_day"], "left_semi"))
    columns = TABLES["bookings"].fieldNames()
    state = (near.select(columns).unionByName(named.select(columns)).dropDuplicates(["id"])
             .select("connector_id", F.lit("booking").alias("kind"), F.col("id").alias("row_id"), "user_id", "status",
                     _us("start_time").alias("began"), _us("end_time").alias("ended")))
    admits = valid.join(busy, "req_id", "left").select(
        "connector_id", F.lit("admit").alias("kind"), _us("req_ts").alias("at"), "req_id", "user_id",
        _us("start_time").alias("began"), _us("end_time").alias("ended"), "reason")
    cancel_rows = cancels.select("connector_id", F.lit("cancel").alias("kind"), _us("req_ts").alias("at"), "req_id", "user_id",
                                 F.col("path_id").alias("row_id"), "known")
    strays = cancel_rows.where("known IS NULL").drop("known", "connector_id")
    fixed = materialize(state.unionByName(admits, allowMissingColumns=True)
                        .unionByName(cancel_rows.where("known").drop("known"), allowMissingColumns=True))

    def decide(routes: DataFrame | None) -> DataFrame:
        rows = fixed if routes is None else fixed.unionByName(strays.join(routes, "req_id"), allowMissingColumns=True)
        return decide_in_order(rows, Calendar)

    decided, ids = releases.settle(decide, strays.select("req_id", F.col("row_id").alias("path_id")), bookings)
    answers = decided.select("req_id", "reason", F.lit(True).alias("answered"))
    admitted = ids.withColumnRenamed("ref", "req_id")
    asked = asked.join(answers, "req_id", "left").join(admitted, "req_id", "left")
    cancelled = cancels.join(answers, "req_id", "left").withColumn(
        "reason", F.when(F.col("answered").isNull(), F.lit("not_cancellable")).otherwise(F.col("reason")))
    outcomes = (asked.select("req_id", F.coalesce("refused", "reason").alias("reason"), F.col("new_id").alias("booking_id"))
                .unionByName(cancelled.select("req_id", "reason", F.lit(None).cast("long").alias("booking_id"))))
    won = asked.where("new_id IS NOT NULL")
    prices = bk.snapshot_prices(won.select("req_id", "req_ts", "connector_id"), connectors).drop("req_ts")
    new = (won.join(prices, "req_id")
           .select(F.col("new_id").alias("id"), "user_id", "vehicle_id", "station_id", "connector_id",
                   F.lit("confirmed").alias("status"), "start_time", "end_time", bk.snapshot_json(False).alias("pricing_snapshot"),
                   F.col("req_ts").alias("created_at"), F.col("req_ts").alias("updated_at")))
    gone = cancelled.where("reason IS NULL").select(F.col("path_id").alias("id"), F.lit("cancelled").alias("status"), "req_ts", "req_id")
    freed = releases.last_status(named.select(columns).unionByName(new.select(columns)), gone)
    return {"outcomes": outcomes,
            "bookings": new.select(columns).join(gone.select("id"), "id", "left_anti").unionByName(freed)}


def run_booking_stream(spark: SparkSession, source: str, tables: dict[str, DataFrame], root: str,
                       lateness: str = releases.LATENESS, max_files_per_trigger: int = 1) -> dict:
    """Run the stream to the end of ``source``; returns the number of calls dropped as late.

    Outcomes and changed bookings are written under ``root``; a later run there resumes.
    """
    def step(calls: DataFrame, number: int) -> dict[str, DataFrame]:
        bookings = releases.as_of(tables["bookings"], root, "bookings", number)
        return decide_bookings(calls, bookings, tables["sessions"], tables["connectors"])

    calls = releases.calls_in_order(spark, source, ROUTES, lateness, max_files_per_trigger)
    return releases.run_releases(calls, step, root, {"outcomes": OUTCOMES, "bookings": TABLES["bookings"]})


def booking_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """``req_id, reason, booking_id`` of every released call."""
    return releases.recorded(spark, root, "outcomes", OUTCOMES).drop("release")
