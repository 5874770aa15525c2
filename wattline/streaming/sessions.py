"""Session starts and stops over the request log read as a stream.

Each release of calls (see :mod:`wattline.streaming.releases`) is decided connector by
connector in request order, against the tables as earlier releases left them. A stop may name
any session, also one that started earlier in the stream or in the same release. Idempotency
keys are matched within the connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.operators import sessions as ss
from wattline.session import materialize
from wattline.sources import requests as rq
from wattline.sources.schemas import TABLES
from wattline.sources.tables import decode_price_snapshot
from wattline.streaming import releases
from wattline.streaming.folds import Charging, decide_in_order

ROUTES = [rq.START, rq.STOP]
OUTCOMES = T.StructType([T.StructField("req_id", T.LongType()), T.StructField("reason", T.StringType()),
                         T.StructField("session_id", T.LongType()), T.StructField("total_amount", T.DecimalType(10, 2))])
CHANGED = ("sessions", "connectors", "bookings")


def _us(c: str):
    return F.unix_micros(F.col(c).cast("timestamp"))


def decide_sessions(calls: DataFrame, sessions: DataFrame, bookings: DataFrame, connectors: DataFrame) -> dict[str, DataFrame]:
    """Apply start and stop calls together, one at a time in request order.

    Returns ``outcomes`` and the changed rows of ``sessions``, ``connectors`` and ``bookings``.
    """
    starts = ss.check_start_booking(rq.parse_body(calls.where(F.col("route") == rq.START), rq.START), bookings)
    place = connectors.select(F.col("id").alias("connector_id"), F.col("station_id").alias("_cstation"))
    starts = materialize(starts.join(place, "connector_id", "left"))
    energy = F.col("energy_kwh")
    stops = (rq.parse_body(calls.where(F.col("route") == rq.STOP), rq.STOP)
             .withColumn("usable", F.coalesce(~F.isnan(energy) & energy.between(0, ss.MAX_ENERGY_KWH), F.lit(False))))
    # The table may be far larger than a release, so the sessions that it stops are looked up once.
    named = materialize(sessions.join(stops.select(F.col("path_id").alias("id")), "id", "left_semi"))
    known = named.select(F.col("id").alias("path_id"), "connector_id", F.lit(True).alias("known"))
    stops = materialize(stops.join(known, "path_id", "left"))
    touched = starts.select("connector_id").unionByName(stops.select("connector_id")).where("connector_id IS NOT NULL").distinct()
    live = sessions.where("status = 'active'").join(starts.where("idempotency_key <> ''").select("connector_id"), "connector_id", "left_semi")
    rows = [connectors.join(touched.select(F.col("connector_id").alias("id")), "id", "left_semi")
            .select(F.col("id").alias("connector_id"), F.lit("connector").alias("kind"), "status")]
    rows += [part.select("connector_id", F.lit("session").alias("kind"), F.col("id").alias("row_id"), "user_id", "status",
                         _us("start_time").alias("began"), decode_price_snapshot("tariff_snapshot", True)[4].alias("key"))
             for part in (live, named)]
    rows.append(starts.where("body_ok").select(
        "connector_id", F.lit("start").alias("kind"), _us("req_ts").alias("at"), "req_id", "user_id", "booking_id",
        F.col("idempotency_key").alias("key"), F.col("booking_reason").alias("reason")))
    stop_rows = stops.where("usable").select("connector_id", F.lit("stop").alias("kind"), _us("req_ts").alias("at"), "req_id",
                                             "user_id", F.col("path_id").alias("row_id"), "known")
    rows.append(stop_rows.where("known").drop("known"))
    fixed = rows[0]
    for part in rows[1:]:
        fixed = fixed.unionByName(part, allowMissingColumns=True)
    fixed = materialize(fixed)
    strays = stop_rows.where("known IS NULL").drop("known", "connector_id")

    def decide(routes: DataFrame | None) -> DataFrame:
        routed = [] if routes is None else [strays.join(routes, "req_id")]
        return decide_in_order(fixed if not routed else fixed.unionByName(routed[0], allowMissingColumns=True), Charging)

    decided, ids = releases.settle(decide, strays.select("req_id", F.col("row_id").alias("path_id")), sessions)
    answers = materialize(decided.join(ids, "ref", "left").select("req_id", "reason", "creates", F.coalesce("found_id", "new_id").alias("session_id")))

    started = starts.join(answers, "req_id", "left").withColumn("reason", F.when(~F.col("body_ok"), F.lit("bad_request")).otherwise(F.col("reason")))
    won = started.where("creates")
    # A booking can be used on its own connector only; calls for another one learn of it here.
    uses = won.where("booking_id IS NOT NULL").select("booking_id", F.struct("req_ts", "req_id").alias("used"))
    spent = (F.col("reason") == "connector_mismatch") & (F.col("used") < F.struct("req_ts", "req_id"))
    start_outcomes = started.join(uses, "booking_id", "left").select(
        "req_id", F.when(spent, F.lit("booking_not_active")).otherwise(F.col("reason")).alias("reason"), "session_id",
        F.lit(None).cast("decimal(10,2)").alias("total_amount"))

    new = materialize(ss.session_rows(won, connectors).select(TABLES["sessions"].fieldNames()))
    after = named.select(TABLES["sessions"].fieldNames()).unionByName(new)
    answered = answers.select("req_id", "reason", F.lit(True).alias("answered"))
    ended = stops.drop("connector_id", "known").join(answered, "req_id", "left").withColumn(
        "reason", F.when(~F.col("usable"), F.lit("bad_energy")).when(F.col("answered").isNull(), F.lit("not_found"))
        .otherwise(F.col("reason")))
    accepted = materialize(ss.rate(ss.validate_stops(ended.where("reason IS NULL"), after)))
    stop_outcomes = ended.join(accepted.select("req_id", "total_amount"), "req_id", "left").select(
        "req_id", "reason", F.col("path_id").alias("session_id"), "total_amount")

    def events(of: str, started_as: str, stopped_as: str) -> DataFrame:
        return (won.select(F.col(of).alias("id"), F.lit(started_as).alias("status"), "req_ts", "req_id")
                .unionByName(accepted.select(F.col(of).alias("id"), F.lit(stopped_as).alias("status"), "req_ts", "req_id")))

    closed = ss.close_sessions(after, accepted)
    changed = accepted.select(F.col("session_id").alias("id")).unionByName(new.select("id"))
    return {"outcomes": start_outcomes.unionByName(stop_outcomes),
            "sessions": closed.join(changed, "id", "left_semi"),
            "connectors": releases.last_status(connectors, events("connector_id", "in_use", "available")),
            "bookings": releases.last_status(bookings, events("booking_id", "in_progress", "completed"))}


def run_session_stream(spark: SparkSession, source: str, tables: dict[str, DataFrame], root: str,
                       lateness: str = releases.LATENESS, max_files_per_trigger: int = 1) -> dict:
    """Run the stream to the end of ``source``; returns the number of calls dropped as late.

    Outcomes and changed rows are written under ``root``; a later run there resumes.
    """
    def step(calls: DataFrame, number: int) -> dict[str, DataFrame]:
        now = {name: releases.as_of(tables[name], root, name, number) for name in CHANGED}
        return decide_sessions(calls, **now)

    calls = releases.calls_in_order(spark, source, ROUTES, lateness, max_files_per_trigger)
    return releases.run_releases(calls, step, root, {"outcomes": OUTCOMES, **{name: TABLES[name] for name in CHANGED}})


def session_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """``req_id, reason, session_id, total_amount`` of every released call."""
    return releases.recorded(spark, root, "outcomes", OUTCOMES).drop("release")
