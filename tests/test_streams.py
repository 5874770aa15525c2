"""Streams of session and booking calls over a few made-up rows, also stopped and started again part way."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest

from wattline.sources import requests as rq
from wattline.sources.schemas import TABLES
from wattline.streaming import bookings as sb
from wattline.streaming import releases
from wattline.streaming import sessions as ss

T0 = dt.datetime(2025, 4, 7, 8)


def frame(spark, name, rows):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def call(req_id, minute, route, user, path=None, key=None, **body):
    at = T0 + dt.timedelta(minutes=minute)
    return {"req_id": req_id, "req_ts": at, "received_at": at, "route": route, "user_id": user, "path_id": path,
            "idempotency_key": key, "body": json.dumps(body)}


def arrive(spark, source, *files):
    for rows in files:
        frame(spark, "api_requests", rows).coalesce(1).write.mode("append").parquet(source)


# Far-future calls on a route that the streams ignore: the second releases all that is held.
FLUSH = [[call(-n, 10 ** 6, "other", None)] for n in (1, 2)]


@pytest.fixture(scope="module")
def tables(spark):
    connectors = [{"id": 1, "station_id": 9, "status": "available", "price_per_kwh": Decimal("0.5"), "price_per_minute": Decimal("0.1")},
                  {"id": 2, "station_id": 9, "status": "available"}, {"id": 3, "station_id": 9, "status": "offline"}]
    sessions = [{"id": 40, "user_id": 5, "connector_id": 3, "status": "active", "start_time": T0}]
    bookings = [{"id": 70, "user_id": 5, "station_id": 9, "connector_id": 1, "status": "confirmed",
                 "start_time": T0 + dt.timedelta(days=1), "end_time": T0 + dt.timedelta(days=1, hours=2)}]
    return {"connectors": frame(spark, "connectors", connectors), "sessions": frame(spark, "sessions", sessions),
            "bookings": frame(spark, "bookings", bookings)}


SESSION_FILES = [
    [call(2, 10, rq.STOP, 5, 41, energy_kwh=10), call(1, 0, rq.START, 5, key="a", connector_id=1),
     call(3, 11, rq.START, 6, connector_id=1), call(1, 0, rq.START, 5, key="a", connector_id=1)],
    # 42 exists only because the stop of 41 freed the connector; its own stop comes in a later file
    [call(4, 12, rq.STOP, 6, 41, energy_kwh=1), call(5, 13, rq.START, 7, connector_id=1), call(6, 100, rq.START, 7, connector_id=2)],
    [call(7, 200, rq.STOP, 6, 42, energy_kwh=2), call(8, 201, rq.STOP, 6, 42, energy_kwh=2), call(9, 202, rq.STOP, 7, 99, energy_kwh=2)],
]
SESSION_OUTCOMES = {
    1: (None, 41, None), 2: (None, 41, Decimal("6.60")), 3: (None, 42, None), 4: ("not_found", 41, None),
    5: ("connector_unavailable", None, None), 6: (None, 43, None), 7: (None, 42, Decimal("21.89")),
    8: ("session_not_active", 42, None), 9: ("not_found", 99, None),
}


def session_results(spark, root):
    return {r.req_id: (r.reason, r.session_id, r.total_amount) for r in ss.session_outcomes(spark, root).collect()}


def test_sessions_started_in_the_stream_can_be_stopped(spark, tables):
    folder = tempfile.mkdtemp(prefix="sessions-", dir="/tmp")
    arrive(spark, f"{folder}/in", *SESSION_FILES[:2])
    ss.run_session_stream(spark, f"{folder}/in", tables, f"{folder}/run")
    assert 7 not in session_results(spark, f"{folder}/run")
    arrive(spark, f"{folder}/in", SESSION_FILES[2], *FLUSH)
    ss.run_session_stream(spark, f"{folder}/in", tables, f"{folder}/run")
    assert session_results(spark, f"{folder}/run") == SESSION_OUTCOMES
    after = {r.id: r.status for r in releases.as_of(tables["sessions"], f"{folder}/run", "sessions", 99).collect()}
    assert after == {40: "active", 41: "completed", 42: "completed", 43: "active"}


def window(day, start, end):
    return {f"{n}_time": (T0 + dt.timedelta(days=day, hours=h)).isoformat() + "Z" for n, h in (("start", start), ("end", end))}


def test_cancelled_bookings_free_their_window(spark, tables):
    book = {"station_id": 9, "connector_id": 1}
    calls = [call(71, 0, rq.BOOKING, 6, **book, **window(1, 1, 3)),  # taken by 70
             call(72, 1, rq.BOOKING, 6, **book, **window(2, 0, 2)),  # becomes 71
             call(73, 2, rq.CANCEL, 6, 72),  # not admitted yet
             call(74, 3, rq.CANCEL, 6, 71),
             call(75, 4, rq.BOOKING, 7, **book, **window(2, 1, 3)),  # becomes 72, in the freed window
             call(76, 5, rq.CANCEL, 7, 72), call(77, 6, rq.CANCEL, 7, 72), call(78, 7, rq.CANCEL, 5, 70),
             call(79, 8, rq.BOOKING, 6, **book, **window(1, 1, 3))]
    folder = tempfile.mkdtemp(prefix="bookings-", dir="/tmp")
    arrive(spark, f"{folder}/in", calls, *FLUSH)
    sb.run_booking_stream(spark, f"{folder}/in", tables, f"{folder}/run")
    got = {r.req_id: (r.reason, r.booking_id) for r in sb.booking_outcomes(spark, f"{folder}/run").collect()}
    assert got == {71: ("slot_taken", None), 72: (None, 71), 73: ("not_cancellable", None), 74: (None, None), 75: (None, 72),
                   76: (None, None), 77: ("not_cancellable", None), 78: (None, None), 79: (None, 73)}
    after = {r.id: r.status for r in releases.as_of(tables["bookings"], f"{folder}/run", "bookings", 99).collect()}
    assert after == {70: "cancelled", 71: "cancelled", 72: "cancelled", 73: "confirmed"}
