"""Nested lists, lookups by key and per-station statistics on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from wattline.operators import billing, bookings, sessions
from wattline.sources.schemas import TABLES

NOON = dt.datetime(2025, 4, 7, 12)


def rows(spark, name, *given):
    """A table with the given columns filled and all others null."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in given], schema)


@pytest.fixture(scope="module")
def sites(spark):
    return rows(spark, "stations", {"id": 1, "name": "Quay", "address": "1 Quay St", "status": "active", "latitude": Decimal(10), "longitude": Decimal(20)},
                {"id": 2, "name": None, "status": "inactive"},
                {"id": 3, "name": "Hill", "status": "active", "latitude": Decimal(10), "longitude": Decimal("20.1")})


@pytest.fixture(scope="module")
def plugs(spark):
    return rows(spark, "connectors", {"id": 12, "station_id": 1, "name": "B", "connector_type": "CCS", "status": "offline"},
                {"id": 11, "station_id": 1, "name": "A", "connector_type": "Type2", "price_per_kwh": Decimal("0.3500")},
                {"id": 13, "station_id": 9, "name": "lost"})


def test_booking_detail(spark, sites, plugs):
    booked = rows(spark, "bookings", {"id": 5, "user_id": 7, "station_id": 1, "connector_id": 11, "status": "confirmed"})
    keys = spark.createDataFrame([(5, 7), (5, 8), (6, 7)], "booking_id long, user_id long")
    got = {(r.booking_id, r.user_id): (r.reason, r.status, r.station_name, r.connector_name, r.connector_type)
           for r in bookings.booking_detail(keys, booked, sites, plugs).collect()}
    missing = ("not_found", None, None, None, None)
    assert got == {(5, 7): (None, "confirmed", "Quay", "A", "Type2"), (5, 8): missing, (6, 7): missing}


def test_invoice_detail(spark, sites, plugs):
    charged = rows(spark, "sessions", {"id": 3, "user_id": 7, "station_id": 1, "connector_id": 12, "start_time": NOON},
                   {"id": 4, "user_id": 7, "station_id": 1, "connector_id": 99, "start_time": NOON})
    issued = rows(spark, "invoices", {"id": 30, "user_id": 7, "session_id": 3}, {"id": 40, "user_id": 7, "session_id": 4})
    keys = spark.createDataFrame([(30, 7), (40, 7), (30, 8)], "invoice_id long, user_id long")
    got = {(r.invoice_id, r.user_id): (r.reason, r.station_name, r.connector_name, r.session_start)
           for r in billing.invoice_detail(keys, issued, charged, sites, plugs).collect()}
    # a session whose connector is gone adds no details
    assert got == {(30, 7): (None, "Quay", "B", NOON), (40, 7): (None, None, None, None), (30, 8): ("not_found", None, None, None)}


def test_energy_quantiles_and_drivers(spark):
    done = [{"id": i, "station_id": 1, "user_id": i % 40, "status": "completed", "energy_kwh": Decimal(i), "start_time": NOON,
             "end_time": NOON + dt.timedelta(minutes=2 * i)} for i in range(1, 201)]
    other = [{"id": 900, "station_id": 1, "user_id": None, "status": "active", "energy_kwh": Decimal(999), "start_time": NOON}]
    table = rows(spark, "sessions", *done, *other)
    (q,) = sessions.station_energy_quantiles(table).collect()
    assert (q.station_id, q.sessions) == (1, 200)
    assert abs(q.p50_energy - 100) <= 2 and abs(q.p95_energy - 190) <= 2
    assert abs(q.p50_minutes - 200) <= 4 and abs(q.p95_minutes - 380) <= 4
    (d,) = sessions.distinct_drivers_per_station(table).collect()
    assert (d.station_id, d.day, d.sessions) == (1, NOON.date(), 200) and abs(d.drivers - 40) <= 2


def test_windows_that_only_touch_do_not_conflict(spark):
    def at(hour):
        return NOON + dt.timedelta(hours=hour)

    taken = rows(spark, "bookings", {"id": 1, "connector_id": 11, "status": "confirmed", "start_time": at(0), "end_time": at(2)},
                 {"id": 2, "connector_id": 11, "status": "pending", "start_time": at(11), "end_time": at(14)},
                 {"id": 3, "connector_id": 11, "status": "cancelled", "start_time": at(4), "end_time": at(8)},
                 {"id": 4, "connector_id": 11, "status": "confirmed", "start_time": None, "end_time": at(8)})
    windows = {1: (-2, 0), 2: (2, 11), 3: (-2, 1), 4: (1, 2), 5: (13, 20), 6: (14, 15), 7: (-5, 18)}
    asked = spark.createDataFrame([(i, 11, at(a), at(b)) for i, (a, b) in windows.items()] + [(8, None, at(0), at(1))],
                                  "req_id long, connector_id long, start_time timestamp_ntz, end_time timestamp_ntz")
    got = {r.req_id: r.slot_taken for r in bookings.booking_conflicts(asked, taken).collect()}
    assert got == {1: False, 2: False, 3: True, 4: True, 5: True, 6: False, 7: True, 8: False}
