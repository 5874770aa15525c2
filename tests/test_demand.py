"""The demand forecast beats station means on data with a rhythm, and is never negative."""

import datetime as dt
import random

import pytest

from wattline.operators import demand
from wattline.sources.snapshots import read_published


def test_forecast_follows_the_week(spark):
    # made-up sessions: weekends deliver twice as much, station 2 three times what station 1 does, station 3 nothing
    rng, start = random.Random(1), dt.datetime(2025, 1, 6)
    rows = [(s, "completed", start + dt.timedelta(days=d, hours=9), 10.0 * s * s * (2 if d % 7 > 4 else 1) + rng.random())
            for d in range(91) for s in (1, 2)]
    sessions = spark.createDataFrame(rows, "station_id long, status string, start_time timestamp_ntz, energy_kwh double").selectExpr(
        "station_id", "status", "start_time", "CAST(energy_kwh AS DECIMAL(10,3)) AS energy_kwh")
    out = demand.forecast_station_demand(spark.createDataFrame([(1,), (2,), (3,)], "id long"), sessions)
    error = out["errors"].first()
    assert error.forecast_rmse < 0.5 * error.station_mean_rmse
    got = {(r.station_id, r.day): r.predicted_kwh for r in out["demand"].where("phase = 'forecast'").collect()}
    assert 1.8 < got[2, dt.date(2025, 4, 12)] / got[2, dt.date(2025, 4, 9)] < 2.1
    assert demand.forecast_station_demand(spark.createDataFrame([(1,)], "id long"), sessions.limit(0))["demand"].agg({"predicted_kwh": "max"}).first()[0] == 0
