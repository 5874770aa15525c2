"""Requests that build on earlier ones of the same batch, and values that fit no column, on small made-up rows."""

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wattline.functions.ordering import laid_out, running
from wattline.operators import accounts, bookings
from wattline.plans import billing
from wattline.plans.common import table
from wattline.sources.snapshots import read_published

T0 = dt.datetime(2025, 4, 8)
TOKENS = "id long, user_id long, token_hash string, expires_at timestamp_ntz, revoked_at timestamp_ntz, created_at timestamp_ntz"
REFRESH = "req_id long, req_ts timestamp_ntz, user_id long, refresh_token string, new_refresh_token string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


def test_a_successor_can_be_rotated_in_the_same_batch(spark):
    tokens = spark.createDataFrame([(1, 7, sha("a"), minutes(10**5), None, T0), (2, 8, sha("x"), minutes(5), None, T0)], TOKENS)
    calls = [(1, 7, "c", "early"),   # not made yet
             (2, 7, "a", "b"), (3, 7, "b", "c"), (4, 7, "c", "d"), (5, 7, "b", "again"),
             (6, 8, "d", "other"),   # another user's token
             (7, 8, "x", "y"), (8, 8, "y", "z"),  # expired, so nothing is made
             (9, 7, "d", None), (10, 7, "d", "a"), (11, 7, "a", "e")]  # the first token returns
    table = spark.createDataFrame([(i, minutes(10 * i), *rest) for i, *rest in calls], REFRESH)
    out = accounts.rotate_tokens(table, tokens)
    assert {r.req_id: r.reason for r in out["outcomes"].collect()} == {
        1: "token_unknown", 2: None, 3: None, 4: None, 5: "token_revoked", 6: "token_unknown", 7: "token_expired",
        8: "token_unknown", 9: "bad_request", 10: None, 11: None}
    live = {r.token_hash for r in out["tokens"].where("revoked_at IS NULL").collect()}
    assert live == {sha("x"), sha("e")}
    revoked = {(r.id, r.revoked_at) for r in out["tokens"].where("revoked_at IS NOT NULL").collect()}
    assert revoked == {(1, minutes(20)), (3, minutes(30)), (4, minutes(40)), (5, minutes(100)), (6, minutes(110))}


def test_random_chains_equal_one_request_at_a_time(spark):
    rng = random.Random(3)
    names = "abcdefgh"
    stored = [(i, rng.randint(1, 3), sha(rng.choice(names)), minutes(rng.choice([60, 10**5])), rng.choice([None, None, T0]), T0) for i in range(9)]
    calls = [(i, minutes(i // 2), rng.randint(1, 3), rng.choice(names), rng.choice([*names, None])) for i in range(250)]
    ledger, want = [list(t) for t in stored], {}
    for i, at, user, token, new in calls:
        known = [t for t in ledger if t[1] == user and t[2] == sha(token)]
        live = [t for t in known if t[4] is None]
        want[i] = ("token_unknown" if not known else "token_revoked" if not live else "token_expired" if max(t[3] for t in live) < at
                   else "bad_request" if new is None else None)
        if want[i] is None:
            for t in live:
                t[4] = at
            ledger.append([0, user, sha(new), at + dt.timedelta(days=30), None, at])
    out = accounts.rotate_tokens(spark.createDataFrame(calls, REFRESH), spark.createDataFrame(stored, TOKENS))
    assert {r.req_id: r.reason for r in out["outcomes"].collect()} == want
    key = str
    assert sorted([tuple(r[1:]) for r in out["tokens"].collect()], key=key) == sorted([tuple(t[1:]) for t in ledger], key=key)


VEHICLE = ("id long, user_id long, make string, model string, year int, battery_capacity_kwh decimal(10,2), connector_type string, "
           "license_plate string, is_default boolean, created_at timestamp_ntz, updated_at timestamp_ntz")
CALL = ("req_id long, req_ts timestamp_ntz, user_id long, path_id long, make string, model string, year long, "
        "battery_capacity_kwh double, connector_type string, license_plate string, is_default boolean")


def test_a_default_add_touches_all_vehicles_its_owner_has_by_then(spark):
    vehicles = spark.createDataFrame([(1, 7, "m", "x", 2020, None, None, None, True, T0, T0), (2, 8, "m", "x", 2020, None, None, None, True, T0, T0)], VEHICLE)
    adds = [(1, minutes(1), 7, None, "new", None, 2021, 1e9, None, None, False),  # the capacity fits no column
            (2, minutes(2), 7, None, "new", None, 10**12, 50.0, None, None, True), (3, minutes(3), 7, None, "new", None, None, None, None, None, False)]
    rows = {r.id: r for r in accounts.add_vehicles(spark.createDataFrame(adds, CALL), vehicles)["vehicles"].collect()}
    assert {i: (r.is_default, r.updated_at) for i, r in rows.items()} == {
        1: (False, minutes(2)), 2: (True, T0), 3: (False, minutes(2)), 4: (True, minutes(2)), 5: (False, minutes(3))}
    assert rows[3].battery_capacity_kwh is None and rows[3].year == 2021 and rows[4].year is None


def test_one_bad_value_does_not_stop_the_patches(spark):
    vehicles = spark.createDataFrame([(1, 7, "m", "x", 2020, None, None, None, True, T0, T0)], VEHICLE)
    patches = [(1, minutes(1), 7, 1, None, None, 2022, 60.5, None, None, None), (2, minutes(2), 7, 1, "n", None, 10**12, 1e9, None, None, None)]
    row = accounts.patch_vehicles(spark.createDataFrame(patches, CALL), vehicles)["vehicles"].first()
    assert (row.make, row.year, float(row.battery_capacity_kwh), row.updated_at) == ("n", 2022, 60.5, minutes(2))


@pytest.mark.parametrize("before", [False, True])
def test_running_values_cross_partitions(spark, before):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.8 else rng.choice(["a", "b", None]), i, rng.choice([None, *range(50)])) for i in range(400)]
    laid = laid_out(spark.createDataFrame(rows, "g string, i long, v long"), ["g"], [F.col("i")], partitions=7)
    top = running(laid, ["g"], [F.col("i")], "top", F.col("v"), before=before)
    got = {r.i: (r.top, r.total) for r in running(top, ["g"], [F.col("i")], "total", F.col("v"), "sum", before).collect()}
    for g, i, _ in rows:
        seen = [v for h, j, v in rows if h == g and (j < i or (j == i and not before)) and v is not None]
        assert got[i] == ((max(seen), sum(seen)) if seen else (None, None))


def test_free_slots_of_a_busy_connector(spark):
    rng = random.Random(2)
    spans = [(rng.randint(-50, 900), rng.randint(-20, 60)) for _ in range(40)] + [(300, 0), (1000, 5), (0, 0)]
    booked = spark.createDataFrame([(i, 1, "confirmed", minutes(a), minutes(a + d)) for i, (a, d) in enumerate(spans)] + [
        (90, 1, "cancelled", T0, minutes(999)), (91, 2, "pending", T0, None), (92, 3, "pending", T0, minutes(9))],
        "id long, connector_id long, status string, start_time timestamp_ntz, end_time timestamp_ntz")
    sessions = spark.createDataFrame([(1, "active", minutes(950), None), (2, "completed", T0, None)],
                                     "connector_id long, status string, start_time timestamp_ntz, end_time timestamp_ntz")
    connectors = spark.createDataFrame([(1, 5, "reserved"), (2, 5, None), (3, 5, "offline")], "id long, station_id long, status string")
    got = sorted((r.connector_id, r.free_from, r.free_to) for r in
                 bookings.free_slots(connectors, booked, sessions, T0.isoformat(), minutes(1000).isoformat()).collect())
    taken = [(min(a, a + d), max(a, a + d)) for a, d in spans] + [(950, 2000)]
    free = [m for m in range(1000) if not any(a <= m < b for a, b in taken)]
    cuts = {a for a, b in taken if a == b}
    want = []
    for m in free:
        if want and want[-1][1] == m and m not in cuts:
            want[-1][1] = m + 1
        else:
            want.append([m, m + 1])
    assert got == [(1, minutes(a), minutes(b)) for a, b in want] + [(2, T0, minutes(1000))]


def test_statements_carry_balances_and_set_entries_aside(spark, data_root, tmp_path):
    data_dir, root = str(data_root / "odd"), f"file://{tmp_path}/statements"
    rows = billing.monthly_statements_job(spark, data_dir, root).orderBy("user_id", "month").collect()
    for one, following in zip(rows, rows[1:]):
        if one.user_id == following.user_id:
            assert following.opening_balance == one.closing_balance and (one.month + dt.timedelta(days=31)).replace(day=1) == following.month
        else:
            assert following.opening_balance == 0 and one.month == max(r.month for r in rows)
    aside = read_published(spark, root, "monthly_statements_set_aside")
    assert aside.where("user_id IS NOT NULL AND created_at IS NOT NULL AND coalesce(charged, paid) IS NOT NULL").count() == 0
