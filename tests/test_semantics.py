"""Golden cases for the rules that are easy to get wrong, on small hand-built rows."""

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F
from wattline.functions.money import rate_amounts
from wattline.functions.ordering import assign_ids
from wattline.operators import bookings, sessions
from wattline.sources.schemas import TABLES

T0 = dt.datetime(2025, 4, 7, 0, 0)


def h(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def empty(spark, name):
    return spark.createDataFrame([], TABLES[name])


def connectors_df(spark, rows):
    full = [(cid, sid, "Bay", "CCS2", "DC", Decimal("50.00"), Decimal("0.3500"), Decimal("0.0000"), status, T0, T0)
            for cid, sid, status in rows]
    return spark.createDataFrame(full, TABLES["connectors"])


def booking_requests(spark, rows):
    """rows: (req_id, req_ts, user_id, station_id, connector_id, start text, end text)."""
    schema = ("req_id long, req_ts timestamp_ntz, user_id long, vehicle_id long, station_id long, connector_id long, "
              "start_time string, end_time string, body_ok boolean")
    return spark.createDataFrame([(r[0], r[1], r[2], None, r[3], r[4], r[5], r[6], True) for r in rows], schema)


def test_admission_is_sequential(spark):
    # A overlaps B and B overlaps C: B is refused, so it blocks nothing and C is admitted.
    reqs = booking_requests(spark, [
        (1, h(0), 7, 10, 100, "2025-04-08T00:00:00", "2025-04-08T02:00:00"),
        (2, h(1), 7, 10, 100, "2025-04-08T01:00:00", "2025-04-08T04:00:00"),
        (3, h(2), 7, 10, 100, "2025-04-08T03:00:00", "2025-04-08T05:00:00"),
    ])
    out = bookings.admit_bookings(reqs, empty(spark, "bookings"), empty(spark, "sessions"),
                                  connectors_df(spark, [(100, 10, "available")]))
    got = {r.req_id: (r.reason, r.booking_id) for r in out["outcomes"].collect()}
    assert got == {1: (None, 1), 2: ("slot_taken", None), 3: (None, 2)}
    new = out["new_bookings"].collect()
    assert {r.status for r in new} == {"confirmed"}
    assert all('"max_power_kw":50.00' in r.pricing_snapshot for r in new)


def test_booking_overlap_is_half_open_and_session_overlap_closed(spark):
    existing = spark.createDataFrame(
        [(1, 5, None, 10, 100, "confirmed", h(10), h(11), None, T0, T0)], TABLES["bookings"])
    active = spark.createDataFrame(
        [(1, 5, None, 10, 200, None, "active", h(10), None, None, None, None, "client", T0, T0)], TABLES["sessions"])
    reqs = spark.createDataFrame([
        (1, 100, h(11), h(12)), (2, 100, h(10) + dt.timedelta(minutes=59), h(12)),
        (3, 200, h(9), h(10)), (4, 200, h(9), h(10) - dt.timedelta(minutes=1)), (5, 200, h(24 * 7), h(24 * 7 + 1)),
    ], "req_id long, connector_id long, start_time timestamp_ntz, end_time timestamp_ntz")
    taken = {r.req_id: r.slot_taken for r in bookings.booking_conflicts(reqs, existing).collect()}
    busy = {r.req_id: r.active_session for r in bookings.session_conflicts(reqs, active).collect()}
    assert taken[1] is False and taken[2] is True
    assert busy[3] is True and busy[4] is False and busy[5] is True


def test_window_limits(spark):
    reqs = booking_requests(spark, [
        (1, T0, 1, 1, 1, "2025-04-08T10:00:00", "2025-04-08T10:00:00"),
        (2, T0, 1, 1, 1, "2025-04-08T10:00:00", "2025-04-09T10:00:00"),
        (3, T0, 1, 1, 1, "2025-04-08T10:00:00", "2025-04-09T10:00:00.000001"),
        (4, T0, 1, 1, 1, "2025-04-08T10:00:00+05:30", "2025-04-08T06:00:00Z"),
        (5, T0, 1, 1, 1, "tomorrow", "2025-04-09T10:00:00"),
    ])
    got = {r.req_id: r for r in bookings.validate_booking_windows(reqs).collect()}
    assert got[1].reason == "bad_window"
    assert got[2].reason is None
    assert got[3].reason == "window_too_long"
    assert got[4].start_time == dt.datetime(2025, 4, 8, 4, 30) and got[4].reason is None
    assert got[5].reason == "bad_request"


def test_exact_rating(spark):
    df = spark.createDataFrame([
        (1, 20.0, Decimal("0.3500"), Decimal("0.6000"), 90_000_000),
        (2, 2.61, Decimal("0.4000"), Decimal("0.0000"), 0),
        (3, 10.5, Decimal("0.3500"), None, 0),
    ], "id long, kwh double, p decimal(10,4), m decimal(10,4), us long")
    amount, tax, total = rate_amounts(F.col("kwh"), F.col("p"), F.col("m"), F.col("us"))
    got = {r.id: (r.a, r.t, r.s) for r in df.select("id", amount.alias("a"), tax.alias("t"), total.alias("s")).collect()}
    assert got[1] == (Decimal("7.90"), Decimal("0.79"), Decimal("8.69"))
    assert got[2] == (Decimal("1.04"), Decimal("0.10"), Decimal("1.15"))
    assert got[3] == (Decimal("3.68"), Decimal("0.37"), Decimal("4.04"))


def test_invoice_due_date_crosses_month(spark):
    from wattline.operators.billing import issue_invoices

    rated = spark.createDataFrame([(1, dt.datetime(2024, 1, 31, 23, 59), 9, 3, Decimal("1.00"), Decimal("0.10"),
                                    Decimal("1.10"))],
                                  "req_id long, req_ts timestamp_ntz, session_id long, user_id long, "
                                  "amount decimal(10,2), tax_amount decimal(10,2), total_amount decimal(10,2)")
    row = issue_invoices(rated, empty(spark, "invoices")).collect()[0]
    assert row.due_date == dt.date(2024, 3, 1) and row.status == "pending" and row.invoice_id == 1


def _stations(spark, points):
    rows = [(i, f"s{i}", None, None if lat is None else Decimal(str(lat)), Decimal(str(lng)), None, None, "active",
             T0, T0) for i, (lat, lng) in enumerate(points, start=1)]
    return spark.createDataFrame(rows, TABLES["stations"])


def _banner(i, priority, low=None, high=None, role="all", city=None):
    return (i, f"b{i}", None, f"img/{i}", None, None, priority, True, None, None, role, city, None, low, high, 1, T0, T0)


def test_replay_and_connector_claim_in_one_batch(spark):
    starts = spark.createDataFrame([
        (1, h(1), 5, "key-a", 100, None, None, True),
        (2, h(2), 5, "key-a", 200, None, None, True),
        (3, h(3), 6, None, 100, None, None, True),
        (4, h(4), 6, None, 200, None, None, True),
    ], "req_id long, req_ts timestamp_ntz, user_id long, idempotency_key string, connector_id long, "
       "booking_id long, vehicle_id long, body_ok boolean")
    out = sessions.start_sessions(spark, starts, empty(spark, "sessions"), empty(spark, "bookings"),
                                  connectors_df(spark, [(100, 10, "available"), (200, 20, "available")]))
    got = {r.req_id: (r.reason, r.session_id) for r in out["outcomes"].collect()}
    # The retry on another connector replays the first session; user 6 loses connector 100 but wins 200.
    assert got == {1: (None, 1), 2: ("replayed", 1), 3: ("connector_unavailable", None), 4: (None, 2)}
    status = {r.id: r.status for r in out["connectors"].collect()}
    assert status == {100: "in_use", 200: "in_use"}


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(i, T0 + dt.timedelta(minutes=(i * 37) % 500)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "req_id long, req_ts timestamp_ntz")
    base = spark.createDataFrame([(41,)], "id long")
    a = {r.req_id: r.id for r in assign_ids(df.repartition(1), base).collect()}
    b = {r.req_id: r.id for r in assign_ids(df.repartition(7, "req_id"), base).collect()}
    ordered = [rid for rid, _ in sorted(rows, key=lambda r: (r[1], r[0]))]
    assert a == b == {rid: 41 + i for i, rid in enumerate(ordered, start=1)}


def test_ranking_splits_large_groups_the_same_way(spark):
    from wattline.functions.ordering import ranked

    # One hot group and many small ones; the ranks must not depend on the partitioning.
    rows = [(1 if i % 3 else i, T0 + dt.timedelta(minutes=(i * 37) % 900), i) for i in range(1, 3000)]
    df = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, id long")
    order = [F.col("ts").desc_nulls_first(), F.col("id").desc()]
    plain = {r.id: r.position for r in ranked(df, ["user_id"], order).collect()}
    split = {r.id: r.position for r in ranked(df, ["user_id"], order, partitions=3).collect()}
    flat = {r.id: r.position for r in ranked(df, [], [F.col("ts"), F.col("id")]).collect()}
    want = {}
    for uid in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == uid), key=lambda r: (r[1], r[2]), reverse=True)
        want.update({r[2]: i for i, r in enumerate(mine, start=1)})
    assert plain == split == want
    assert flat == {r[2]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2])), start=1)}


def test_admission_of_a_busy_connector_equals_one_by_one(spark):
    """One connector holds most requests, in one chain of windows that spans many Arrow batches."""
    rng = random.Random(4)
    day = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(600):
        start = day + dt.timedelta(minutes=rng.randrange(3000))
        rows.append((i, day + dt.timedelta(seconds=rng.randrange(200)), 7 if i % 4 else i % 3, start,
                     start + dt.timedelta(minutes=rng.randrange(5, 90)), rng.random() < 0.1))
    want, admitted = {}, []
    for req_id, _, connector, start, end, busy in sorted(rows, key=lambda r: (r[1], r[0])):
        if any(c == connector and s < end and start < e for c, s, e in admitted):
            want[req_id] = "slot_taken"
        elif busy:
            want[req_id] = "active_session"
        else:
            want[req_id] = None
            admitted.append((connector, start, end))
    frame = spark.createDataFrame(rows, "req_id long, req_ts timestamp_ntz, connector_id long, start_time timestamp_ntz, "
                                        "end_time timestamp_ntz, active_session boolean")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = {r.req_id: r.fold_reason for r in bookings.admission_fold(frame).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == want
