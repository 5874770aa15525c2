"""Charging sessions: start (replay, booking checks, connector claim), stop, rating, listings and audits.

Starting is order dependent: a start that succeeds claims its connector, and a
retry with the same idempotency key by the same caller is then a replay. A start
that would pass every check against the snapshot (a *candidate*) therefore wins
exactly when no earlier winner shares its connector or its (caller, key). The
winners form the lexicographically first independent set of that conflict
relation, computed in rounds: a candidate that comes first among the undecided
candidates of its connector and of its (caller, key) wins, and the later
candidates of those groups lose. Each round is two grouped minimums and two
joins; the loop ends when no candidate is undecided, and every round decides at
least the earliest undecided candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.money import duration_micros, rate_amounts
from wattline.functions.ordering import assign_ids, first_per_key, order_key
from wattline.operators.bookings import snapshot_json, snapshot_prices
from wattline.session import checkpoint_dir, materialize
from wattline.sources.tables import decode_price_snapshot

GRACE_MINUTES = 15
MAX_ENERGY_KWH = 200.0
TAX_RATE = 0.10
STARTABLE_BOOKING = ("pending", "confirmed")


def _key_col():
    return F.nullif(F.col("idempotency_key"), F.lit(""))


def match_idempotent_starts(starts: DataFrame, sessions: DataFrame) -> DataFrame:
    """For starts with a non-empty key: the caller's latest active snapshot session with that key."""
    keyed = starts.where(_key_col().isNotNull()).select("req_id", "user_id", "idempotency_key")
    snapshot_key = decode_price_snapshot("tariff_snapshot", True)[4]
    active = (sessions.where(F.col("status") == "active")
              .select(F.col("id").alias("_sid"), F.col("user_id").alias("_uid"), "start_time",
                      snapshot_key.alias("_key")))
    # Latest start wins, ties by higher id; a NULL start sorts below every time.
    latest = (active.where(F.col("_key").isNotNull())
              .groupBy("_uid", "_key")
              .agg(F.max(F.struct(F.col("start_time"), F.col("_sid"))).alias("_m")))
    j = keyed.join(latest, (keyed["user_id"] == latest["_uid"]) & (keyed["idempotency_key"] == latest["_key"]), "left")
    return j.select("req_id", F.col("_m._sid").alias("session_id"))


def check_start_booking(starts: DataFrame, bookings: DataFrame, grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """Booking checks for starts naming a booking: not_found, booking_not_active, connector_mismatch,
    outside_grace (both ends inclusive). Adds ``booking_reason`` and the booking's connector."""
    b = bookings.select(F.col("id").alias("_bid"), F.col("user_id").alias("_bowner"),
                        F.col("status").alias("_bstatus"), F.col("connector_id").alias("_bconn"),
                        F.col("start_time").alias("_bstart"), F.col("end_time").alias("_bend"))
    j = starts.join(b, (starts["booking_id"] == b["_bid"]) & (starts["user_id"] == b["_bowner"]), "left")
    grace = F.expr(f"INTERVAL {int(grace_minutes)} MINUTES")
    in_window = ((F.col("req_ts") >= F.col("_bstart") - grace) & (F.col("req_ts") <= F.col("_bend") + grace))
    reason = (F.when(F.col("booking_id").isNull(), F.lit(None).cast("string"))
              .when(F.col("_bid").isNull(), F.lit("not_found"))
              .when(~F.coalesce(F.col("_bstatus").isin(list(STARTABLE_BOOKING)), F.lit(False)),
                    F.lit("booking_not_active"))
              .when(~F.coalesce(F.col("_bconn") == F.col("connector_id"), F.lit(False)), F.lit("connector_mismatch"))
              .when(~F.coalesce(in_window, F.lit(False)), F.lit("outside_grace")))
    return j.withColumn("booking_reason", reason).drop("_bid", "_bowner", "_bstatus", "_bconn", "_bstart", "_bend")


def claim_connectors(starts: DataFrame, connectors: DataFrame) -> DataFrame:
    """First start in request order for each connector with status exactly 'available' wins it."""
    c = connectors.select(F.col("id").alias("connector_id"), F.col("station_id"), F.col("status").alias("_cstatus"))
    j = starts.join(c, "connector_id", "left")
    can = F.coalesce(F.col("_cstatus") == "available", F.lit(False))
    winners = first_per_key(j.where(can), ["connector_id"])
    j = j.join(winners, "connector_id", "left")
    won = can & (F.col("_first") == F.col("req_id"))
    return j.select("req_id", "connector_id", "station_id",
                    F.when(~won, F.lit("connector_unavailable")).alias("reason"))


def _rounds(spark: SparkSession, candidates: DataFrame) -> DataFrame:
    """Winners among ``candidates`` (req_id, req_ts, connector_id, _ukey) by the round rule."""
    checkpoint_dir(spark)
    undecided = candidates.select("req_id", "req_ts", "connector_id", "_ukey").checkpoint()
    winners = None
    while not undecided.isEmpty():
        o = order_key()
        by_conn = undecided.groupBy("connector_id").agg(F.min(o).alias("_mc"))
        by_key = undecided.where(F.col("_ukey").isNotNull()).groupBy("_ukey").agg(F.min(o).alias("_mk"))
        marked = (undecided.join(by_conn, "connector_id").join(by_key, "_ukey", "left")
                  .withColumn("_o", o))
        new = marked.where((F.col("_o") == F.col("_mc")) & (F.col("_mk").isNull() | (F.col("_o") == F.col("_mk"))))
        new = new.select("req_id", "req_ts", "connector_id", "_ukey").checkpoint()
        winners = new if winners is None else winners.unionByName(new)
        rest = (undecided.join(new.select("req_id"), "req_id", "left_anti")
                .join(new.select("connector_id"), "connector_id", "left_anti")
                .join(new.where(F.col("_ukey").isNotNull()).select("_ukey"), "_ukey", "left_anti"))
        undecided = rest.checkpoint()
    if winners is None:
        return candidates.select("req_id", "req_ts", "connector_id", "_ukey").limit(0)
    return winners


def session_rows(won: DataFrame, connectors: DataFrame) -> DataFrame:
    """The active sessions that accepted starts create, at their connector's present prices.

    ``won`` holds the parsed starts with their ``session_id`` and the connector's station as ``_cstation``.
    """
    prices = snapshot_prices(won.select("req_id", "req_ts", "connector_id", "idempotency_key"), connectors,
                             with_key=True).drop("req_ts")
    return (won.drop("idempotency_key").join(prices, "req_id")
            .select(F.col("session_id").alias("id"), "user_id", "vehicle_id",
                    F.col("_cstation").alias("station_id"), "connector_id", "booking_id",
                    F.lit("active").alias("status"), F.col("req_ts").alias("start_time"),
                    F.lit(None).cast("timestamp_ntz").alias("end_time"),
                    F.lit(None).cast("decimal(10,3)").alias("energy_kwh"),
                    F.lit(None).cast("decimal(10,2)").alias("cost"),
                    snapshot_json(True).alias("tariff_snapshot"), F.lit("client").alias("energy_source"),
                    F.col("req_ts").alias("created_at"), F.col("req_ts").alias("updated_at")))


def close_sessions(sessions: DataFrame, accepted: DataFrame) -> DataFrame:
    """``sessions`` with those that the rated stops in ``accepted`` end completed."""
    done = accepted.select(F.col("session_id").alias("id"), F.col("req_ts").alias("_end"),
                           F.col("energy_kwh").cast("decimal(10,3)").alias("_energy"), F.col("amount").alias("_cost"))
    return (sessions.join(done, "id", "left")
            .withColumn("status", F.when(F.col("_end").isNotNull(), F.lit("completed")).otherwise(F.col("status")))
            .withColumn("end_time", F.coalesce("_end", "end_time"))
            .withColumn("energy_kwh", F.when(F.col("_end").isNotNull(), F.col("_energy")).otherwise(F.col("energy_kwh")))
            .withColumn("cost", F.when(F.col("_end").isNotNull(), F.col("_cost")).otherwise(F.col("cost")))
            .withColumn("updated_at", F.coalesce("_end", "updated_at"))
            .drop("_end", "_energy", "_cost"))


def start_sessions(spark: SparkSession, starts: DataFrame, sessions: DataFrame, bookings: DataFrame,
                   connectors: DataFrame, grace_minutes: int = GRACE_MINUTES) -> dict[str, DataFrame]:
    """Start sessions from parsed start calls, one at a time in request order.

    Order of checks: bad_request, replayed (an active session of the caller
    with the same non-empty key, from the snapshot or started earlier in the
    batch), the booking checks, connector_unavailable. Returns ``outcomes``
    (req_id, reason, session_id), ``new_sessions`` and the updated
    ``sessions``, ``connectors`` and ``bookings`` tables.
    """
    s = starts.withColumn("_ukey", F.when(_key_col().isNotNull() & F.col("user_id").isNotNull(),
                                          F.concat_ws("\u0001", F.col("user_id").cast("string"),
                                                      F.col("idempotency_key"))))
    replay = match_idempotent_starts(s.where("body_ok"), sessions).withColumnRenamed("session_id", "_snap_sid")
    s = s.join(replay, "req_id", "left")
    s = check_start_booking(s, bookings, grace_minutes)
    c = connectors.select(F.col("id").alias("connector_id"), F.col("station_id").alias("_cstation"),
                          F.col("status").alias("_cstatus"))
    s = s.join(c, "connector_id", "left")
    available = F.coalesce(F.col("_cstatus") == "available", F.lit(False))
    s = s.withColumn("_static", F.when(~F.col("body_ok"), F.lit("bad_request"))
                     .when(F.col("_snap_sid").isNotNull(), F.lit("replayed"))
                     .when(F.col("booking_reason").isNotNull(), F.col("booking_reason"))
                     .when(~available, F.lit("connector_unavailable")))
    checkpoint_dir(spark)
    s = s.checkpoint()
    winners = _rounds(spark, s.where(F.col("_static").isNull()))
    with_ids = assign_ids(winners, sessions, id_col="session_id")
    w = with_ids.select(F.col("req_id").alias("_wid"), F.col("req_ts").alias("_wts"), "session_id",
                        F.col("connector_id").alias("_wconn"), F.col("_ukey").alias("_wkey"))
    # Earlier winners that share the caller's key, booking or connector (at most one each).
    by_key = s.join(w, (s["_ukey"] == w["_wkey"]) & (order_key("_wts", "_wid") < order_key()), "left") \
        .select("req_id", F.col("session_id").alias("_kw_sid"), F.col("_wts").alias("_kw_ts"))
    wb = with_ids.join(s.select("req_id", F.col("booking_id").alias("_wbook")), "req_id") \
        .where(F.col("_wbook").isNotNull()) \
        .select(F.col("req_id").alias("_bwid"), F.col("req_ts").alias("_bwts"), "_wbook")
    by_book = s.join(wb, (s["booking_id"] == wb["_wbook"]) & (order_key("_bwts", "_bwid") < order_key()), "left") \
        .select("req_id", F.col("_bwid").isNotNull().alias("_book_used"))
    wc = w.select(F.col("_wid").alias("_cwid"), F.col("_wts").alias("_cwts"), F.col("_wconn").alias("_cwconn"))
    by_conn = s.join(wc, (s["connector_id"] == wc["_cwconn"]) & (order_key("_cwts", "_cwid") < order_key()), "left") \
        .select("req_id", F.col("_cwid").isNotNull().alias("_conn_used"))
    j = (s.join(by_key, "req_id", "left").join(by_book, "req_id", "left").join(by_conn, "req_id", "left")
         .join(with_ids.select("req_id", F.col("session_id").alias("_new_sid")), "req_id", "left"))
    replayed_now = F.col("_kw_sid").isNotNull()
    book_stage = F.coalesce(
        F.when(F.col("booking_reason") == "not_found", F.lit("not_found")),
        F.when(F.col("booking_id").isNotNull() & F.coalesce(F.col("_book_used"), F.lit(False)),
               F.lit("booking_not_active")),
        F.col("booking_reason"))
    reason = (F.when(~F.col("body_ok"), F.lit("bad_request"))
              .when(F.col("_snap_sid").isNotNull() | replayed_now, F.lit("replayed"))
              .when(book_stage.isNotNull(), book_stage)
              .when(~available | F.coalesce(F.col("_conn_used"), F.lit(False)), F.lit("connector_unavailable")))
    # Batch sessions start at their request time, later than any snapshot session of the key.
    replay_sid = F.when(replayed_now, F.col("_kw_sid")).otherwise(F.col("_snap_sid"))
    j = j.withColumn("reason", reason).withColumn(
        "session_id", F.when(F.col("reason").isNull(), F.col("_new_sid"))
        .when(F.col("reason") == "replayed", replay_sid))
    j = materialize(j)  # read for the outcomes and for every table written
    outcomes = j.select("req_id", "reason", "session_id")
    won = j.where(F.col("reason").isNull())
    new_sessions = session_rows(won, connectors)
    claimed = won.select(F.col("connector_id").alias("id"), F.col("req_ts").alias("_ts"))
    new_connectors = (connectors.join(claimed, "id", "left")
                      .withColumn("status", F.when(F.col("_ts").isNotNull(), F.lit("in_use")).otherwise(F.col("status")))
                      .withColumn("updated_at", F.coalesce("_ts", "updated_at")).drop("_ts"))
    used = won.where(F.col("booking_id").isNotNull()).select(F.col("booking_id").alias("id"), F.col("req_ts").alias("_ts"))
    new_bookings = (bookings.join(used, "id", "left")
                    .withColumn("status", F.when(F.col("_ts").isNotNull(), F.lit("in_progress")).otherwise(F.col("status")))
                    .withColumn("updated_at", F.coalesce("_ts", "updated_at")).drop("_ts"))
    return {"outcomes": outcomes, "new_sessions": new_sessions, "sessions": sessions.unionByName(new_sessions),
            "connectors": new_connectors, "bookings": new_bookings}


def validate_stops(stops: DataFrame, sessions: DataFrame, max_kwh: float = MAX_ENERGY_KWH) -> DataFrame:
    """Stop checks against the snapshot: bad_energy, not_found (not the caller's), session_not_active.

    ``stops`` carries req_id, req_ts, user_id, path_id (the session) and
    energy_kwh. Adds ``session_id``, ``stop_reason`` and the session's
    ``_status``, ``_start`` and tariff columns for rating.
    """
    sess = sessions.select(F.col("id").alias("_sid"), F.col("user_id").alias("_owner"),
                           F.col("status").alias("_status"), F.col("start_time").alias("_start"),
                           "connector_id", "booking_id", "station_id",
                           *decode_price_snapshot("tariff_snapshot", False)[:2])
    r = stops.withColumnRenamed("path_id", "session_id")
    j = r.join(sess, (r["session_id"] == sess["_sid"]) & (r["user_id"] == sess["_owner"]), "left")
    e = F.col("energy_kwh")
    reason = (F.when(e.isNull() | F.isnan(e) | (e < 0) | (e > F.lit(float(max_kwh))), F.lit("bad_energy"))
              .when(F.col("_sid").isNull(), F.lit("not_found"))
              .when(~F.coalesce(F.col("_status") == "active", F.lit(False)), F.lit("session_not_active")))
    return j.withColumn("stop_reason", reason)


def rate(checked: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """Add amount, tax_amount and total_amount from the stop's energy and the session's snapshot prices."""
    us = F.coalesce(duration_micros(F.col("_start"), F.col("req_ts")), F.lit(0))
    amount, tax, total = rate_amounts(F.col("energy_kwh"), F.col("price_per_kwh"), F.col("price_per_minute"), us,
                                      tax_rate)
    return checked.withColumn("amount", amount).withColumn("tax_amount", tax).withColumn("total_amount", total)


def rate_sessions(stops: DataFrame, sessions: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """Exact prices of the stops that pass :func:`validate_stops` against the snapshot."""
    ok = validate_stops(stops, sessions).where(F.col("stop_reason").isNull())
    return rate(ok, tax_rate).select("req_id", "session_id", "amount", "tax_amount", "total_amount")


def stop_sessions(stops: DataFrame, sessions: DataFrame, connectors: DataFrame, bookings: DataFrame,
                  invoices: DataFrame, tax_rate: float = TAX_RATE) -> dict[str, DataFrame]:
    """Stop sessions from parsed stop calls in request order.

    The first valid stop of an active session completes it; a later stop of the
    same session is ``session_not_active``. Each accepted stop is rated,
    completes its session (end, energy, pre-tax cost), frees its connector,
    completes its booking and issues a pending invoice due 30 days after the stop
    date. Returns ``outcomes`` and every changed table.
    """
    from wattline.operators.billing import invoice_rows, issue_invoices

    checked = validate_stops(stops, sessions)
    eligible = checked.where(F.col("stop_reason").isNull())
    winners = first_per_key(eligible, ["session_id"])
    j = checked.join(winners, "session_id", "left")
    won = F.col("stop_reason").isNull() & (F.col("_first") == F.col("req_id"))
    j = j.withColumn("reason", F.when(F.col("stop_reason").isNotNull(), F.col("stop_reason"))
                     .when(~won, F.lit("session_not_active")))
    j = materialize(j)  # read for the outcomes and for every table written
    accepted = rate(j.where(F.col("reason").isNull()), tax_rate).withColumnRenamed("_owner", "owner_id")
    issued = issue_invoices(accepted.select("req_id", "req_ts", "session_id", F.col("owner_id").alias("user_id"),
                                            "amount", "tax_amount", "total_amount"), invoices)
    outcomes = (j.select("req_id", "reason", "session_id")
                .join(issued.select("req_id", "amount", "tax_amount", "total_amount", "invoice_id", "due_date"),
                      "req_id", "left"))
    new_sessions = close_sessions(sessions, accepted)
    freed = (accepted.where(F.col("connector_id").isNotNull()).groupBy(F.col("connector_id").alias("id"))
             .agg(F.max("req_ts").alias("_ts")))
    new_connectors = (connectors.join(freed, "id", "left")
                      .withColumn("status", F.when(F.col("_ts").isNotNull(), F.lit("available")).otherwise(F.col("status")))
                      .withColumn("updated_at", F.coalesce("_ts", "updated_at")).drop("_ts"))
    finished = (accepted.where(F.col("booking_id").isNotNull()).groupBy(F.col("booking_id").alias("id"))
                .agg(F.max("req_ts").alias("_ts")))
    new_bookings = (bookings.join(finished, "id", "left")
                    .withColumn("status", F.when(F.col("_ts").isNotNull(), F.lit("completed")).otherwise(F.col("status")))
                    .withColumn("updated_at", F.coalesce("_ts", "updated_at")).drop("_ts"))
    new_invoices = invoice_rows(issued)
    return {"outcomes": outcomes, "issued": issued, "sessions": new_sessions, "connectors": new_connectors,
            "bookings": new_bookings, "new_invoices": new_invoices, "invoices": invoices.unionByName(new_invoices)}


def session_history(sessions: DataFrame, stations: DataFrame, connectors: DataFrame,
                    user_id: int | None = None) -> DataFrame:
    """Sessions with station and connector details, latest start first per user (others dropped)."""
    from wattline.functions.ordering import ranked
    from wattline.operators.bookings import _with_details, latest_start_first

    if user_id is not None:
        sessions = sessions.where(F.col("user_id") == F.lit(user_id))
    return ranked(_with_details(sessions, stations, connectors), ["user_id"], latest_start_first()).withColumn("position", F.col("position").cast("int"))


def active_sessions(sessions: DataFrame, stations: DataFrame, connectors: DataFrame,
                    user_id: int | None = None) -> DataFrame:
    """The session history rows with status exactly 'active', ranked within each user."""
    return session_history(sessions.where(F.col("status") == "active"), stations, connectors, user_id)


def connector_state_audit(connectors: DataFrame, sessions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Connectors whose status disagrees with active sessions, and completed sessions without invoice."""
    active = (sessions.where((F.col("status") == "active") & F.col("connector_id").isNotNull())
              .groupBy(F.col("connector_id").alias("id")).agg(F.count(F.lit(1)).alias("_n")))
    c = connectors.select("id", "status").join(active, "id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    in_use = F.coalesce(F.col("status") == "in_use", F.lit(False))
    issues = F.array_compact(F.array(
        F.when(in_use & (n == 0), F.lit("in_use_without_session")),
        F.when(~in_use & (n > 0), F.lit("busy_but_available")),
        F.when(n >= 2, F.lit("several_active"))))
    conn = c.select(F.lit("connector").alias("entity"), "id", F.explode(issues).alias("issue"))
    invoiced = invoices.where(F.col("session_id").isNotNull()).select(F.col("session_id").alias("id"))
    lost = (sessions.where(F.col("status") == "completed").select("id").join(invoiced, "id", "left_anti")
            .select(F.lit("session").alias("entity"), "id", F.lit("completed_without_invoice").alias("issue")))
    return conn.unionByName(lost)


def station_energy_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station, approximate p50/p95 of energy and duration over completed sessions.

    ``percentile_approx`` keeps a mergeable sketch per group, so a station with a
    large share of all sessions is summarised map-side; ``accuracy`` 10,000 bounds
    the rank error by n / 10,000.
    """
    done = sessions.where((F.col("status") == "completed") & F.col("energy_kwh").isNotNull()
                          & F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    minutes = duration_micros(F.col("start_time"), F.col("end_time")) / F.lit(60_000_000.0)
    energy = F.col("energy_kwh").cast("double")
    return (done.withColumn("_min", minutes).groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.percentile_approx(energy, 0.5, accuracy).alias("p50_energy"),
                 F.percentile_approx(energy, 0.95, accuracy).alias("p95_energy"),
                 F.percentile_approx("_min", 0.5, accuracy).alias("p50_minutes"),
                 F.percentile_approx("_min", 0.95, accuracy).alias("p95_minutes")))


def distinct_drivers_per_station(sessions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per station and UTC day: exact session count and a HyperLogLog++ estimate of distinct drivers."""
    s = sessions.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
    return (s.groupBy("station_id", F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.approx_count_distinct("user_id", rsd).alias("drivers")))
