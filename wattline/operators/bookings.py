"""Bookings: request checks, conflict detection, in-order admission, cancellation and listings.

Admission is sequential: a request is refused when it overlaps a booking admitted
earlier in the same batch, and a refused request blocks nothing, so the outcome of
one request depends on the outcomes before it. Only requests on the same
connector whose windows chain into one another can influence each other, so the
requests of a connector are cut into islands of overlapping windows (a running
maximum of end times), and each island is decided independently in request
order with an interval search that is O(n log n) in its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.intervals import overlap_candidates, with_days
from wattline.functions.ordering import assign_ids, first_per_key, laid_out, ranked, running
from wattline.functions.timeparse import iso_to_utc
from wattline.operators.grouped import fold_booking_islands
from wattline.session import materialize

BLOCKING = ("pending", "confirmed", "in_progress")
CANCELLABLE = ("pending", "confirmed")
MAX_WINDOW = "INTERVAL 24 HOURS"

DETAIL_COLUMNS = ["station_name", "station_address", "connector_name", "connector_type", "power_type",
                  "max_power_kw"]


def parse_windows(requests: DataFrame) -> DataFrame:
    """Replace the ISO text of ``start_time``/``end_time`` with UTC timestamps (NULL when unparsable)."""
    return (requests.withColumn("start_time", iso_to_utc(F.col("start_time")))
            .withColumn("end_time", iso_to_utc(F.col("end_time"))))


def window_reason():
    s, e = F.col("start_time"), F.col("end_time")
    return (F.when(s.isNull() | e.isNull(), F.lit("bad_request"))
            .when(e <= s, F.lit("bad_window"))
            .when(e > s + F.expr(MAX_WINDOW), F.lit("window_too_long")))


def validate_booking_windows(requests: DataFrame) -> DataFrame:
    """``bad_request`` (missing or unparsable time), ``bad_window`` (end <= start), ``window_too_long`` (> 24 h)."""
    return parse_windows(requests).select("req_id", "start_time", "end_time", window_reason().alias("reason"))


def check_booking_connector(requests: DataFrame, connectors: DataFrame) -> DataFrame:
    """Adds ``connector_reason``: not found, wrong station, offline or maintenance (exact statuses)."""
    c = connectors.select(F.col("id").alias("_cid"), F.col("station_id").alias("_c_station"),
                          F.col("status").alias("_c_status"))
    joined = requests.join(c, requests["connector_id"] == c["_cid"], "left")
    reason = (F.when(F.col("_cid").isNull(), F.lit("connector_not_found"))
              .when(~F.coalesce(F.col("_c_station") == F.col("station_id"), F.lit(False)), F.lit("wrong_station"))
              .when(F.col("_c_status") == "offline", F.lit("connector_offline"))
              .when(F.col("_c_status") == "maintenance", F.lit("connector_maintenance")))
    return joined.withColumn("connector_reason", reason).drop("_cid", "_c_station", "_c_status")


def blocking_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.where(F.col("status").isin(list(BLOCKING)) & F.col("connector_id").isNotNull())


def slot_taken_ids(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Distinct ``req_id`` of requests that a blocking booking on their connector overlaps (half-open).

    A request is taken if, of the bookings that start before its end, the one
    that ends last ends after its start. So a running maximum over each
    connector's day answers all its requests, without pairing them with bookings.
    """
    asked = with_days(requests.where(F.col("connector_id").isNotNull()).select("req_id", "connector_id", "start_time", "end_time"),
                      "start_time", "end_time", "_")
    booked = with_days(blocking_bookings(bookings).select("connector_id", "start_time", "end_time"), "start_time", "end_time", "_")
    events = (booked.select("connector_id", "_day", F.col("start_time").alias("_at"), F.col("end_time").alias("_until"))
              .unionByName(asked.select("connector_id", "_day", F.col("end_time").alias("_at"), "req_id",
                                        F.col("start_time").alias("_from")), allowMissingColumns=True))
    # a booking that starts as the request ends comes after it
    earlier = (Window.partitionBy("connector_id", "_day").orderBy("_at", F.col("req_id").isNull())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("_reach", F.max("_until").over(earlier))
            .where(F.col("req_id").isNotNull() & (F.col("_reach") > F.col("_from"))).select("req_id").distinct())


def booking_conflicts(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """``slot_taken`` per request: a blocking booking on its connector overlaps it (half-open)."""
    hits = slot_taken_ids(requests, bookings).withColumn("slot_taken", F.lit(True))
    return (requests.select("req_id").join(hits, "req_id", "left")
            .select("req_id", F.coalesce("slot_taken", F.lit(False)).alias("slot_taken")))


def active_session_ids(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct ``req_id`` of requests whose connector has an active session reaching into the window.

    Open sessions (no end) are reduced to their earliest start per connector
    before the join, so a connector with many open sessions costs one row.
    """
    active = sessions.where((F.col("status") == "active") & F.col("connector_id").isNotNull()
                            & F.col("start_time").isNotNull())
    open_start = (active.where(F.col("end_time").isNull()).groupBy("connector_id")
                  .agg(F.min("start_time").alias("_open_start")))
    r = requests.select("req_id", "connector_id", F.col("start_time").alias("r_start"),
                        F.col("end_time").alias("r_end"))
    by_open = (r.join(open_start, "connector_id")
               .where(F.col("_open_start") <= F.col("r_end")).select("req_id"))
    ended = active.where(F.col("end_time").isNotNull()).select(
        "connector_id", F.col("start_time").alias("s_start"), F.col("end_time").alias("s_end"))
    by_ended = (overlap_candidates(r, ended, "connector_id", "r_start", "r_end", "s_start", "s_end")
                .where((F.col("s_start") <= F.col("r_end")) & (F.col("s_end") >= F.col("r_start")))
                .select("req_id"))
    return by_open.unionByName(by_ended).distinct()


def session_conflicts(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """``active_session`` per request: an active session on the connector reaches into the window (closed)."""
    hits = active_session_ids(requests, sessions).withColumn("active_session", F.lit(True))
    return (requests.select("req_id").join(hits, "req_id", "left")
            .select("req_id", F.coalesce("active_session", F.lit(False)).alias("active_session")))


def snapshot_prices(requests: DataFrame, connectors: DataFrame, with_key: bool = False) -> DataFrame:
    """The price snapshot struct frozen into a new booking or session, for requests whose connector exists.

    Prices and maximum power come from the connector with NULL as 0,
    ``captured_at`` is the request time, and for starts the idempotency key.
    """
    c = connectors.select(F.col("id").alias("connector_id"), F.col("price_per_kwh").alias("_p"),
                          F.col("price_per_minute").alias("_m"), F.col("max_power_kw").alias("_kw"))
    key = F.col("idempotency_key") if with_key else F.lit(None).cast("string")
    return (requests.join(c, "connector_id", "inner")
            .select("req_id",
                    F.coalesce("_p", F.lit(0)).cast("decimal(10,4)").alias("price_per_kwh"),
                    F.coalesce("_m", F.lit(0)).cast("decimal(10,4)").alias("price_per_minute"),
                    F.coalesce("_kw", F.lit(0)).cast("decimal(10,2)").alias("max_power_kw"),
                    F.col("req_ts").alias("captured_at"), key.alias("idempotency_key")))


def snapshot_json(with_key: bool) -> "F.Column":
    fields = [F.col("price_per_kwh"), F.col("price_per_minute"), F.col("max_power_kw"),
              F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("captured_at")]
    if with_key:
        fields.append(F.col("idempotency_key"))
    return F.to_json(F.struct(*fields))


def admission_fold(candidates: DataFrame) -> DataFrame:
    """``fold_reason`` for requests that passed every snapshot check except perhaps the active-session one.

    ``candidates`` carries req_id, req_ts, connector_id, start_time, end_time and
    active_session. Windows of a connector are ordered by start; a new island
    starts where a window begins at or after every earlier end, and is named by that
    start. The running maximum that finds islands is a parallel scan, so no task holds a
    whole connector. Islands cannot affect each other, so they are dealt out, and each is
    folded in request order as its sorted rows stream by.
    """
    by, order = ["connector_id"], [F.col("start_time"), F.col("req_ts"), F.col("req_id")]
    laid = running(laid_out(candidates, by, order), by, order, "_reach", F.col("end_time"), before=True)
    begins = F.when(F.col("_reach").isNull() | (F.col("start_time") >= F.col("_reach")), F.col("start_time"))
    return (running(laid, by, order, "_island", begins)
            .repartition("connector_id", "_island")
            .sortWithinPartitions("connector_id", "_island", "req_ts", "req_id")
            .select("req_id", "connector_id", "_island", "start_time", "end_time", "active_session")
            .mapInPandas(fold_booking_islands, "req_id long, fold_reason string"))


def taken_spans(bookings: DataFrame, sessions: DataFrame) -> DataFrame:
    """``connector_id, taken_from, taken_to`` of blocking bookings and active sessions; ``taken_to`` is NULL while open.

    Times in the wrong order take the span between them. A booking without both times, or
    a session without a start, takes nothing.
    """
    booked = blocking_bookings(bookings).where("start_time IS NOT NULL AND end_time IS NOT NULL")
    charging = sessions.where("status = 'active' AND connector_id IS NOT NULL AND start_time IS NOT NULL")
    both = booked.select("connector_id", "start_time", "end_time").unionByName(charging.select("connector_id", "start_time", "end_time"))
    return both.select("connector_id", F.least("start_time", "end_time").alias("taken_from"),
                       F.when(F.col("end_time").isNotNull(), F.greatest("start_time", "end_time")).alias("taken_to"))


def free_slots(connectors: DataFrame, bookings: DataFrame, sessions: DataFrame, start: str, end: str) -> DataFrame:
    """The longest unbroken free windows of each usable connector between two instants (ISO text, UTC).

    Taken spans are cut to the range and put in order of their start. Where one begins
    after all earlier ones have ended, the time between is free. Each connector also gets
    an empty span at the end of the range, which closes its last window.
    """
    first, last = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    usable = (connectors.where("status IS NULL OR status NOT IN ('offline', 'maintenance')")
              .select(F.col("id").alias("connector_id"), "station_id").distinct())
    spans = (taken_spans(bookings, sessions)
             .select("connector_id", F.greatest("taken_from", first).alias("taken_from"), F.least(F.coalesce("taken_to", last), last).alias("taken_to"))
             .where((F.col("taken_to") > first) & (F.col("taken_from") < last)).distinct()
             .unionByName(usable.select("connector_id", last.alias("taken_from"), last.alias("taken_to"))))
    by, order = ["connector_id"], [F.col("taken_from"), F.col("taken_to")]
    reach = running(laid_out(spans, by, order), by, order, "_reach", F.col("taken_to"), before=True)
    free = reach.select("connector_id", F.coalesce("_reach", first).alias("free_from"), F.col("taken_from").alias("free_to"))
    return (free.where("free_from < free_to").join(usable, "connector_id")
            .select("connector_id", "station_id", "free_from", "free_to"))


def admit_bookings(requests: DataFrame, bookings: DataFrame, sessions: DataFrame,
                   connectors: DataFrame) -> dict[str, DataFrame]:
    """Admit a batch of parsed booking calls in request order.

    Checks, first failure wins: bad_request, bad_window, window_too_long,
    connector_not_found, wrong_station, connector_offline, connector_maintenance,
    slot_taken (the snapshot or an earlier admission), active_session. Returns
    ``outcomes`` (req_id, reason, booking_id), the appended ``new_bookings`` rows
    and the full ``bookings`` table after the batch.
    """
    r = materialize(parse_windows(requests))
    r = r.withColumn("reason", F.when(~F.col("body_ok"), F.lit("bad_request")).otherwise(window_reason()))
    r = check_booking_connector(r, connectors)
    r = r.withColumn("reason", F.coalesce("reason", "connector_reason")).drop("connector_reason")
    checked = r.where(F.col("reason").isNull()).select("req_id", "req_ts", "connector_id", "start_time", "end_time")
    taken = slot_taken_ids(checked, bookings).withColumn("slot_taken", F.lit(True))
    busy = active_session_ids(checked, sessions).withColumn("active_session", F.lit(True))
    flagged = materialize(
        checked.join(taken, "req_id", "left").join(busy, "req_id", "left")
        .withColumn("active_session", F.coalesce("active_session", F.lit(False)))
        .withColumn("reason", F.when(F.col("slot_taken").isNotNull(), F.lit("slot_taken"))))
    folded = admission_fold(flagged.where(F.col("reason").isNull()))
    decided = materialize(r.join(flagged.select("req_id", F.col("reason").alias("_snap")), "req_id", "left")
                          .join(folded, "req_id", "left")
                          .withColumn("reason", F.coalesce("reason", "_snap", "fold_reason"))
                          .drop("_snap", "fold_reason"))
    admitted = assign_ids(decided.where(F.col("reason").isNull()), bookings, id_col="booking_id")
    prices = snapshot_prices(admitted.select("req_id", "req_ts", "connector_id"), connectors)
    new_rows = (admitted.join(prices, "req_id")
                .select(F.col("booking_id").alias("id"), "user_id", "vehicle_id", "station_id", "connector_id",
                        F.lit("confirmed").alias("status"), "start_time", "end_time",
                        snapshot_json(False).alias("pricing_snapshot"),
                        F.col("req_ts").alias("created_at"), F.col("req_ts").alias("updated_at")))
    outcomes = decided.join(admitted.select("req_id", "booking_id"), "req_id", "left").select(
        "req_id", "reason", "booking_id")
    return {"outcomes": outcomes, "new_bookings": new_rows, "bookings": bookings.unionByName(new_rows)}


def cancel_bookings(cancels: DataFrame, bookings: DataFrame) -> dict[str, DataFrame]:
    """Cancel bookings named by cancel calls (path_id) in request order.

    The first request by the owner for a booking still 'pending' or 'confirmed'
    cancels it; every other request is 'not_cancellable'. Returns ``outcomes``
    (req_id, booking_id, reason, new_status) and the updated ``bookings``.
    """
    b = bookings.select(F.col("id").alias("booking_id"), F.col("user_id").alias("_owner"),
                        F.col("status").alias("_status"))
    r = cancels.select("req_id", "req_ts", "user_id", F.col("path_id").alias("booking_id")).join(b, "booking_id", "left")
    eligible = (F.col("_owner").isNotNull() & (F.col("_owner") == F.col("user_id"))
                & F.col("_status").isin(list(CANCELLABLE)))
    r = r.withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    winners = first_per_key(r.where("_eligible"), ["booking_id"])
    r = r.join(winners, "booking_id", "left")
    won = F.col("_eligible") & (F.col("_first") == F.col("req_id"))
    cancelled = winners.select("booking_id", F.lit("cancelled").alias("_new"))
    r = r.join(cancelled, "booking_id", "left")
    outcomes = r.select("req_id", "booking_id", F.when(~won, F.lit("not_cancellable")).alias("reason"),
                        F.when(F.col("_owner").isNotNull() | F.col("_status").isNotNull(),
                               F.coalesce("_new", "_status")).alias("new_status"))
    stamps = (r.where(won).select(F.col("booking_id").alias("id"), F.col("req_ts").alias("_ts")))
    updated = (bookings.join(stamps, "id", "left")
               .withColumn("status", F.when(F.col("_ts").isNotNull(), F.lit("cancelled")).otherwise(F.col("status")))
               .withColumn("updated_at", F.coalesce("_ts", "updated_at")).drop("_ts"))
    return {"outcomes": outcomes, "bookings": updated}


def existing_booking_overlaps(bookings: DataFrame) -> DataFrame:
    """Pairs of blocking bookings on one connector whose windows overlap (half-open), first_id < second_id."""
    b = blocking_bookings(bookings).where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    a = b.select(F.col("id").alias("first_id"), "connector_id", F.col("start_time").alias("a_start"),
                 F.col("end_time").alias("a_end"))
    c = b.select(F.col("id").alias("second_id"), "connector_id", F.col("start_time").alias("c_start"),
                 F.col("end_time").alias("c_end"))
    pairs = overlap_candidates(a, c, "connector_id", "a_start", "a_end", "c_start", "c_end")
    hit = (pairs.where((F.col("first_id") < F.col("second_id")) & (F.col("a_end") > F.col("c_start"))
                       & (F.col("a_start") < F.col("c_end"))))
    minutes = (F.unix_micros(F.least("a_end", "c_end").cast("timestamp"))
               - F.unix_micros(F.greatest("a_start", "c_start").cast("timestamp"))) / F.lit(60_000_000.0)
    return hit.select("connector_id", "first_id", "second_id", minutes.alias("overlap_minutes"))


def _with_details(facts: DataFrame, stations: DataFrame, connectors: DataFrame) -> DataFrame:
    s = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"),
                        F.col("address").alias("station_address"))
    c = connectors.select(F.col("id").alias("connector_id"), F.col("name").alias("connector_name"),
                          "connector_type", "power_type", "max_power_kw")
    return facts.join(s, "station_id", "inner").join(c, "connector_id", "inner")


def latest_start_first() -> list:
    return [F.col("start_time").desc_nulls_first(), F.col("id").desc()]


def booking_history(bookings: DataFrame, stations: DataFrame, connectors: DataFrame,
                    user_id: int | None = None) -> DataFrame:
    """Bookings with station and connector details, latest start first per user.

    A booking whose station or connector is missing (or NULL) is dropped.
    """
    if user_id is not None:
        bookings = bookings.where(F.col("user_id") == F.lit(user_id))
    return ranked(_with_details(bookings, stations, connectors), ["user_id"], latest_start_first()).withColumn("position", F.col("position").cast("int"))


def booking_detail(keys: DataFrame, bookings: DataFrame, stations: DataFrame, connectors: DataFrame) -> DataFrame:
    """The history columns for (booking_id, user_id) pairs, or ``not_found``."""
    detailed = _with_details(bookings, stations, connectors).select(
        F.col("id").alias("_bid"), F.col("user_id").alias("_owner"), "status", *DETAIL_COLUMNS)
    j = keys.select("booking_id", "user_id").join(
        detailed, (F.col("booking_id") == F.col("_bid")) & (F.col("user_id") == F.col("_owner")), "left")
    return j.select("booking_id", "user_id", F.when(F.col("_bid").isNull(), F.lit("not_found")).alias("reason"),
                    "status", *DETAIL_COLUMNS)
