"""The API request log as typed request tables.

The log holds one row per delivered call; a call delivered twice appears as two
identical rows with the same ``req_id``. Each route has a declared body schema
(:data:`ROUTES`). Parsing keeps the envelope, adds one typed column per body key,
and classifies each call as readable or not:

* ``body_ok`` is false when the body is not a JSON object, or a required key is
  missing, NULL or of the wrong type; ``error`` then says which.
* ``has_<key>`` tells an absent key from an explicit JSON null, which matters for
  column defaults and patches.

Request order is ``(req_ts, req_id)`` everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
DBL = T.DoubleType()


@dataclass(frozen=True)
class Key:
    name: str
    dtype: T.DataType
    required: bool = False
    default: object = None


BOOKING = "POST /api/bookings"
CANCEL = "PATCH /api/bookings/{booking_id}/cancel"
START = "POST /api/sessions/start"
STOP = "POST /api/sessions/{session_id}/stop"
PAY = "POST /api/billing/pay/{invoice_id}"
NEARBY = "GET /api/stations/nearby"
NEARBY_LEGACY = "GET /api/stations/nearby/{lat}/{lng}"
STATION_LIST = "GET /api/stations"
HOME_BANNERS = "GET /api/content/home-banners"
REFRESH = "POST /api/auth/refresh"
LOGOUT = "POST /api/auth/logout"
LOGIN = "POST /api/auth/login"
REGISTER = "POST /api/auth/register"
PROFILE = "PATCH /api/users/profile"
VEHICLE_ADD = "POST /api/users/vehicles"
VEHICLE_PATCH = "PATCH /api/users/vehicles/{vehicle_id}"
VEHICLE_DEFAULT = "POST /api/users/vehicles/{vehicle_id}/set-default"
VEHICLE_DELETE = "DELETE /api/users/vehicles/{vehicle_id}"
BANNER_ADD = "POST /api/admin/banners"
BANNER_PATCH = "PATCH /api/admin/banners/{banner_id}"

_VEHICLE_KEYS = [Key("make", S), Key("model", S), Key("year", I), Key("battery_capacity_kwh", DBL),
                 Key("connector_type", S), Key("license_plate", S), Key("is_default", B)]
_BANNER_COLUMNS = [("title", S), ("subtitle", S), ("image_url", S), ("cta_text", S), ("cta_action", S),
                   ("priority", I), ("is_active", B), ("start_at", S), ("end_at", S), ("target_role", S),
                   ("target_city", S), ("target_state", S), ("min_app_version", S), ("max_app_version", S)]

# Body keys of every route: name, type, whether the call is unreadable without it, default.
ROUTES: dict[str, list[Key]] = {
    BOOKING: [Key("vehicle_id", L), Key("station_id", L, True), Key("connector_id", L, True),
              Key("start_time", S, True), Key("end_time", S, True)],
    CANCEL: [],
    START: [Key("connector_id", L, True), Key("booking_id", L), Key("vehicle_id", L)],
    STOP: [Key("energy_kwh", DBL, True)],
    PAY: [Key("payment_method", S, True)],
    NEARBY: [Key("lat", DBL, True), Key("lng", DBL, True), Key("radius_km", DBL, False, 25.0),
             Key("limit", I, False, 50)],
    NEARBY_LEGACY: [Key("lat", DBL, True), Key("lng", DBL, True), Key("radius_km", DBL, False, 25.0),
                    Key("limit", I, False, 50)],
    STATION_LIST: [Key("connector_type", S), Key("power_type", S), Key("include_connectors", B, False, False),
                   Key("limit", I, False, 50), Key("offset", I, False, 0)],
    HOME_BANNERS: [Key("role", S, False, "all"), Key("city", S), Key("state", S), Key("app_version", S),
                   Key("limit", I, False, 10)],
    REFRESH: [Key("refresh_token", S, True), Key("new_refresh_token", S, True)],
    LOGOUT: [Key("refresh_token", S, True)],
    LOGIN: [Key("email", S, True), Key("refresh_token", S, True)],
    REGISTER: [Key("email", S, True), Key("password_hash", S, True), Key("name", S), Key("phone", S),
               Key("refresh_token", S)],
    PROFILE: [Key("name", S), Key("phone", S)],
    VEHICLE_ADD: list(_VEHICLE_KEYS),
    VEHICLE_PATCH: list(_VEHICLE_KEYS),
    VEHICLE_DEFAULT: [],
    VEHICLE_DELETE: [],
    BANNER_ADD: [Key(n, t, n in ("title", "image_url")) for n, t in _BANNER_COLUMNS],
    BANNER_PATCH: [Key(n, t) for n, t in _BANNER_COLUMNS],
}

ENVELOPE = ["req_id", "req_ts", "received_at", "route", "user_id", "path_id", "idempotency_key",
            "user_agent"]

LATE_AFTER = "INTERVAL 10 MINUTES"


def distinct_calls(requests: DataFrame, routes: list[str] | None = None) -> DataFrame:
    """One row per call (``req_id``), optionally restricted to some routes.

    Rows sharing a ``req_id`` are redeliveries of one call, so any copy is kept.
    The route filter runs before the de-duplicating shuffle and reaches the scan.
    """
    if routes is not None:
        requests = requests.where(F.col("route").isin(routes))
    return requests.dropDuplicates(["req_id"])


def _body_schema(keys: list[Key]) -> T.StructType:
    return T.StructType([T.StructField(k.name, k.dtype, True) for k in keys])


def parse_body(calls: DataFrame, route: str) -> DataFrame:
    """Typed body columns for calls of one route.

    Adds one column per body key (with the route's default when the key is
    absent), ``has_<key>`` flags, ``body_ok`` and ``error``.
    """
    keys = ROUTES[route]
    raw = F.from_json(F.col("body"), "map<string,string>")
    typed = F.from_json(F.col("body"), _body_schema(keys)) if keys else None
    calls = calls.withColumn("_raw", raw)
    if typed is not None:
        calls = calls.withColumn("_typed", typed)
    cols = [F.col(c) for c in calls.columns if c not in ("_raw", "_typed")]
    problems = [F.when(F.col("_raw").isNull(), F.lit("unreadable_body"))]
    for k in keys:
        present = F.coalesce(F.map_contains_key("_raw", F.lit(k.name)), F.lit(False))
        raw_value = F.col("_raw")[k.name]
        value = F.col("_typed")[k.name]
        if k.default is not None:
            value = F.when(present, value).otherwise(F.lit(k.default).cast(k.dtype))
        cols.append(F.when(F.col("_raw").isNotNull(), value).alias(k.name))
        cols.append(present.alias(f"has_{k.name}"))
        if k.required:
            problems.append(F.when(~present | raw_value.isNull(), F.lit(f"missing:{k.name}")))
            problems.append(F.when(F.col("_typed")[k.name].isNull(), F.lit(f"wrong_type:{k.name}")))
    error = F.coalesce(*problems) if len(problems) > 1 else problems[0]
    return calls.select(*cols, error.alias("error")).withColumn("body_ok", F.col("error").isNull())


def route_requests(requests: DataFrame, route: str) -> DataFrame:
    """Distinct calls of one route with their parsed body."""
    return parse_body(distinct_calls(requests, [route]), route)


def is_late(received: Column | str = "received_at", sent: Column | str = "req_ts") -> Column:
    received = F.col(received) if isinstance(received, str) else received
    sent = F.col(sent) if isinstance(sent, str) else sent
    return received > sent + F.expr(LATE_AFTER)


def _route_error(route: str) -> Column:
    """The first problem of a call's body under one route's schema, NULL when readable."""
    keys = ROUTES[route]
    raw = F.from_json(F.col("body"), "map<string,string>")
    problems = [F.when(raw.isNull(), F.lit("unreadable_body"))]
    if keys:
        typed = F.from_json(F.col("body"), _body_schema(keys))
        for k in keys:
            if k.required:
                problems.append(F.when(raw[k.name].isNull(), F.lit(f"missing:{k.name}")))
                problems.append(F.when(typed[k.name].isNull(), F.lit(f"wrong_type:{k.name}")))
    return F.coalesce(*problems) if len(problems) > 1 else problems[0]


def request_log_status(requests: DataFrame) -> DataFrame:
    """One row per distinct call: route, req_ts, ``ok`` or ``quarantined`` with an error, and lateness.

    The log is de-duplicated once and each body is checked against its route's
    schema in the same projection; calls on undeclared routes are quarantined.
    """
    error = None
    for route in ROUTES:
        branch = F.col("route") == route
        error = F.when(branch, _route_error(route)) if error is None else error.when(branch, _route_error(route))
    error = error.otherwise(F.lit("unknown_route"))
    return (distinct_calls(requests)
            .select("req_id", "route", "req_ts", "received_at", error.alias("error"))
            .select("req_id", "route", "req_ts",
                    F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
                    "error", is_late().alias("late")))


def route_table_name(route: str) -> str:
    """A folder name for a route, e.g. ``post_api_sessions_session_id_stop``."""
    cleaned = "".join(ch.lower() if ch.isalnum() else "_" for ch in route)
    return "_".join(part for part in cleaned.split("_") if part)
