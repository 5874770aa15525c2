"""Explicit schemas of the snapshot tables and the rules declared on them.

Every table is read with one of these schemas; nothing is inferred. The declared
rules (required columns, string length limits, defaults, foreign keys) are kept
next to the types so the constraint checks and the append helpers share them.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampNTZType()
D = T.DateType()
MONEY = T.DecimalType(10, 2)
ENERGY = T.DecimalType(10, 3)
UNIT_PRICE = T.DecimalType(10, 4)
LAT = T.DecimalType(10, 8)
LNG = T.DecimalType(11, 8)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLES: dict[str, T.StructType] = {
    "users": _struct(("id", L), ("email", S), ("password_hash", S), ("name", S), ("phone", S),
                     ("role", S), ("created_at", TS), ("updated_at", TS)),
    "refresh_tokens": _struct(("id", L), ("user_id", L), ("token_hash", S), ("expires_at", TS),
                              ("revoked_at", TS), ("created_at", TS)),
    "vehicles": _struct(("id", L), ("user_id", L), ("make", S), ("model", S), ("year", I),
                        ("battery_capacity_kwh", MONEY), ("connector_type", S), ("license_plate", S),
                        ("is_default", B), ("created_at", TS), ("updated_at", TS)),
    "stations": _struct(("id", L), ("name", S), ("address", S), ("latitude", LAT), ("longitude", LNG),
                        ("operator_name", S), ("amenities", T.ArrayType(S)), ("status", S),
                        ("created_at", TS), ("updated_at", TS)),
    "connectors": _struct(("id", L), ("station_id", L), ("name", S), ("connector_type", S),
                          ("power_type", S), ("max_power_kw", MONEY), ("price_per_kwh", UNIT_PRICE),
                          ("price_per_minute", UNIT_PRICE), ("status", S), ("created_at", TS),
                          ("updated_at", TS)),
    "tariffs": _struct(("id", L), ("name", S), ("connector_type", S), ("power_type", S),
                       ("price_per_kwh", UNIT_PRICE), ("price_per_minute", UNIT_PRICE), ("currency", S),
                       ("valid_from", TS), ("valid_to", TS), ("created_at", TS), ("updated_at", TS)),
    "home_banners": _struct(("id", L), ("title", S), ("subtitle", S), ("image_url", S), ("cta_text", S),
                            ("cta_action", S), ("priority", I), ("is_active", B), ("start_at", TS),
                            ("end_at", TS), ("target_role", S), ("target_city", S), ("target_state", S),
                            ("min_app_version", S), ("max_app_version", S), ("created_by", L),
                            ("created_at", TS), ("updated_at", TS)),
    "bookings": _struct(("id", L), ("user_id", L), ("vehicle_id", L), ("station_id", L),
                        ("connector_id", L), ("status", S), ("start_time", TS), ("end_time", TS),
                        ("pricing_snapshot", S), ("created_at", TS), ("updated_at", TS)),
    "sessions": _struct(("id", L), ("user_id", L), ("vehicle_id", L), ("station_id", L),
                        ("connector_id", L), ("booking_id", L), ("status", S), ("start_time", TS),
                        ("end_time", TS), ("energy_kwh", ENERGY), ("cost", MONEY), ("tariff_snapshot", S),
                        ("energy_source", S), ("created_at", TS), ("updated_at", TS)),
    "invoices": _struct(("id", L), ("user_id", L), ("session_id", L), ("amount", MONEY),
                        ("tax_amount", MONEY), ("total_amount", MONEY), ("status", S), ("due_date", D),
                        ("paid_at", TS), ("created_at", TS), ("updated_at", TS)),
    "payments": _struct(("id", L), ("invoice_id", L), ("user_id", L), ("amount", MONEY),
                        ("payment_method", S), ("transaction_id", S), ("status", S), ("created_at", TS),
                        ("updated_at", TS)),
    "api_requests": _struct(("req_id", L), ("req_ts", TS), ("received_at", TS), ("route", S),
                            ("user_id", L), ("path_id", L), ("idempotency_key", S), ("user_agent", S),
                            ("body", S)),
}

SNAPSHOT_TABLES = [t for t in TABLES if t != "api_requests"]

# Price snapshot frozen into bookings (pricing_snapshot) and sessions (tariff_snapshot).
PRICE_SNAPSHOT = _struct(("price_per_kwh", UNIT_PRICE), ("price_per_minute", UNIT_PRICE),
                         ("max_power_kw", MONEY), ("captured_at", TS), ("idempotency_key", S))

# Columns declared NOT NULL, besides every table's primary key `id`.
REQUIRED: dict[str, list[str]] = {
    "users": ["email", "password_hash"],
    "refresh_tokens": ["token_hash", "expires_at"],
    "stations": ["name"],
    "connectors": ["station_id"],
    "bookings": ["station_id"],
    "sessions": ["station_id"],
    "home_banners": ["title", "image_url"],
}

# Declared character limits of VARCHAR columns.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "users": {"email": 255, "password_hash": 255, "name": 255, "phone": 50, "role": 50},
    "stations": {"name": 255, "operator_name": 255, "status": 50},
    "connectors": {"name": 100, "connector_type": 50, "status": 50, "power_type": 20},
    "vehicles": {"make": 100, "model": 100, "connector_type": 50, "license_plate": 50},
}

# Foreign keys: (child table, column, parent table, cascades on delete of the parent).
FOREIGN_KEYS: list[tuple[str, str, str, bool]] = [
    ("refresh_tokens", "user_id", "users", True),
    ("vehicles", "user_id", "users", True),
    ("connectors", "station_id", "stations", True),
    ("bookings", "user_id", "users", True),
    ("bookings", "vehicle_id", "vehicles", False),
    ("bookings", "station_id", "stations", True),
    ("bookings", "connector_id", "connectors", False),
    ("sessions", "user_id", "users", True),
    ("sessions", "vehicle_id", "vehicles", False),
    ("sessions", "station_id", "stations", True),
    ("sessions", "connector_id", "connectors", False),
    ("sessions", "booking_id", "bookings", False),
    ("invoices", "user_id", "users", True),
    ("invoices", "session_id", "sessions", False),
    ("payments", "invoice_id", "invoices", False),
    ("payments", "user_id", "users", False),
    ("home_banners", "created_by", "users", False),
]

# Column defaults applied when an inserted row omits the column (created_at and
# updated_at default to the request time and are handled by the callers).
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"role": "driver"},
    "vehicles": {"is_default": False},
    "stations": {"status": "active"},
    "connectors": {"status": "available"},
    "bookings": {"status": "pending"},
    "sessions": {"status": "active", "energy_source": "client"},
    "invoices": {"status": "pending"},
    "payments": {"status": "pending"},
    "tariffs": {"currency": "INR"},
    "home_banners": {"priority": 0, "is_active": True, "target_role": "all"},
}


def columns(table: str) -> list[str]:
    return [f.name for f in TABLES[table].fields]
