"""A plain-Python model of the batch rules, applying requests one at a time.

It shares no code with the Spark operators: bodies are parsed with ``json``,
times with ``datetime`` and money with ``Decimal``. The tests run both on the
same tables and compare outcomes.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq

GRACE = dt.timedelta(minutes=15)


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def calls(data_dir: str, route: str) -> list[dict]:
    """Distinct calls of a route in request order, with the body parsed (``None`` when unreadable)."""
    seen = {}
    for r in rows(data_dir, "api_requests"):
        if r["route"] == route and r["req_id"] not in seen:
            seen[r["req_id"]] = r
    out = []
    for r in seen.values():
        try:
            body = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            body = None
        r = dict(r, parsed=body if isinstance(body, dict) else None)
        out.append(r)
    return sorted(out, key=lambda r: (r["req_ts"], r["req_id"]))


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_time(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def admit(data_dir: str) -> dict[int, tuple]:
    conns = {c["id"]: c for c in rows(data_dir, "connectors")}
    booked = [b for b in rows(data_dir, "bookings")
              if b["status"] in ("pending", "confirmed", "in_progress") and b["connector_id"] is not None]
    active = [s for s in rows(data_dir, "sessions") if s["status"] == "active" and s["connector_id"] is not None]
    next_id = max([b["id"] for b in rows(data_dir, "bookings")] or [0])
    admitted: list[tuple] = []
    out = {}
    for r in calls(data_dir, "POST /api/bookings"):
        b = r["parsed"]
        reason = None
        if b is None or not is_int(b.get("station_id")) or not is_int(b.get("connector_id")) \
                or b.get("start_time") is None or b.get("end_time") is None:
            reason = "bad_request"
        else:
            s, e = parse_time(b["start_time"]), parse_time(b["end_time"])
            c = conns.get(b["connector_id"])
            if s is None or e is None:
                reason = "bad_request"
            elif e <= s:
                reason = "bad_window"
            elif e - s > dt.timedelta(hours=24):
                reason = "window_too_long"
            elif c is None:
                reason = "connector_not_found"
            elif c["station_id"] != b["station_id"]:
                reason = "wrong_station"
            elif c["status"] == "offline":
                reason = "connector_offline"
            elif c["status"] == "maintenance":
                reason = "connector_maintenance"
            elif any(x["connector_id"] == c["id"] and x["start_time"] is not None and x["end_time"] is not None
                     and x["end_time"] > s and x["start_time"] < e for x in booked) \
                    or any(cid == c["id"] and xs < e and xe > s for cid, xs, xe in admitted):
                reason = "slot_taken"
            elif any(x["connector_id"] == c["id"] and x["start_time"] is not None and x["start_time"] <= e
                     and (x["end_time"] is None or x["end_time"] >= s) for x in active):
                reason = "active_session"
        if reason is None:
            next_id += 1
            admitted.append((b["connector_id"], s, e))
            out[r["req_id"]] = (None, next_id)
        else:
            out[r["req_id"]] = (reason, None)
    return out


def _key(snapshot):
    try:
        d = json.loads(snapshot) if snapshot else None
    except ValueError:
        return None
    return d.get("idempotency_key") if isinstance(d, dict) else None


def start(data_dir: str) -> dict[int, tuple]:
    conns = {c["id"]: dict(c) for c in rows(data_dir, "connectors")}
    books = {b["id"]: dict(b) for b in rows(data_dir, "bookings")}
    live = [(s["user_id"], _key(s["tariff_snapshot"]), s["start_time"], s["id"])
            for s in rows(data_dir, "sessions") if s["status"] == "active"]
    next_id = max([s["id"] for s in rows(data_dir, "sessions")] or [0])
    out = {}
    for r in calls(data_dir, "POST /api/sessions/start"):
        b, uid, key = r["parsed"], r["user_id"], r["idempotency_key"]
        if b is None or not is_int(b.get("connector_id")):
            out[r["req_id"]] = ("bad_request", None)
            continue
        if key:
            hits = [x for x in live if x[0] == uid and uid is not None and x[1] == key]
            if hits:
                best = max(hits, key=lambda x: (x[2] is not None, x[2] or dt.datetime.min, x[3]))
                out[r["req_id"]] = ("replayed", best[3])
                continue
        bid = b.get("booking_id")
        if bid is not None:
            bk = books.get(bid)
            if bk is None or bk["user_id"] != uid or uid is None:
                out[r["req_id"]] = ("not_found", None)
                continue
            if bk["status"] not in ("pending", "confirmed"):
                out[r["req_id"]] = ("booking_not_active", None)
                continue
            if bk["connector_id"] != b["connector_id"]:
                out[r["req_id"]] = ("connector_mismatch", None)
                continue
            if bk["start_time"] is None or bk["end_time"] is None or not (
                    bk["start_time"] - GRACE <= r["req_ts"] <= bk["end_time"] + GRACE):
                out[r["req_id"]] = ("outside_grace", None)
                continue
        c = conns.get(b["connector_id"])
        if c is None or c["status"] != "available":
            out[r["req_id"]] = ("connector_unavailable", None)
            continue
        next_id += 1
        c["status"] = "in_use"
        if bid is not None:
            books[bid]["status"] = "in_progress"
        live.append((uid, key or None, r["req_ts"], next_id))
        out[r["req_id"]] = (None, next_id)
    return out


def _price(snapshot, name):
    try:
        d = json.loads(snapshot) if snapshot else None
    except ValueError:
        return Decimal(0)
    v = d.get(name) if isinstance(d, dict) else None
    return Decimal(str(v)) if is_num(v) else Decimal(0)


def _cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def stop(data_dir: str, tax_rate: Decimal = Decimal("0.10")) -> dict[int, tuple]:
    sess = {s["id"]: dict(s) for s in rows(data_dir, "sessions")}
    next_invoice = max([i["id"] for i in rows(data_dir, "invoices")] or [0])
    out = {}
    for r in calls(data_dir, "POST /api/sessions/{session_id}/stop"):
        b = r["parsed"]
        e = b.get("energy_kwh") if b is not None else None
        if not is_num(e) or math.isnan(e) or e < 0 or e > 200:
            out[r["req_id"]] = ("bad_energy", None)
            continue
        s = sess.get(r["path_id"])
        if s is None or s["user_id"] is None or s["user_id"] != r["user_id"]:
            out[r["req_id"]] = ("not_found", None)
            continue
        if s["status"] != "active":
            out[r["req_id"]] = ("session_not_active", None)
            continue
        us = (r["req_ts"] - s["start_time"]) // dt.timedelta(microseconds=1) if s["start_time"] else 0
        n = Decimal(str(e)) * _price(s["tariff_snapshot"], "price_per_kwh") \
            + Decimal(us) / Decimal(60_000_000) * _price(s["tariff_snapshot"], "price_per_minute")
        amount, tax, total = _cents(n), _cents(n * tax_rate), _cents(n * (1 + tax_rate))
        s["status"] = "completed"
        next_invoice += 1
        out[r["req_id"]] = (None, (amount, tax, total, next_invoice, r["req_ts"].date() + dt.timedelta(days=30)))
    return out


def settle(data_dir: str) -> dict[int, tuple]:
    inv = {i["id"]: dict(i) for i in rows(data_dir, "invoices")}
    next_payment = max([p["id"] for p in rows(data_dir, "payments")] or [0])
    out = {}
    for r in calls(data_dir, "POST /api/billing/pay/{invoice_id}"):
        b = r["parsed"]
        method = b.get("payment_method") if b is not None else None
        i = inv.get(r["path_id"])
        if not isinstance(method, str) or method == "":
            out[r["req_id"]] = ("bad_request", None)
        elif i is None or i["user_id"] is None or i["user_id"] != r["user_id"]:
            out[r["req_id"]] = ("not_found", None)
        elif i["status"] == "paid":
            out[r["req_id"]] = ("already_paid", None)
        else:
            i["status"] = "paid"
            next_payment += 1
            out[r["req_id"]] = (None, (next_payment, i["total_amount"]))
    return out


def cancel(data_dir: str) -> dict[int, tuple]:
    """(reason, status of the booking after the batch) per cancel call."""
    books = {b["id"]: dict(b) for b in rows(data_dir, "bookings")}
    reasons = {}
    for r in calls(data_dir, "PATCH /api/bookings/{booking_id}/cancel"):
        b = books.get(r["path_id"])
        if b is not None and b["user_id"] is not None and b["user_id"] == r["user_id"] \
                and b["status"] in ("pending", "confirmed"):
            b["status"] = "cancelled"
            reasons[r["req_id"]] = (None, r["path_id"])
        else:
            reasons[r["req_id"]] = ("not_cancellable", r["path_id"])
    return {rid: (reason, books[path]["status"] if path in books else None)
            for rid, (reason, path) in reasons.items()}


def register(data_dir: str) -> dict[int, tuple]:
    emails = {u["email"] for u in rows(data_dir, "users")}
    next_id = max([u["id"] for u in rows(data_dir, "users")] or [0])
    out = {}
    for r in calls(data_dir, "POST /api/auth/register"):
        b = r["parsed"] or {}
        email, pw = b.get("email"), b.get("password_hash")
        if r["parsed"] is None or not email or not pw or not isinstance(email, str) or not isinstance(pw, str):
            out[r["req_id"]] = ("bad_request", None)
        elif email in emails:
            out[r["req_id"]] = ("email_taken", None)
        else:
            emails.add(email)
            next_id += 1
            out[r["req_id"]] = (None, next_id)
    return out


def classify(data_dir: str) -> dict[int, str | None]:
    ledger = rows(data_dir, "refresh_tokens")
    out = {}
    for route in ("POST /api/auth/refresh", "POST /api/auth/logout"):
        for r in calls(data_dir, route):
            tok = (r["parsed"] or {}).get("refresh_token")
            digest = hashlib.sha256(tok.encode("utf-8")).hexdigest() if isinstance(tok, str) else None
            matches = [t for t in ledger if t["user_id"] == r["user_id"] and t["token_hash"] == digest
                       and digest is not None and r["user_id"] is not None]
            live = [t for t in matches if t["revoked_at"] is None]
            if not matches:
                out[r["req_id"]] = "token_unknown"
            elif not live:
                out[r["req_id"]] = "token_revoked"
            elif all(t["expires_at"] < r["req_ts"] for t in live):
                out[r["req_id"]] = "token_expired"
            else:
                out[r["req_id"]] = None
    return out


def delete_vehicles(data_dir: str) -> tuple[dict, dict]:
    """(reason per call, is_default per surviving vehicle) after the delete calls, in order."""
    vehicles = {v["id"]: dict(v) for v in rows(data_dir, "vehicles")}
    used = {b["vehicle_id"] for b in rows(data_dir, "bookings")} | {s["vehicle_id"] for s in rows(data_dir, "sessions")}
    out = {}
    for r in calls(data_dir, "DELETE /api/users/vehicles/{vehicle_id}"):
        v = vehicles.get(r["path_id"])
        if v is None or v["user_id"] is None or v["user_id"] != r["user_id"]:
            out[r["req_id"]] = "not_found"
        elif v["id"] in used:
            out[r["req_id"]] = "referenced"
        else:
            del vehicles[v["id"]]
            out[r["req_id"]] = None
            if v["is_default"]:
                mine = [x for x in vehicles.values() if x["user_id"] == v["user_id"]]
                if mine:
                    best = max(mine, key=lambda x: (x["created_at"] is None, x["created_at"] or dt.datetime.min,
                                                    x["id"]))
                    for x in mine:
                        x["is_default"] = x["id"] == best["id"]
    return out, {k: v["is_default"] for k, v in vehicles.items()}


def set_default(data_dir: str) -> dict[int, bool]:
    vehicles = {v["id"]: dict(v) for v in rows(data_dir, "vehicles")}
    touched = set()
    for r in calls(data_dir, "POST /api/users/vehicles/{vehicle_id}/set-default"):
        v = vehicles.get(r["path_id"])
        if v is None or v["user_id"] is None or v["user_id"] != r["user_id"]:
            continue
        touched.add(v["user_id"])
        for x in vehicles.values():
            if x["user_id"] == v["user_id"]:
                x["is_default"] = x["id"] == v["id"]
    return {k: v["is_default"] for k, v in vehicles.items() if v["user_id"] in touched}


def patch_profiles(data_dir: str) -> dict[int, tuple]:
    users = {u["id"]: dict(u) for u in rows(data_dir, "users")}
    touched = {}
    for r in calls(data_dir, "PATCH /api/users/profile"):
        u = users.get(r["user_id"])
        if u is None:
            continue
        b = r["parsed"] or {}
        if isinstance(b.get("name"), str):
            u["name"] = b["name"]
        if isinstance(b.get("phone"), str):
            u["phone"] = b["phone"]
        touched[u["id"]] = r["req_ts"]
    return {k: (users[k]["name"], users[k]["phone"], ts) for k, ts in touched.items()}


def add_vehicles(data_dir: str) -> dict[int, tuple]:
    next_id = max([v["id"] for v in rows(data_dir, "vehicles")] or [0])
    out = {}
    for r in calls(data_dir, "POST /api/users/vehicles"):
        if r["user_id"] is None:
            continue
        next_id += 1
        flag = (r["parsed"] or {}).get("is_default") is True
        out[r["req_id"]] = (next_id, r["user_id"], flag)
    return out


def patch_vehicles(data_dir: str) -> dict[int, str | None]:
    owners = {v["id"]: v["user_id"] for v in rows(data_dir, "vehicles")}
    return {r["req_id"]: None if r["path_id"] in owners and owners[r["path_id"]] is not None
            and owners[r["path_id"]] == r["user_id"] else "not_found"
            for r in calls(data_dir, "PATCH /api/users/vehicles/{vehicle_id}")}


def record_tokens(data_dir: str) -> dict[int, tuple]:
    by_email = {u["email"]: u["id"] for u in rows(data_dir, "users")}
    next_id = max([t["id"] for t in rows(data_dir, "refresh_tokens")] or [0])
    out = {}
    for r in calls(data_dir, "POST /api/auth/login"):
        b = r["parsed"] or {}
        tok, email = b.get("refresh_token"), b.get("email")
        if not isinstance(tok, str) or not isinstance(email, str) or email not in by_email:
            continue
        next_id += 1
        out[r["req_id"]] = (by_email[email], hashlib.sha256(tok.encode("utf-8")).hexdigest(),
                            r["req_ts"] + dt.timedelta(days=30))
    return out


def revoke_tokens(data_dir: str) -> dict[int, object]:
    first = {}
    for r in calls(data_dir, "POST /api/auth/logout"):
        tok = (r["parsed"] or {}).get("refresh_token")
        if isinstance(tok, str):
            key = (r["user_id"], hashlib.sha256(tok.encode("utf-8")).hexdigest())
            first.setdefault(key, r["req_ts"])
    return {t["id"]: t["revoked_at"] if t["revoked_at"] is not None else first.get((t["user_id"], t["token_hash"]))
            for t in rows(data_dir, "refresh_tokens")}


def create_banners(data_dir: str) -> dict[int, tuple]:
    roles = {u["id"]: u["role"] for u in rows(data_dir, "users")}
    next_id = max([b["id"] for b in rows(data_dir, "home_banners")] or [0])
    out = {}
    for r in calls(data_dir, "POST /api/admin/banners"):
        b = r["parsed"]
        if r["user_id"] is None or r["user_id"] not in roles:
            out[r["req_id"]] = ("unknown_user", None, None)
            continue
        if roles[r["user_id"]] not in ("admin", "superadmin"):
            out[r["req_id"]] = ("forbidden", None, None)
            continue
        if b is None or not isinstance(b.get("title"), str) or not isinstance(b.get("image_url"), str):
            out[r["req_id"]] = ("bad_request", None, None)
            continue
        times = {k: b.get(k) for k in ("start_at", "end_at")}
        parsed = {k: parse_time(v) for k, v in times.items()}
        if any(times[k] is not None and parsed[k] is None for k in times):
            out[r["req_id"]] = ("bad_timestamp", None, None)
            continue
        next_id += 1
        out[r["req_id"]] = (None, next_id, parsed["start_at"])
    return out


def rotate_tokens(data_dir: str) -> dict[int, tuple]:
    ledger = [dict(t) for t in rows(data_dir, "refresh_tokens")]
    out = {}

    def sha(t):
        return hashlib.sha256(t.encode("utf-8")).hexdigest() if isinstance(t, str) else None

    for r in calls(data_dir, "POST /api/auth/refresh"):
        b = r["parsed"] or {}
        d, new = sha(b.get("refresh_token")), b.get("new_refresh_token")
        uid = r["user_id"]
        matches = [t for t in ledger if uid is not None and d is not None and t["user_id"] == uid
                   and t["token_hash"] == d]
        live = [t for t in matches if t["revoked_at"] is None]
        if not matches:
            reason = "token_unknown"
        elif not live:
            reason = "token_revoked"
        elif all(t["expires_at"] < r["req_ts"] for t in live):
            reason = "token_expired"
        elif not isinstance(new, str):
            reason = "bad_request"
        else:
            reason = None
        if reason is None:
            for t in live:
                t["revoked_at"] = r["req_ts"]
            ledger.append({"user_id": uid, "token_hash": sha(new), "revoked_at": None, "expires_at": r["req_ts"] + dt.timedelta(days=30)})
            out[r["req_id"]] = (None, sha(new))
        else:
            out[r["req_id"]] = (reason, None)
    return out


FOREIGN = [("refresh_tokens", "user_id", "users", True), ("vehicles", "user_id", "users", True),
           ("connectors", "station_id", "stations", True), ("bookings", "user_id", "users", True),
           ("bookings", "vehicle_id", "vehicles", False), ("bookings", "station_id", "stations", True),
           ("bookings", "connector_id", "connectors", False), ("sessions", "user_id", "users", True),
           ("sessions", "vehicle_id", "vehicles", False), ("sessions", "station_id", "stations", True),
           ("sessions", "connector_id", "connectors", False), ("sessions", "booking_id", "bookings", False),
           ("invoices", "user_id", "users", True), ("invoices", "session_id", "sessions", False),
           ("payments", "invoice_id", "invoices", False), ("payments", "user_id", "users", False),
           ("home_banners", "created_by", "users", False)]


def cascade(data_dir: str, requests: list[tuple[str, int]]) -> dict[tuple, tuple]:
    """(reason, removed_rows) per (table, id), each checked against the tables as given."""
    tables = {t: rows(data_dir, t) for t in {c for c, _, _, _ in FOREIGN} | {"users", "stations"}}
    out = {}
    for root, rid in requests:
        if not any(r["id"] == rid for r in tables[root]):
            out[(root, rid)] = ("not_found", 0)
            continue
        removed = {(root, rid)}
        for child, col, parent, cascades in FOREIGN:
            if cascades and parent == root:
                removed |= {(child, r["id"]) for r in tables[child] if r[col] == rid}
        blocked = any((parent, r[col]) in removed and (child, r["id"]) not in removed
                      for child, col, parent, _ in FOREIGN for r in tables[child] if r[col] is not None)
        out[(root, rid)] = ("referenced", 0) if blocked else (None, len(removed))
    return out


BANNER_COLUMNS = ["title", "subtitle", "image_url", "cta_text", "cta_action", "priority", "is_active", "start_at",
                  "end_at", "target_role", "target_city", "target_state", "min_app_version", "max_app_version"]


def patch_banners(data_dir: str) -> dict[int, str | None]:
    roles = {u["id"]: u["role"] for u in rows(data_dir, "users")}
    known = {b["id"] for b in rows(data_dir, "home_banners")}
    out = {}
    for r in calls(data_dir, "PATCH /api/admin/banners/{banner_id}"):
        b = r["parsed"]
        if r["user_id"] is None or r["user_id"] not in roles:
            out[r["req_id"]] = "unknown_user"
        elif roles[r["user_id"]] not in ("admin", "superadmin"):
            out[r["req_id"]] = "forbidden"
        elif r["path_id"] not in known:
            out[r["req_id"]] = "not_found"
        elif any((b or {}).get(k) is not None and parse_time(b.get(k)) is None for k in ("start_at", "end_at")):
            out[r["req_id"]] = "bad_timestamp"
        else:
            out[r["req_id"]] = None
    return out
