"""Folds that decide the calls of each connector one at a time, as sorted rows stream by.

Rows arrive connector by connector: first those that tell its present state (without a
time), then the calls in request order. Only the state of one connector is kept. The module
is shipped by value, so executors need not have the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECISION = "req_id long, at long, connector_id long, creates boolean, reason string, ref long, found_id long"
DECISION_ARROW = pa.schema([("req_id", pa.int64()), ("at", pa.int64()), ("connector_id", pa.int64()), ("creates", pa.bool_()),
                            ("reason", pa.string()), ("ref", pa.int64()), ("found_id", pa.int64())])
DAY_US = 86_400_000_000
LONG_DAYS = 40


class Charging:
    """A connector with its sessions; ``ref`` is the call that started a session of this release."""

    def __init__(self) -> None:
        self.exists, self.status = False, None
        self.sessions, self.keyed, self.used = {}, {}, set()

    def _add(self, name, user, active, key, rank) -> None:
        self.sessions[name] = [user, active]
        if active and key and user is not None:
            self.keyed.setdefault((user, key), {})[name] = rank

    def know(self, row: dict) -> None:
        if row["kind"] == "connector":
            self.exists, self.status = True, row["status"]
        else:
            began = row["began"]
            self._add(("id", row["row_id"]), row["user_id"], row["status"] == "active", row["key"],
                      (began is not None, began or 0, False, row["row_id"]))

    def decide(self, row: dict) -> dict:
        return self._start(row) if row["kind"] == "start" else self._stop(row)

    def _start(self, row: dict) -> dict:
        running = {name: rank for name, rank in self.keyed.get((row["user_id"], row["key"]), {}).items() if self.sessions[name][1]}
        if running:
            origin, number = max(running, key=running.get)
            return {"reason": "replayed", "ref" if origin == "ref" else "found_id": number}
        reason, booking = row["reason"], row["booking_id"]
        if booking in self.used and reason != "not_found":
            reason = "booking_not_active"
        if reason is None and self.status != "available":
            reason = "connector_unavailable"
        if reason is not None:
            return {"reason": reason}
        self.status = "in_use"
        if booking is not None:
            self.used.add(booking)
        self._add(("ref", row["req_id"]), row["user_id"], True, row["key"], (True, row["at"], True, row["req_id"]))
        return {"creates": True, "ref": row["req_id"]}

    def _stop(self, row: dict) -> dict:
        session = self.sessions.get(("id", row["row_id"]) if row["ref"] is None else ("ref", row["ref"]))
        if session is None or session[0] is None or session[0] != row["user_id"]:
            return {"reason": "not_found"}
        if not session[1]:
            return {"reason": "session_not_active"}
        session[1] = False
        if self.exists:
            self.status = "available"
        return {}


class Calendar:
    """A connector's bookings that may block a window or be cancelled, found by the days they touch."""

    def __init__(self) -> None:
        self.bookings, self.days = {}, {}

    @staticmethod
    def _days(start: int, end: int) -> list:
        first, last = min(start, end) // DAY_US, max(start, end) // DAY_US
        return [None] if last - first > LONG_DAYS else list(range(first, last + 1))

    def _add(self, name, user, status, start, end) -> None:
        self.bookings[name] = [user, status, start, end]
        if status in ("pending", "confirmed", "in_progress") and start is not None and end is not None:
            for day in self._days(start, end):
                self.days.setdefault(day, set()).add(name)

    def know(self, row: dict) -> None:
        self._add(("id", row["row_id"]), row["user_id"], row["status"], row["began"], row["ended"])

    def decide(self, row: dict) -> dict:
        return self._admit(row) if row["kind"] == "admit" else self._cancel(row)

    def _admit(self, row: dict) -> dict:
        start, end = row["began"], row["ended"]
        near = (self.bookings[name] for day in [None, *self._days(start, end)] for name in self.days.get(day, ()))
        if any(status != "cancelled" and s < end and e > start for _, status, s, e in near):
            return {"reason": "slot_taken"}
        if row["reason"] is not None:
            return {"reason": row["reason"]}
        self._add(("ref", row["req_id"]), row["user_id"], "confirmed", start, end)
        return {"creates": True, "ref": row["req_id"]}

    def _cancel(self, row: dict) -> dict:
        booking = self.bookings.get(("id", row["row_id"]) if row["ref"] is None else ("ref", row["ref"]))
        if booking is None or booking[0] is None or booking[0] != row["user_id"] or booking[1] not in ("pending", "confirmed"):
            return {"reason": "not_cancellable"}
        booking[1] = "cancelled"
        return {"ref": row["ref"]}


def _fold(kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, state = None, None
        for batch in batches:
            decided = []
            for row in batch.to_pylist():
                if (row["connector_id"], row["alone"]) != lane:
                    lane, state = (row["connector_id"], row["alone"]), kind()
                if row["at"] is None:
                    state.know(row)
                else:
                    decided.append({"req_id": row["req_id"], "at": row["at"], "connector_id": row["connector_id"],
                                    "creates": False, **state.decide(row)})
            yield pa.RecordBatch.from_pylist(decided, schema=DECISION_ARROW)
    return run


def decide_in_order(rows: DataFrame, kind: type) -> DataFrame:
    """Decide the calls among ``rows`` with one ``kind`` (:class:`Charging` or :class:`Calendar`) per connector.

    Rows without a connector stand alone, each under its own row id.
    """
    columns = {"connector_id": "long", "kind": "string", "at": "long", "req_id": "long", "user_id": "long", "row_id": "long",
               "ref": "long", "key": "string", "booking_id": "long", "status": "string", "began": "long", "ended": "long",
               "reason": "string"}
    full = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()],
                       F.when(F.col("connector_id").isNull(), F.col("row_id")).alias("alone"))
    return (full.repartition("connector_id", "alone").sortWithinPartitions("connector_id", "alone", "at", "req_id")
            .mapInArrow(_fold(kind), DECISION))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
