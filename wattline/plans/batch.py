"""A day of the request log applied as one batch through the write operators.

Bookings are admitted, then cancellations applied, then sessions started,
stopped and paid, each step reading the tables the previous step produced.
The changed tables are published together as one snapshot version, which also
cuts the lineage, and the billing summary is computed on the published tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import billing, bookings, sessions
from wattline.plans.common import output_folder, table
from wattline.session import materialize
from wattline.sources import requests as rq
from wattline.sources import snapshots


def first_day(log: DataFrame) -> dt.date:
    """The earliest calendar day (UTC) present in a request log."""
    return log.agg(F.min(F.to_date("req_ts"))).first()[0]


def charge_day(spark: SparkSession, tables: dict[str, DataFrame], log: DataFrame, day: dt.date,
               dest: str) -> dict[str, DataFrame]:
    """Apply the booking, cancel, start, stop and pay calls of ``day`` in that order and publish.

    Returns the outcome table of every step, the published ``snapshot`` manifest
    rows and the ``billing_summary`` over the new tables.
    """
    today = log.where(F.to_date("req_ts") == F.lit(day))

    def route(name: str) -> DataFrame:
        return rq.route_requests(today, name)

    admitted = bookings.admit_bookings(route(rq.BOOKING), tables["bookings"], tables["sessions"], tables["connectors"])
    after_admit = materialize(admitted["bookings"])
    cancelled = bookings.cancel_bookings(route(rq.CANCEL), after_admit)
    after_cancel = materialize(cancelled["bookings"])
    started = sessions.start_sessions(spark, route(rq.START), tables["sessions"], after_cancel, tables["connectors"])
    live = {n: materialize(started[n]) for n in ("sessions", "connectors", "bookings")}
    stopped = sessions.stop_sessions(route(rq.STOP), live["sessions"], live["connectors"], live["bookings"],
                                     tables["invoices"])
    after_stop = materialize(stopped["invoices"])
    settled = billing.settle_invoices(route(rq.PAY), after_stop, tables["payments"])
    changed = {"bookings": stopped["bookings"], "sessions": stopped["sessions"], "connectors": stopped["connectors"],
               "invoices": settled["invoices"], "payments": tables["payments"].unionByName(settled["payments"])}
    manifest = snapshots.write_snapshot(spark, changed, dest)
    published = {n: snapshots.read_published(spark, dest, n) for n in changed}
    summary = billing.billing_summary(tables["users"], published["sessions"], published["invoices"])
    return {"admit": admitted["outcomes"], "cancel": cancelled["outcomes"], "start": started["outcomes"],
            "stop": stopped["outcomes"], "pay": settled["outcomes"], "snapshot": manifest,
            "billing_summary": summary, **{f"published_{n}": df for n, df in published.items()}}


def charge_day_batch_job(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Run the first day of the request log (or ``day``) as one batch; returns the new billing summary."""
    names = ["users", "bookings", "sessions", "connectors", "invoices", "payments"]
    tables = {n: table(spark, data_dir, n) for n in names}
    log = table(spark, data_dir, "api_requests")
    day = day or first_day(log)
    return charge_day(spark, tables, log, day, output_folder(spark, "charge-day"))["billing_summary"]


def account_day(spark: SparkSession, tables: dict[str, DataFrame], today: DataFrame) -> dict[str, DataFrame]:
    """Apply one day's account calls: sign-ups (with their tokens), profiles, vehicles, tokens and banners."""
    from wattline.operators import accounts, banners

    def route(name: str) -> DataFrame:
        return rq.route_requests(today, name)

    signed = accounts.register_users(route(rq.REGISTER), tables["users"])
    users = materialize(tables["users"].unionByName(signed["new_users"]))
    first_tokens = accounts.record_tokens(signed["accepted"].where(F.col("refresh_token").isNotNull()),
                                          signed["new_users"].select("id", "email"), tables["refresh_tokens"])
    tokens = materialize(tables["refresh_tokens"].unionByName(first_tokens.drop("req_id")))
    logins = accounts.record_tokens(route(rq.LOGIN), users, tokens)
    tokens = materialize(tokens.unionByName(logins.drop("req_id")))
    tokens = materialize(accounts.rotate_tokens(route(rq.REFRESH), tokens)["tokens"])
    tokens = materialize(accounts.revoke_tokens(route(rq.LOGOUT), tokens))
    users = materialize(accounts.patch_profiles(route(rq.PROFILE), users)["users"])
    vehicles = materialize(accounts.add_vehicles(route(rq.VEHICLE_ADD), tables["vehicles"])["vehicles"])
    vehicles = materialize(accounts.patch_vehicles(route(rq.VEHICLE_PATCH), vehicles)["vehicles"])
    vehicles = materialize(accounts.set_default_vehicles(route(rq.VEHICLE_DEFAULT), vehicles)["vehicles"])
    vehicles = materialize(accounts.delete_vehicles(route(rq.VEHICLE_DELETE), vehicles, tables["bookings"],
                                                    tables["sessions"])["vehicles"])
    home = materialize(banners.create_banners(route(rq.BANNER_ADD), users, tables["home_banners"])["banners"])
    home = materialize(banners.patch_banners(route(rq.BANNER_PATCH), users, home)["banners"])
    return {"users": users, "refresh_tokens": tokens, "vehicles": vehicles, "home_banners": home}


def replay_request_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tables by applying the whole log, one day at a time in calendar order.

    Each day runs the charging calls (bookings, cancellations, starts, stops,
    payments) and then the account calls, every step reading the previous
    step's output, and publishes the day's tables as one snapshot version.
    Returns the row count of every table after the last day.
    """
    from wattline.sources.schemas import SNAPSHOT_TABLES

    names = [n for n in SNAPSHOT_TABLES if n != "tariffs"]
    tables = {n: table(spark, data_dir, n) for n in names}
    log = table(spark, data_dir, "api_requests")
    days = [r[0] for r in log.select(F.to_date("req_ts").alias("d")).distinct().orderBy("d").collect()]
    dest = output_folder(spark, "replay")
    for day in days:
        charged = charge_day(spark, tables, log, day, f"{dest}/charging")
        for n in ("bookings", "sessions", "connectors", "invoices", "payments"):
            tables[n] = charged[f"published_{n}"]
        today = log.where(F.to_date("req_ts") == F.lit(day))
        changed = account_day(spark, tables, today)
        manifest = snapshots.write_snapshot(spark, changed, f"{dest}/accounts")
        manifest.collect()
        for n in changed:
            tables[n] = snapshots.read_published(spark, f"{dest}/accounts", n)
    counts = [(n, day, tables[n].count()) for n in names]
    return spark.createDataFrame(counts, "table_name string, through_day date, row_count bigint")
