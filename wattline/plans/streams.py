"""Streaming jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import billing, sessions
from wattline.plans.common import calls, output_folder, table
from wattline.sources import requests as rq
from wattline.streaming import billing as sb


def stream_billing_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing summary kept current by streaming the changes of the log's stops and settlements.

    The stop and pay calls are decided against the snapshot, their accepted
    outcomes are published as a change feed (one file per day of events) and a
    streaming aggregation sums the changes per user; the result is the snapshot
    summary plus the streamed totals.
    """
    users, snap_sessions, invoices = (table(spark, data_dir, n) for n in ("users", "sessions", "invoices"))
    stopped = sessions.stop_sessions(calls(spark, data_dir, rq.STOP), snap_sessions, table(spark, data_dir, "connectors"),
                                     table(spark, data_dir, "bookings"), invoices)
    energy = stopped["sessions"].select(F.col("id").alias("session_id"), "energy_kwh")
    stops = stopped["issued"].join(energy, "session_id").select(
        "req_ts", "user_id", F.lit(None).cast("string").alias("reason"), "energy_kwh", "amount", "total_amount")
    pays = billing.settle_invoices(calls(spark, data_dir, rq.PAY), stopped["invoices"],
                                   table(spark, data_dir, "payments"))["outcomes"]
    pays = pays.join(calls(spark, data_dir, rq.PAY).select("req_id", "req_ts"), "req_id")
    changes = sb.billing_changes(stops, pays, stopped["invoices"])
    root = output_folder(spark, "billing-stream")
    (changes.withColumn("_day", F.to_date("event_ts")).repartition("_day").drop("_day")
     .write.mode("overwrite").parquet(f"{root}/changes"))
    sb.run_billing_stream(spark, f"{root}/changes", f"{root}/totals", f"{root}/checkpoint")
    base = billing.billing_summary(users, snap_sessions, invoices)
    return sb.current_summary(base, sb.latest_totals(spark, f"{root}/totals"))
