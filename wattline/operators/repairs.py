"""Repair of what interrupted session starts and stops left half written.

Every rule compares a row with what the sessions say and changes it only if they
disagree, so a second run over the repaired tables finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.ordering import assign_ids
from wattline.operators.bookings import BLOCKING
from wattline.session import materialize

TAX_PERCENT = 10
DUE_DAYS = 30


def connector_repairs(connectors: DataFrame, sessions: DataFrame) -> DataFrame:
    """Connectors marked in use without an active session on them, or available with one."""
    busy = (sessions.where("status = 'active' AND connector_id IS NOT NULL").select(F.col("connector_id").alias("id")).distinct()
            .withColumn("_busy", F.lit(True)))
    right = F.when(F.col("_busy"), F.lit("in_use")).otherwise(F.lit("available"))
    return (connectors.where("status IN ('in_use', 'available')").join(busy, "id", "left").where(F.col("status") != right)
            .select("id", F.col("status").alias("old_status"), right.alias("new_status")).distinct())


def booking_repairs(bookings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Open bookings whose sessions are active or completed, but whose status says otherwise."""
    used = sessions.where("booking_id IS NOT NULL").groupBy(F.col("booking_id").alias("id")).agg(
        F.max(F.expr("coalesce(status = 'active', false)")).alias("_active"),
        F.max(F.expr("coalesce(status = 'completed', false)")).alias("_completed"))
    right = F.when(F.col("_active"), F.lit("in_progress")).when(F.col("_completed"), F.lit("completed"))
    return (bookings.where(F.col("status").isin(list(BLOCKING))).join(used, "id").where(F.col("status") != right)
            .select("id", F.col("status").alias("old_status"), right.alias("new_status")).distinct())


def missing_invoices(sessions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Completed sessions that no invoice names."""
    invoiced = invoices.where("session_id IS NOT NULL").select(F.col("session_id").alias("id"))
    return sessions.where("status = 'completed'").join(invoiced, "id", "left_anti")


def with_new_status(table: DataFrame, repairs: DataFrame) -> DataFrame:
    return (table.join(repairs.select("id", "new_status"), "id", "left")
            .withColumn("status", F.coalesce("new_status", "status")).drop("new_status"))


def repair_partial_writes(connectors: DataFrame, bookings: DataFrame, sessions: DataFrame,
                          invoices: DataFrame) -> dict[str, DataFrame]:
    """Bring connectors, bookings and invoices in line with the sessions.

    Returns ``repairs`` (one row per repaired connector, booking and session), the three
    repaired tables, and ``not_invoiced``: completed sessions without an invoice that lack
    the cost or end time to write one. A new invoice is dated by its session's end.
    """
    lacking = missing_invoices(sessions, invoices)
    known = F.col("cost").isNotNull() & F.col("end_time").isNotNull()

    def percent_of_cost(percent: int) -> Column:
        return F.round(F.col("cost").cast("decimal(20,4)") * F.lit(percent) / F.lit(100), 2).cast("decimal(10,2)")

    due = materialize(lacking.where(known).select(
        F.col("id").alias("session_id"), "user_id", "end_time", percent_of_cost(100).alias("amount"),
        percent_of_cost(TAX_PERCENT).alias("tax_amount"), percent_of_cost(100 + TAX_PERCENT).alias("total_amount"),
        F.date_add(F.to_date("end_time"), DUE_DAYS).alias("due_date")).dropDuplicates(["session_id"]))
    new_invoices = assign_ids(due, invoices, ts="end_time", rid="session_id").select(
        "id", "user_id", "session_id", "amount", "tax_amount", "total_amount", F.lit("pending").alias("status"), "due_date",
        F.lit(None).cast("timestamp_ntz").alias("paid_at"), F.col("end_time").alias("created_at"), F.col("end_time").alias("updated_at"))
    of_connectors = materialize(connector_repairs(connectors, sessions))
    of_bookings = materialize(booking_repairs(bookings, sessions))
    money = ["amount", "tax_amount", "total_amount", "due_date"]
    repairs = (of_connectors.withColumn("entity", F.lit("connector"))
               .unionByName(of_bookings.withColumn("entity", F.lit("booking")))
               .unionByName(due.select(F.col("session_id").alias("id"), F.lit("session").alias("entity"), *money), allowMissingColumns=True))
    return {"repairs": repairs.select("entity", "id", "old_status", "new_status", *money),
            "connectors": with_new_status(connectors, of_connectors), "bookings": with_new_status(bookings, of_bookings),
            "invoices": invoices.unionByName(new_invoices), "not_invoiced": lacking.where(~known)}
