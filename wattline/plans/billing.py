"""Billing jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import billing
from wattline.plans.common import published_results, table


def billing_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per user: completed-session usage and pending invoices."""
    return billing.billing_summary(table(spark, data_dir, "users"), table(spark, data_dir, "sessions"),
                                   table(spark, data_dir, "invoices"))


def usage_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.usage_totals(table(spark, data_dir, "sessions"))


def pending_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.pending_totals(table(spark, data_dir, "invoices"))


def invoice_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.invoice_list(table(spark, data_dir, "invoices"), table(spark, data_dir, "sessions"),
                                table(spark, data_dir, "stations"))


def payment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.payment_history(table(spark, data_dir, "payments"), table(spark, data_dir, "invoices"))


def reconcile_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.reconcile_payments(table(spark, data_dir, "invoices"), table(spark, data_dir, "payments"))


def list_tariffs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariffs ordered by name. The table is a small fixed catalogue, so one ordered window is fine."""
    return billing.list_tariffs(table(spark, data_dir, "tariffs")).select("id", "name", "currency", "position")


def revenue_by_station_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoiced amount, tax, total and paid total per station and day."""
    return billing.revenue_by_station_day(table(spark, data_dir, "invoices"), table(spark, data_dir, "sessions"))


def monthly_statements_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Every user's monthly statements, published with the charges and credits that were set aside."""
    out = billing.monthly_statements(table(spark, data_dir, "invoices"), table(spark, data_dir, "payments"))
    return published_results(spark, "monthly_statements", {
        "monthly_statements": out["statements"], "monthly_statements_set_aside": out["set_aside"]}, dest)


def refund_overbilled_sessions_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Sessions billed for impossible amounts of energy, published with the refunds due and the sessions set aside."""
    out = billing.refund_overbilled_sessions(table(spark, data_dir, "sessions"), table(spark, data_dir, "invoices"))
    return published_results(spark, "judged", out, dest)
