"""Billing: usage and pending totals, the per-user summary, invoice and payment listings,
invoice issue, settlement and reconciliation.

Aggregates run on the fact tables before any join, so each shuffle carries one
partial row per (task, user) instead of every session; a user who owns a large
share of all rows is collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.money import BIG, duration_micros, rate_amounts, round_div
from wattline.functions.ordering import assign_ids, first_per_key, ranked
from wattline.session import materialize
from wattline.sources.tables import decode_price_snapshot

ENERGY_SUM = "decimal(20,3)"
MONEY_SUM = "decimal(20,2)"


def usage_totals(sessions: DataFrame) -> DataFrame:
    """Per user, over sessions with status exactly 'completed': count, energy and pre-tax cost."""
    return (sessions.where(F.col("status") == "completed")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_sessions"),
                 F.coalesce(F.sum("energy_kwh"), F.lit(0)).cast(ENERGY_SUM).alias("total_energy"),
                 F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY_SUM).alias("total_spent")))


def pending_totals(invoices: DataFrame) -> DataFrame:
    """Per user, over invoices with status exactly 'pending': count and tax-inclusive total."""
    return (invoices.where(F.col("status") == "pending")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("pending_invoices"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("pending_amount")))


def billing_summary(users: DataFrame, sessions: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per user: completed-session usage beside pending invoices, zeros when idle.

    ``total_spent`` is pre-tax and counts unpaid sessions; ``pending_amount``
    includes tax. Facts of users missing from ``users`` are ignored.
    """
    usage = usage_totals(sessions)
    pending = pending_totals(invoices)
    return (users.select(F.col("id").alias("user_id"))
            .join(usage, "user_id", "left")
            .join(pending, "user_id", "left")
            .select("user_id",
                    F.coalesce("total_sessions", F.lit(0)).cast("bigint").alias("total_sessions"),
                    F.coalesce("total_energy", F.lit(0)).cast(ENERGY_SUM).alias("total_energy"),
                    F.coalesce("total_spent", F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
                    F.coalesce("pending_invoices", F.lit(0)).cast("bigint").alias("pending_invoices"),
                    F.coalesce("pending_amount", F.lit(0)).cast(MONEY_SUM).alias("pending_amount")))


def _newest_first(ts: str = "created_at") -> list:
    return [F.col(ts).desc_nulls_first(), F.col("id").desc()]


def invoice_list(invoices: DataFrame, sessions: DataFrame, stations: DataFrame,
                 user_id: int | None = None) -> DataFrame:
    """Every invoice with its session's station name, energy and times, newest first per user.

    The session is joined to its station first, so a session whose station is
    unknown blanks all four added columns; the invoice itself is never dropped.
    """
    if user_id is not None:
        invoices = invoices.where(F.col("user_id") == F.lit(user_id))
    located = (sessions.select(F.col("id").alias("session_id"), F.col("station_id"),
                               "energy_kwh", F.col("start_time").alias("session_start"),
                               F.col("end_time").alias("session_end"))
               .join(stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name")),
                     "station_id", "inner")
               .drop("station_id"))
    listed = invoices.join(located, "session_id", "left").select(
        "id", "user_id", "total_amount", "status", "station_name", "energy_kwh", "session_start", "session_end",
        "created_at")
    return ranked(listed, ["user_id"], _newest_first()).drop("created_at").withColumn("position", F.col("position").cast("int"))


def invoice_detail(keys: DataFrame, invoices: DataFrame, sessions: DataFrame, stations: DataFrame,
                   connectors: DataFrame) -> DataFrame:
    """Details for (invoice_id, user_id) pairs, or ``not_found`` unless that user owns that invoice.

    The added columns come from the session only when its station and its
    connector both exist (an inner three-way join inside the left join).
    """
    full = (sessions.select(F.col("id").alias("session_id"), "station_id", "connector_id", "energy_kwh",
                            F.col("start_time").alias("session_start"), F.col("end_time").alias("session_end"))
            .join(stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name")),
                  "station_id")
            .join(connectors.select(F.col("id").alias("connector_id"), F.col("name").alias("connector_name"),
                                    "connector_type"), "connector_id")
            .drop("station_id", "connector_id"))
    owned = (invoices.select(F.col("id").alias("invoice_id"), F.col("user_id").alias("_owner"), "session_id")
             .join(full, "session_id", "left"))
    matched = keys.select("invoice_id", "user_id").join(
        owned, (keys["invoice_id"] == owned["invoice_id"]) & (keys["user_id"] == owned["_owner"]), "left")
    found = F.col("_owner").isNotNull()

    def keep(c: str):
        return F.when(found, F.col(c)).alias(c)

    return matched.select(keys["invoice_id"], keys["user_id"],
                          F.when(~found, F.lit("not_found")).alias("reason"),
                          keep("station_name"), keep("energy_kwh"), keep("session_start"), keep("session_end"),
                          keep("connector_name"), keep("connector_type"))


def payment_history(payments: DataFrame, invoices: DataFrame, user_id: int | None = None) -> DataFrame:
    """Payments whose invoice exists, with that invoice's total, newest first per user."""
    if user_id is not None:
        payments = payments.where(F.col("user_id") == F.lit(user_id))
    totals = invoices.select(F.col("id").alias("invoice_id"), F.col("total_amount").alias("invoice_total"))
    listed = payments.join(totals, "invoice_id", "inner").select(
        "id", "user_id", "invoice_id", "amount", "invoice_total", "created_at")
    return ranked(listed, ["user_id"], _newest_first()).drop("created_at").withColumn("position", F.col("position").cast("int"))


def reconcile_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoice/payment disagreements, one row per (invoice_id, issue).

    Only payments with status exactly 'completed' count. Payments are summed per
    invoice before they meet the invoices, so the join is one row per key.
    """
    counted = (payments.where(F.col("status") == "completed")
               .groupBy("invoice_id")
               .agg(F.count(F.lit(1)).alias("payments"),
                    F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("paid_sum")))
    inv = invoices.select(F.col("id").alias("invoice_id"), F.col("status").alias("_status"),
                          "total_amount", F.lit(True).alias("_known"))
    both = inv.join(counted, "invoice_id", "full")
    n = F.coalesce(F.col("payments"), F.lit(0))
    paid = F.coalesce(F.col("paid_sum"), F.lit(0)).cast(MONEY_SUM)
    known = F.col("_known").isNotNull()
    issues = F.array_compact(F.array(
        F.when(known & (F.col("_status") == "paid") & (n == 0), F.lit("missing_payment")),
        F.when(known & (n > 0) & ~F.coalesce(F.col("_status") == "paid", F.lit(False)),
               F.lit("unpaid_with_payment")),
        F.when(known & (n >= 2), F.lit("duplicate_payment")),
        F.when(known & (n > 0) & ~F.coalesce(paid == F.col("total_amount").cast(MONEY_SUM), F.lit(False)),
               F.lit("amount_mismatch")),
        F.when(~known & F.col("invoice_id").isNotNull(), F.lit("orphan_payment"))))
    return (both.select("invoice_id", F.explode(issues).alias("issue"), n.cast("bigint").alias("payments"),
                        paid.alias("paid_sum")))


def issue_invoices(rated: DataFrame, invoices: DataFrame) -> DataFrame:
    """One pending invoice per rated stop, due 30 days after the stop's calendar date.

    ``rated`` holds req_id, req_ts, session_id, user_id, amount, tax_amount and
    total_amount. Ids continue above the invoice table's maximum in request order.
    """
    with_ids = assign_ids(rated, invoices, id_col="invoice_id")
    return with_ids.select(
        "req_id", "req_ts", "invoice_id", "session_id", "user_id", "amount", "tax_amount", "total_amount",
        F.lit("pending").alias("status"), F.date_add(F.to_date("req_ts"), 30).alias("due_date"))


def invoice_rows(issued: DataFrame) -> DataFrame:
    """Issued invoices shaped as rows of the invoices table."""
    return issued.select(F.col("invoice_id").alias("id"), "user_id", "session_id", "amount", "tax_amount",
                         "total_amount", "status", "due_date", F.lit(None).cast("timestamp_ntz").alias("paid_at"),
                         F.col("req_ts").alias("created_at"), F.col("req_ts").alias("updated_at"))


def transaction_id(req_ts: str = "req_ts", req_id: str = "req_id"):
    """``TXN_<unix seconds>_<8 hex>``; the suffix is hashed from the request id, so reruns agree."""
    return F.concat(F.lit("TXN_"), F.unix_seconds(F.col(req_ts).cast("timestamp")).cast("string"), F.lit("_"),
                    F.substring(F.sha2(F.col(req_id).cast("string"), 256), 1, 8))


def settle_invoices(pays: DataFrame, invoices: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """Settle pay requests in request order.

    ``pays`` are parsed pay calls (req_id, req_ts, user_id, path_id, payment_method,
    body_ok). Checks: ``bad_request`` (method missing or empty), ``not_found``
    (unknown invoice or another user's), ``already_paid`` (status 'paid', or
    paid by an earlier request of the batch). Returns ``outcomes``, the new
    ``payments`` rows and the updated ``invoices`` table.
    """
    inv = invoices.select(F.col("id").alias("_inv_id"), F.col("user_id").alias("_owner"),
                          F.col("status").alias("_status"), F.col("total_amount").alias("_total"))
    r = pays.select("req_id", "req_ts", "user_id", F.col("path_id").alias("invoice_id"), "payment_method")
    r = r.join(inv, (r["invoice_id"] == inv["_inv_id"]) & (r["user_id"] == inv["_owner"]), "left")
    bad = F.col("payment_method").isNull() | (F.col("payment_method") == "")
    found = F.col("_inv_id").isNotNull()
    unpaid = found & ~bad & ~F.coalesce(F.col("_status") == "paid", F.lit(False))
    candidates = r.withColumn("_candidate", unpaid)
    winners = first_per_key(candidates.where("_candidate"), ["invoice_id"])
    checked = candidates.join(winners, "invoice_id", "left")
    won = F.col("_candidate") & (F.col("_first") == F.col("req_id"))
    checked = checked.withColumn(
        "reason", F.when(bad, F.lit("bad_request")).when(~found, F.lit("not_found"))
        .when(~won, F.lit("already_paid")))
    accepted = checked.where(F.col("reason").isNull())
    with_ids = assign_ids(accepted, payments, id_col="payment_id")
    new_payments = with_ids.select(
        F.col("payment_id").alias("id"), "invoice_id", "user_id", F.col("_total").alias("amount"),
        "payment_method", transaction_id().alias("transaction_id"), F.lit("completed").alias("status"),
        F.col("req_ts").alias("created_at"), F.col("req_ts").alias("updated_at"))
    outcomes = (checked.join(with_ids.select("req_id", "payment_id"), "req_id", "left")
                .select("req_id", "invoice_id", "reason", "payment_id",
                        F.when(F.col("reason").isNull(), F.col("_total")).alias("amount"),
                        F.when(F.col("reason").isNull(), transaction_id()).alias("transaction_id")))
    paid = with_ids.select(F.col("invoice_id").alias("id"), F.col("req_ts").alias("_paid_at"))
    updated = (invoices.join(paid, "id", "left")
               .withColumn("status", F.when(F.col("_paid_at").isNotNull(), F.lit("paid")).otherwise(F.col("status")))
               .withColumn("paid_at", F.coalesce("_paid_at", "paid_at"))
               .withColumn("updated_at", F.coalesce("_paid_at", "updated_at"))
               .drop("_paid_at"))
    return {"outcomes": outcomes, "payments": new_payments, "invoices": updated}


def list_tariffs(tariffs: DataFrame) -> DataFrame:
    """All tariffs by name (code point order, NULL last), then id, whatever their validity dates."""
    w = Window.orderBy(F.col("name").asc_nulls_last(), F.col("id"))
    return tariffs.select("*", F.row_number().over(w).cast("int").alias("position"))


def revenue_by_station_day(invoices: DataFrame, sessions: DataFrame) -> DataFrame:
    """Invoiced money per station and UTC day of the session's end.

    Joins each invoice to its session (one invoice per stopped session), then
    sums amount, tax and total, the paid part of the total (status exactly
    'paid') and counts invoices. Invoices without a known session are left out.
    """
    s = sessions.select(F.col("id").alias("session_id"), "station_id", F.to_date("end_time").alias("day"))
    joined = invoices.join(s, "session_id", "inner")
    paid = F.col("status") == "paid"
    return (joined.groupBy("station_id", "day")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount"),
                 F.coalesce(F.sum("tax_amount"), F.lit(0)).cast(MONEY_SUM).alias("tax_amount"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount"),
                 F.coalesce(F.sum(F.when(paid, F.col("total_amount"))), F.lit(0)).cast(MONEY_SUM).alias("paid_amount")))


def statement_entries(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """``entity, id, user_id, created_at, charged, paid``: invoices that are not void, and completed payments."""
    nothing = F.lit(None).cast("decimal(10,2)")
    charges = invoices.where("status IS NULL OR status != 'void'").select(
        F.lit("invoice").alias("entity"), "id", "user_id", "created_at", F.col("total_amount").alias("charged"), nothing.alias("paid"))
    credits = payments.where("status = 'completed'").select(
        F.lit("payment").alias("entity"), "id", "user_id", "created_at", nothing.alias("charged"), F.col("amount").alias("paid"))
    return charges.unionByName(credits)


def monthly_statements(invoices: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """Monthly account statements without gaps, and the entries that no statement can hold.

    ``statements`` has a row per user and month, from the user's first entry to the last
    month of any user: what was carried over, charged and paid, and the closing balance.
    ``set_aside`` lists charges and credits without a user, time or amount. Entries are
    summed per month before balances run, so a busy account costs a row per month.
    """
    entries = statement_entries(invoices, payments)
    usable = F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & F.coalesce("charged", "paid").isNotNull()
    months = (entries.where(usable).groupBy("user_id", F.trunc("created_at", "month").alias("month"))
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("charged", "paid")]))
    months = materialize(months)
    last = months.agg(F.max("month").alias("_last"))
    calendar = (months.groupBy("user_id").agg(F.min("month").alias("_first")).crossJoin(F.broadcast(last))
                .select("user_id", F.explode(F.expr("sequence(_first, _last, INTERVAL 1 MONTH)")).alias("month")))
    change = F.coalesce("charged", F.lit(0)) - F.coalesce("paid", F.lit(0))
    so_far = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    statements = (calendar.join(months, ["user_id", "month"], "left")
                  .withColumn("closing_balance", F.sum(change).over(so_far))
                  .select("user_id", "month", (F.col("closing_balance") - change).cast(MONEY_SUM).alias("opening_balance"),
                          *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("charged", "paid")],
                          F.col("closing_balance").cast(MONEY_SUM).alias("closing_balance")))
    return {"statements": statements, "set_aside": entries.where(~usable)}


def refund_overbilled_sessions(sessions: DataFrame, invoices: DataFrame) -> dict[str, DataFrame]:
    """Completed sessions billed for more energy than their connector can deliver in that time.

    ``judged`` gives what was possible, billed and right, and the refund; ``refunds`` the
    rows with money to return; ``set_aside`` the completed sessions that lack what is
    needed to judge them. All amounts are exact decimals.
    """
    price, minute, power, *_ = decode_price_snapshot("tariff_snapshot", False)
    completed = sessions.where("status = 'completed'").select(
        "id", "user_id", "energy_kwh", "start_time", "end_time", price, minute, power)
    usable = F.coalesce(F.col("energy_kwh").isNotNull() & (F.col("start_time") <= F.col("end_time")) & (F.col("max_power_kw") > 0), F.lit(False))
    us = duration_micros(F.col("start_time"), F.col("end_time"))
    # kW times microseconds over 3.6 million is thousandths of a kWh
    milli = round_div((F.col("max_power_kw").cast("decimal(20,4)") * 10_000).cast(BIG) * us.cast("decimal(18,0)"), 36_000_000_000)
    possible = (milli.cast("decimal(20,0)") / 1000).cast("decimal(20,3)")
    over = completed.where(usable).withColumn("possible_kwh", possible).where("energy_kwh > possible_kwh")
    right = rate_amounts(F.col("possible_kwh"), F.col("price_per_kwh"), F.col("price_per_minute"), us)[2]
    billed = (invoices.where("session_id IS NOT NULL AND (status IS NULL OR status != 'void')").groupBy(F.col("session_id").alias("id"))
              .agg(F.sum("total_amount").alias("billed_total")))
    judged = materialize(over.join(billed, "id", "left").select(
        F.col("id").alias("session_id"), "user_id", "energy_kwh", "possible_kwh",
        F.coalesce("billed_total", F.lit(0)).cast(MONEY_SUM).alias("billed_total"), right.cast(MONEY_SUM).alias("corrected_total"))
        .withColumn("refund", F.greatest(F.col("billed_total") - F.col("corrected_total"), F.lit(0)).cast(MONEY_SUM)))
    return {"judged": judged, "refunds": judged.where("refund > 0"), "set_aside": completed.where(~usable)}
