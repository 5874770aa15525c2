"""The per-user billing summary kept current from a stream of billing changes.

Stops and settlements are turned into signed changes per user (a completed
session adds one session, its energy and pre-tax cost; a new pending invoice
adds one pending invoice and its total; paying a pending invoice subtracts
them). The stream sums the changes per user in update mode; the summary at any
point is the snapshot summary plus the running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.operators.billing import ENERGY_SUM, MONEY_SUM

CHANGE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("event_ts", T.TimestampType()),
    T.StructField("d_sessions", T.LongType()), T.StructField("d_energy", T.DecimalType(20, 3)),
    T.StructField("d_spent", T.DecimalType(20, 2)), T.StructField("d_pending", T.LongType()),
    T.StructField("d_amount", T.DecimalType(20, 2)),
])


def billing_changes(stops: DataFrame, pays: DataFrame, invoices: DataFrame) -> DataFrame:
    """Signed changes from accepted stops and settlements.

    ``stops`` holds the stop outcomes with the session owner and energy (req_ts,
    user_id, reason, energy_kwh, amount, total_amount); ``pays`` the settlement
    outcomes (req_ts, invoice_id, reason); ``invoices`` the table after the
    stops, so that an invoice issued by one can be paid. Only paying an invoice
    that was 'pending' changes the pending figures.
    """
    stopped = stops.where(F.col("reason").isNull()).select(
        "user_id", F.col("req_ts").cast("timestamp").alias("event_ts"), F.lit(1).cast("bigint").alias("d_sessions"),
        F.col("energy_kwh").cast("decimal(10,3)").cast(ENERGY_SUM).alias("d_energy"),
        F.col("amount").cast(MONEY_SUM).alias("d_spent"), F.lit(1).cast("bigint").alias("d_pending"),
        F.col("total_amount").cast(MONEY_SUM).alias("d_amount"))
    inv = invoices.select(F.col("id").alias("invoice_id"), F.col("user_id"), F.col("status").alias("_was"),
                          "total_amount")
    paid = (pays.where(F.col("reason").isNull()).join(inv, "invoice_id")
            .where(F.col("_was") == "pending")
            .select("user_id", F.col("req_ts").cast("timestamp").alias("event_ts"),
                    F.lit(0).cast("bigint").alias("d_sessions"), F.lit(0).cast(ENERGY_SUM).alias("d_energy"),
                    F.lit(0).cast(MONEY_SUM).alias("d_spent"), F.lit(-1).cast("bigint").alias("d_pending"),
                    (-F.col("total_amount")).cast(MONEY_SUM).alias("d_amount")))
    return stopped.unionByName(paid)


def running_sums(changes: DataFrame) -> DataFrame:
    """Streaming sums of the changes per user (update mode emits each changed user's new totals)."""
    return (changes.groupBy("user_id")
            .agg(F.sum("d_sessions").alias("s_sessions"), F.sum("d_energy").alias("s_energy"),
                 F.sum("d_spent").alias("s_spent"), F.sum("d_pending").alias("s_pending"),
                 F.sum("d_amount").alias("s_amount")))


def run_billing_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int = 1) -> None:
    """Consume every change file under ``source`` (``availableNow``) and write updated totals to ``sink``.

    The latest totals per user are the rows of the highest batch id. Restarting
    with the same checkpoint resumes after the last committed batch.
    """
    changes = (spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
               .parquet(source))

    query = (running_sums(changes).writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: write_totals(batch, batch_id, sink))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def write_totals(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Write one micro-batch to its own folder, which a replay of the batch overwrites."""
    batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def latest_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The most recent running totals per user from the sink."""
    rows = spark.read.parquet(sink)
    latest = rows.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["user_id", "batch_id"]).drop("batch_id")


def current_summary(base: DataFrame, totals: DataFrame) -> DataFrame:
    """The snapshot summary plus the streamed totals, one row per user of the snapshot summary."""
    j = base.join(totals, "user_id", "left")

    def plus(col, s, t):
        return (F.col(col) + F.coalesce(F.col(s), F.lit(0))).cast(t).alias(col)

    return j.select("user_id", plus("total_sessions", "s_sessions", "bigint"),
                    plus("total_energy", "s_energy", ENERGY_SUM), plus("total_spent", "s_spent", MONEY_SUM),
                    plus("pending_invoices", "s_pending", "bigint"), plus("pending_amount", "s_amount", MONEY_SUM))
