"""Calls of a stream released in request order, and the tables that the releases change.

A call may arrive after later ones. Each is therefore held in Spark's own state, grouped by
its time and id, until the watermark has passed it; repeated deliveries fall together there.
So every call of a released micro-batch is older than any that can still come.

A release writes the rows that it changes into a folder of its own. A micro-batch that is run
again after a stop reads only the folders of earlier ones and overwrites its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.ordering import assign_ids
from wattline.session import materialize
from wattline.sources.schemas import TABLES
from wattline.streaming.progress import run_to_end

LATENESS = "10 minutes"


def calls_in_order(spark: SparkSession, source: str, routes: list[str], lateness: str = LATENESS,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """The distinct calls on ``routes`` from the log files in ``source``, each once no earlier one can arrive.

    Calls on other routes only move the watermark. Calls without a request time are left out.
    """
    schema = TABLES["api_requests"]
    log = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
           .withColumn("event_ts", F.col("req_ts").cast("timestamp")).withWatermark("event_ts", lateness))
    # Naming the event time keeps this filter above the watermark, which other routes move too.
    wanted = log.where(F.when(F.col("event_ts").isNotNull(), F.col("route").isin(routes)))
    return wanted.groupBy("event_ts", "req_id").agg(F.first(F.struct(*schema.fieldNames())).alias("call")).select("call.*")


def run_releases(calls: DataFrame, step: Callable[[DataFrame, int], dict[str, DataFrame]], root: str,
                 written: dict[str, T.StructType]) -> dict:
    """Run the stream to the end of its source; returns the number of calls dropped as late.

    ``step`` gets the calls of one release with its number and returns the rows to write for
    each name in ``written``. A later run over the same ``root`` goes on where this one ended.
    """
    spark = calls.sparkSession
    for name, schema in written.items():
        record(spark.createDataFrame([], schema), root, name, -1)

    def release(batch: DataFrame, number: int) -> None:
        batch = materialize(batch)
        if not batch.isEmpty():
            for name, rows in step(batch, number).items():
                record(rows.select(written[name].fieldNames()), root, name, number)

    query = (calls.writeStream.outputMode("append").foreachBatch(release).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    return {"late": run_to_end(query)}


def record(rows: DataFrame, root: str, name: str, number: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/{name}/release={number}")


def recorded(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All rows written under ``name``, with the number of their release."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("release", T.IntegerType())])).parquet(f"{root}/{name}")


def as_of(base: DataFrame, root: str, name: str, number: int) -> DataFrame:
    """The table ``name`` as the releases before ``number`` left it: the latest change of a row replaces it."""
    schema = TABLES[name]
    latest = (recorded(base.sparkSession, root, name, schema).where(F.col("release") < number)
              .groupBy("id").agg(F.max_by(F.struct(*schema.fieldNames()), "release").alias("row")).select("row.*"))
    return base.select(schema.fieldNames()).join(latest.select("id"), "id", "left_anti").unionByName(latest)


def settle(decide: Callable[[DataFrame | None], DataFrame], unresolved: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide a release in which calls may name rows that other calls of it create.

    A new row's id depends on all earlier decisions, and which connector a call belongs to
    depends on the id it names. ``decide(routes)`` decides everything, given where the
    ``unresolved`` calls (req_id, path_id) belong: ``routes`` has req_id, ref (the creating
    call) and connector_id. This is repeated until the routes no longer change. Each pass
    makes at least the earliest wrong route right, so that happens, and the result is that of
    deciding one call at a time.

    Returns the decisions and the new ids (ref, new_id), numbered above those of ``table``.
    """
    spark = table.sparkSession
    top = spark.createDataFrame([(table.agg(F.max("id")).first()[0] or 0,)], "id long")
    unresolved = materialize(unresolved)
    routes = None if unresolved.isEmpty() else materialize(
        spark.createDataFrame([], "req_id long, ref long, connector_id long"))
    while True:
        decided = materialize(decide(routes))
        created = decided.where("creates").select("req_id", "at", "connector_id")
        ids = materialize(assign_ids(created, top, id_col="new_id", ts="at")
                          .select(F.col("req_id").alias("ref"), "new_id", "connector_id"))
        if routes is None:
            break
        found = materialize(unresolved.join(ids, F.col("path_id") == F.col("new_id")).select("req_id", "ref", "connector_id"))
        if found.exceptAll(routes).isEmpty() and routes.exceptAll(found).isEmpty():
            break
        routes = found
    return decided, ids.select("ref", "new_id")


def last_status(table: DataFrame, events: DataFrame) -> DataFrame:
    """The rows of ``table`` that ``events`` (id, status, req_ts, req_id) change, with the status of the last event."""
    last = (events.where("id IS NOT NULL").groupBy("id")
            .agg(F.max(F.struct("req_ts", "req_id", "status")).alias("last")))
    return (table.join(last, "id").withColumn("status", F.col("last.status"))
            .withColumn("updated_at", F.col("last.req_ts")).drop("last"))
