"""Spark session settings the operators rely on.

Timestamps in the snapshot are wall-clock UTC without a zone, so the session zone
must be UTC for ISO offsets and epoch conversions to mean what they say.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str = "local[8]", app_name: str = "wattline", shuffle_partitions: int = 8,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for key, value in {**REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_conf(spark)
    return spark


def ensure_conf(spark: SparkSession) -> None:
    """Apply the settings the operators need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    The folder named by ``spark.checkpoint.dir`` is used as it is. Only when the
    session has none (a local test run) is a fresh folder created and set; on a
    cluster that is an error, since executors could not read each other's files.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="wattline-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return spark.sparkContext.getCheckpointDir() or local


def materialize(df):
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Used where an intermediate is read several times or feeds the next step of
    a chain: the plan is computed once, and the lineage is cut so a lost
    executor recomputes from the written files rather than from the start.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
