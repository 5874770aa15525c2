"""Helpers shared by the jobs: typed table access and parsed request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.session import ensure_conf
from wattline.sources import requests as rq
from wattline.sources import snapshots
from wattline.sources.schemas import TABLES
from wattline.sources.tables import load_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_conf(spark)
    return load_table(spark, name, data_dir)


def calls(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    """Distinct calls of one route from the data folder's request log, with typed bodies."""
    return rq.route_requests(table(spark, data_dir, "api_requests"), route)


def published(spark: SparkSession, name: str, outcomes: DataFrame, changed: dict[str, DataFrame],
              dest: str | None = None) -> DataFrame:
    """Publish the tables that a batch changed, with its outcomes, as one snapshot version; returns the outcomes.

    ``dest`` is the snapshot root to publish under, by default a fresh folder in
    the cluster's checkpoint folder.
    """
    root = dest or output_folder(spark, name)
    changed = {n: df.select(TABLES[n].fieldNames()) for n, df in changed.items()}
    snapshots.write_snapshot(spark, {**changed, f"{name}_outcomes": outcomes}, root)
    return snapshots.read_published(spark, root, f"{name}_outcomes")


def published_results(spark: SparkSession, name: str, results: dict[str, DataFrame], dest: str | None = None) -> DataFrame:
    """Publish all ``results`` as one snapshot version; returns the one called ``name``."""
    root = dest or output_folder(spark, name)
    snapshots.write_snapshot(spark, {n: df.select(TABLES[n].fieldNames()) if n in TABLES else df for n, df in results.items()}, root)
    return snapshots.read_published(spark, root, name)


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, inside the cluster's shared checkpoint folder."""
    import uuid

    from wattline.session import checkpoint_dir

    return f"{checkpoint_dir(spark).rstrip('/')}/wattline-out/{name}-{uuid.uuid4().hex}"
