"""Typed scans of the snapshot tables.

A table is a folder or file of Parquet (or JSON lines) read with its declared
schema. A file whose physical types disagree with the schema fails the read
instead of being coerced, so drift in an upstream export is caught early.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources.schemas import PRICE_SNAPSHOT, TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a snapshot folder (``name.parquet`` or ``name``)."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def load_table(spark: SparkSession, name: str, source: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``source`` (a snapshot folder) with its explicit schema."""
    schema = TABLES[name]
    path = table_path(source, name) if fmt == "parquet" else source
    df = spark.read.schema(schema).format(fmt).load(path)
    _check_physical_schema(spark, df, name, path, fmt)
    return df


def _check_physical_schema(spark: SparkSession, df: DataFrame, name: str, path: str, fmt: str) -> None:
    """Fail on a missing column or a type mismatch between the files and the declared schema.

    Only the file footer is read (no data), so this is cheap at any scale.
    """
    if fmt != "parquet":
        return
    physical = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    for field in TABLES[name].fields:
        found = physical.get(field.name)
        if found is None:
            raise TypeError(f"{name}.{field.name}: missing from the files")
        if found != field.dataType:
            raise TypeError(f"{name}.{field.name}: files hold {found.simpleString()}, "
                            f"schema declares {field.dataType.simpleString()}")


def load_tables(spark: SparkSession, source: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: load_table(spark, n, source) for n in names}


def decode_price_snapshot(col: str, with_key: bool = True) -> list:
    """Columns that decode a JSON price snapshot into typed fields.

    A NULL or unparsable snapshot gives ``snapshot_ok`` false and NULL fields; a
    valid object with a missing key gives that field NULL.
    """
    parsed = F.from_json(F.col(col), PRICE_SNAPSHOT)
    readable = F.from_json(F.col(col), "map<string,string>").isNotNull()
    fields = ["price_per_kwh", "price_per_minute", "max_power_kw", "captured_at"]
    if with_key:
        fields.append("idempotency_key")
    out = [F.when(readable, parsed[f]).alias(f) for f in fields]
    out.append(F.coalesce(readable, F.lit(False)).alias("snapshot_ok"))
    return out


def with_decoded_snapshot(df: DataFrame, col: str, with_key: bool = True,
                          as_struct: str | None = None) -> DataFrame:
    """Add the decoded snapshot of ``col`` as a struct column (default: ``<col>_decoded``)."""
    name = as_struct or f"{col}_decoded"
    return df.withColumn(name, F.struct(*decode_price_snapshot(col, with_key)))


def load_snapshot_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """All eleven snapshot tables and the request log, typed, with price snapshots decoded.

    bookings gets ``pricing``, sessions gets ``tariff`` (a struct of the decoded
    snapshot fields and ``snapshot_ok``); every other column passes through.
    """
    tables = {n: load_table(spark, n, source) for n in TABLES}
    tables["bookings"] = with_decoded_snapshot(tables["bookings"], "pricing_snapshot", False, "pricing")
    tables["sessions"] = with_decoded_snapshot(tables["sessions"], "tariff_snapshot", True, "tariff")
    return tables


def decoded_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session with its tariff snapshot decoded into flat columns."""
    return sessions.select("id", *decode_price_snapshot("tariff_snapshot", True))
