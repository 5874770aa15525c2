"""Helpers shared by the text operators: shared storage, stable names, local bindings in expressions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.session import checkpoint_dir, materialize

#: White space between words, as a character class body that Java and Python read alike.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

__all__ = ["SPACE", "WORD", "bind", "materialize", "partitions_for", "read_table", "stored"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def partitions_for(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which clusters size to their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` read again from compressed Parquet in the shared checkpoint folder, for large tables that are read several times."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
