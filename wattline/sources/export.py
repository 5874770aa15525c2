"""JSON documents with nested lists and explicit nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "dateFormat": "yyyy-MM-dd"}


def document(df: DataFrame) -> Column:
    """One JSON object per row with every column present; NULL is written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def export_json(df: DataFrame, dest: str, key: str = "id") -> DataFrame:
    """Write ``df`` as JSON lines to ``dest`` and return (key, document) per row."""
    docs = df.select(F.col(key), document(df).alias("document"))
    docs.select("document").write.mode("overwrite").text(dest)
    return docs
