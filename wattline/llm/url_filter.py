"""URL filters as of the time of each capture.

A block list changes over time: entries are added and removed on dates. The dated
changes of an entry become validity intervals, and each capture is judged by the
entries that were active when it was fetched. An entry is a host name, which also
covers its subdomains, or a host with a path prefix ending at a path separator.

Captures are reduced to different (address, time) pairs before the join. A capture
without address or time matches nothing and is not blocked. Changes with a null
entry or date are ignored; of several changes of an entry at one time, an addition
wins. Repeated captures each keep their row, and all their columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(changes: DataFrame) -> DataFrame:
    """``entry, starts, ends`` from the changes ``entry, changed_at, added``; an open interval ends with null."""
    days = (changes.where(F.col("entry").isNotNull() & F.col("changed_at").isNotNull() & F.col("added").isNotNull())
            .groupBy(F.lower(F.trim("entry")).alias("entry"), "changed_at").agg(F.max("added").alias("added")))
    in_time = Window.partitionBy("entry").orderBy("changed_at")
    turns = days.withColumn("_was", F.lag("added", 1, False).over(in_time)).where(F.col("added") != F.col("_was"))
    return (turns.withColumn("ends", F.lead("changed_at").over(in_time)).where("added")
            .select("entry", F.col("changed_at").alias("starts"), "ends"))


def candidate_entries(url: Column) -> Column:
    """Every list entry that would cover the address: its host and parent domains, and its host with each path prefix."""
    bare = F.regexp_replace(F.lower(url), r"^(?:[a-z][\w+.-]*:)?//(?:[^/?#@]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.split(bare, "/", 2)[0], r":\d*$|\.+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.filter(F.split(F.regexp_replace(bare, "^[^/]*/?", ""), "/"), lambda x: x != "")
    prefixes = F.when(F.size(path) > 0, F.transform(
        F.sequence(F.lit(1), F.size(path)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(path, F.lit(1), i), "/"))))
    return F.array_distinct(F.concat(domains, F.coalesce(prefixes, F.array().cast("array<string>"))))


def filtered(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked`` and ``blocked_by``, the most specific entry active at the time of the fetch."""
    seen = (captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at"))
            .where(F.col("_url").isNotNull() & F.col("_at").isNotNull()).distinct())
    active = (F.col("_at") >= F.col("starts")) & (F.col("ends").isNull() | (F.col("_at") < F.col("ends")))
    hits = (seen.withColumn("entry", F.explode(candidate_entries(F.col("_url")))).join(intervals(changes), "entry")
            .where(active).groupBy("_url", "_at")
            .agg(F.max(F.struct(F.length("entry"), F.col("entry").alias("entry")))["entry"].alias("blocked_by")))
    return (captures.drop("blocked", "blocked_by")
            .join(hits, (F.col(url) == F.col("_url")) & (F.col(fetched_at) == F.col("_at")), "left").drop("_url", "_at")
            .withColumn("blocked", F.col("blocked_by").isNotNull()))
