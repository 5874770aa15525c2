"""Request order, first-wins selection and fresh ids, without a global sort.

Request order is ``(req_ts, req_id)``. Selecting the first or last request per key
is an aggregate (``min``/``max`` of an order struct), so it is combined map-side
and a hot key costs one partial aggregate per task rather than one huge sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import materialize

ORDER = ("req_ts", "req_id")


def order_key(ts: str = "req_ts", rid: str = "req_id") -> Column:
    """A comparable struct for request order."""
    return F.struct(F.col(ts).alias("ts"), F.col(rid).alias("rid"))


def max_id(table: DataFrame, id_col: str = "id") -> DataFrame:
    """A one-row DataFrame ``_base`` holding the table's largest id (0 when empty)."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_base"))


def assign_ids(rows: DataFrame, existing: DataFrame, id_col: str = "id", existing_id: str = "id",
               ts: str = "req_ts", rid: str = "req_id") -> DataFrame:
    """Give ``rows`` fresh ids above ``existing``'s maximum, increasing in request order.

    The rank in request order comes from :func:`ranked`, which never sorts the
    whole batch in one partition, and the base id is a single-row broadcast.
    """
    base = max_id(existing, existing_id)
    numbered = ranked(rows, [], [F.col(ts), F.col(rid)], name="_rank")
    return (numbered.crossJoin(F.broadcast(base))
            .withColumn(id_col, (F.col("_base") + F.col("_rank")).cast("bigint"))
            .drop("_rank", "_base"))


def first_per_key(rows: DataFrame, keys: list[str], ts: str = "req_ts", rid: str = "req_id",
                  last: bool = False) -> DataFrame:
    """The key columns and ``_first`` (the winning request id) per key, in request order."""
    agg = F.max if last else F.min
    return (rows.groupBy(*keys).agg(agg(order_key(ts, rid)).alias("_o"))
            .select(*keys, F.col("_o.rid").alias("_first")))


def ranked(df: DataFrame, by: list[str], order: list[Column], name: str = "position",
           partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row within its ``by`` group under ``order``.

    No group is sorted in one task: rows are range-partitioned on the group and
    sort keys (Spark samples the keys, so a group holding a large share of the
    rows spans several partitions), the layout is written once so partition ids
    stay fixed, rows are numbered within each (partition, group), and each
    group's counts in earlier partitions are added. The offset table has at most
    one row per (partition, group).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + list(order)
    laid = materialize(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()))
    local = laid.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *by).orderBy(*order)))
    counts = laid.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_pid").alias("_opid"), *[F.col(c).alias(f"_o_{c}") for c in by],
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in by]
    joined = local.join(offsets, cond).drop("_opid", *[f"_o_{c}" for c in by])
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def laid_out(df: DataFrame, by: list[str], order: list[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition rows on (group, order) and write them once; ``_pid`` numbers the partitions in that order."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *[F.col(c) for c in by], *order).withColumn("_pid", F.spark_partition_id()))


def running(laid: DataFrame, by: list[str], order: list[Column], name: str, value: Column, agg: str = "max",
            before: bool = False) -> DataFrame:
    """Add ``name``: the maximum or sum of ``value`` over a group's rows up to this one, or ``before`` it.

    A parallel scan over :func:`laid_out` rows: each partition runs through its own part of
    a group and adds what the parts before it came to. Only groups that span partitions
    carry anything over, so those totals are fewer than the partitions and are broadcast.
    """
    total = {"max": F.max, "sum": F.sum}[agg]
    rows = laid.withColumn("_value", value)
    part = Window.partitionBy("_pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("_pid", *by).agg(total("_value").alias("_total"))
               .withColumn("_carried", total("_total").over(earlier)).where(F.col("_carried").isNotNull())
               .select(F.col("_pid").alias("_cpid"), *[F.col(c).alias(f"_c_{c}") for c in by], "_carried"))
    same = [F.col("_pid") == F.col("_cpid")] + [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in by]
    joined = rows.withColumn("_part", total("_value").over(part)).join(F.broadcast(carried), same, "left")
    if agg == "max":
        result = F.greatest("_part", "_carried")
    else:
        result = F.coalesce(F.col("_part") + F.col("_carried"), "_part", "_carried")
    return joined.withColumn(name, result).drop("_value", "_part", "_carried", "_cpid", *[f"_c_{c}" for c in by])
