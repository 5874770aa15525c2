"""The billing stream resumes from its checkpoint: a stop and restart gives the same totals as one run."""

import datetime as dt
import tempfile
from decimal import Decimal

from wattline.streaming import billing as sb
from wattline.streaming.progress import run_to_end

T0 = dt.datetime(2025, 4, 7)


def _changes(spark, rows):
    return spark.createDataFrame(rows, sb.CHANGE_SCHEMA)


def _rows(day: int):
    # Changes of three users on one day: completed sessions and one settlement.
    ts = T0 + dt.timedelta(days=day)
    return [(1, ts, 1, Decimal("10.500"), Decimal("3.68"), 1, Decimal("4.04")),
            (2, ts, 1, Decimal("2.610"), Decimal("1.04"), 1, Decimal("1.15")),
            (1, ts, 0, Decimal("0.000"), Decimal("0.00"), -1, Decimal("-4.04")),
            (None, ts, 1, Decimal("1.000"), Decimal("0.35"), 1, Decimal("0.39"))]


def test_restart_gives_the_same_totals(spark):
    once, twice = (tempfile.mkdtemp(prefix=f"billing-{n}-", dir="/tmp") for n in ("once", "twice"))
    for day in range(4):
        _changes(spark, _rows(day)).coalesce(1).write.mode("append").parquet(f"{once}/changes")
    sb.run_billing_stream(spark, f"{once}/changes", f"{once}/totals", f"{once}/ckpt")
    for day in range(2):
        _changes(spark, _rows(day)).coalesce(1).write.mode("append").parquet(f"{twice}/changes")
    sb.run_billing_stream(spark, f"{twice}/changes", f"{twice}/totals", f"{twice}/ckpt")
    for day in range(2, 4):
        _changes(spark, _rows(day)).coalesce(1).write.mode("append").parquet(f"{twice}/changes")
    sb.run_billing_stream(spark, f"{twice}/changes", f"{twice}/totals", f"{twice}/ckpt")

    def totals(root):
        return sorted(tuple(r) for r in sb.latest_totals(spark, f"{root}/totals").collect())

    assert totals(once) == totals(twice)
    by_user = {r[0]: r for r in totals(twice)}
    assert by_user[1][1:] == (4, Decimal("42.000"), Decimal("14.72"), 0, Decimal("0.00"))
    assert by_user[2][1:] == (4, Decimal("10.440"), Decimal("4.16"), 4, Decimal("4.60"))


def test_replayed_batch_counts_once(spark):
    sink = tempfile.mkdtemp(prefix="billing-replay-", dir="/tmp")
    sums = sb.running_sums(_changes(spark, _rows(0)))
    for batch_id in (0, 1, 1):
        sb.write_totals(sums, batch_id, f"{sink}/totals")
    got = sorted(tuple(r) for r in sb.latest_totals(spark, f"{sink}/totals").where("user_id IS NOT NULL").collect())
    assert got == [(1, 1, Decimal("10.500"), Decimal("3.68"), 0, Decimal("0.00")),
                   (2, 1, Decimal("2.610"), Decimal("1.04"), 1, Decimal("1.15"))]


def test_paying_an_invoice_of_the_same_batch_clears_it(spark):
    stops = spark.createDataFrame([(T0, 7, None, 4.0, Decimal("2.00"), Decimal("2.20"))],
                                  "req_ts timestamp, user_id long, reason string, energy_kwh double, amount decimal(10,2), "
                                  "total_amount decimal(10,2)")
    pays = spark.createDataFrame([(T0, 50, None), (T0, 51, "not_found")], "req_ts timestamp, invoice_id long, reason string")
    issued = spark.createDataFrame([(50, 7, "pending", Decimal("2.20"))],
                                   "id long, user_id long, status string, total_amount decimal(10,2)")
    got = [tuple(r) for r in sb.running_sums(sb.billing_changes(stops, pays, issued)).collect()]
    assert got == [(7, 1, Decimal("4.000"), Decimal("2.00"), 0, Decimal("0.00"))]


def test_late_rows_are_counted(spark):
    root = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    # hours of arrival: the last file brings one row from before the watermark
    for hours in ([10], [20], [21], [1, 22]):
        spark.createDataFrame([(h, T0 + dt.timedelta(hours=h)) for h in hours], "id long, ts timestamp").coalesce(1) \
            .write.mode("append").parquet(f"{root}/in")
        query = (spark.readStream.schema("id long, ts timestamp").parquet(f"{root}/in").withWatermark("ts", "10 minutes")
                 .dropDuplicates(["id", "ts"]).writeStream.format("parquet").option("path", f"{root}/out")
                 .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
        late = run_to_end(query)
    assert late == 1
    assert sorted(r.id for r in spark.read.parquet(f"{root}/out").collect()) == [10, 20, 21, 22]
