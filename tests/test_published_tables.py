"""Write jobs publish their changed tables: read back, these equal what the operators return and hold the outcomes."""

import uuid

import pytest
from pyspark.sql import functions as F

from wattline.functions import money
from wattline.plans.common import table
from wattline.sources.snapshots import read_published


def test_amounts_just_below_and_on_half_a_cent(spark):
    # (minutes in microseconds, price per minute, amount)
    rows = [(2999998800, "0.0001", "0.00"), (3000000000, "0.0001", "0.01"), (3000000001, "0.0001", "0.01")]
    df = spark.createDataFrame(rows, "us long, price string, want string")
    price = F.col("price").cast("decimal(10,4)")
    amount, _, _ = money.rate_amounts(F.lit(0.0), F.lit(0).cast("decimal(10,4)"), price, F.col("us"))
    assert all(str(r.got) == r.want for r in df.select(amount.alias("got"), "want").collect())
