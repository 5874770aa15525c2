"""Exact session pricing in integer arithmetic.

With ``e`` = kWh x 10^6, ``p`` and ``m`` the per-kWh and per-minute prices x 10^4,
``us`` the duration in microseconds and ``b`` the tax rate in basis points,
``N = 60·e·p + us·m`` is the amount in units of 1/(6·10^11) of the currency, so

* amount = N / (6·10^9) cents,
* tax    = N·b / (6·10^13) cents,
* total  = N·(10^4 + b) / (6·10^13) cents,

each rounded half away from zero on its own. Everything is a scale-0 decimal, so
there is no binary floating point anywhere in the price path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIG = "decimal(38,0)"


def _int(c: Column, scale_pow: int) -> Column:
    return (c.cast("decimal(38,10)") * F.lit(10 ** scale_pow)).cast(BIG)


def round_div(n: Column, d: int) -> Column:
    """n / d rounded half away from zero, as a long number of cents."""
    half = F.lit(d // 2).cast(BIG)
    mag = (F.abs(n) + half).cast(BIG)
    q = F.call_function("div", mag, F.lit(d).cast(BIG))
    return F.when(n < 0, -q).otherwise(q)


def rate_amounts(energy_kwh: Column, price_per_kwh: Column, price_per_minute: Column,
                 duration_us: Column, tax_rate: float = 0.10) -> tuple[Column, Column, Column]:
    """(amount, tax_amount, total_amount) as decimal(10,2); a NULL price counts as 0."""
    bps = int(round(tax_rate * 10_000))
    e = (energy_kwh.cast("decimal(20,6)") * F.lit(1_000_000)).cast(BIG)
    p = _int(F.coalesce(price_per_kwh, F.lit(0)), 4)
    m = _int(F.coalesce(price_per_minute, F.lit(0)), 4)
    us = duration_us.cast(BIG)
    n = (F.lit(60).cast(BIG) * e * p + us * m).cast(BIG)
    amount = round_div(n, 6 * 10 ** 9)
    tax = round_div((n * F.lit(bps).cast(BIG)).cast(BIG), 6 * 10 ** 13)
    total = round_div((n * F.lit(10_000 + bps).cast(BIG)).cast(BIG), 6 * 10 ** 13)

    def cents(c: Column) -> Column:
        return (c.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")

    return cents(amount), cents(tax), cents(total)


def duration_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamps without zone, read as UTC)."""
    return F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
