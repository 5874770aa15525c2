"""What stations deliver: the highest power drawn per day, and a forecast of daily energy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.money import duration_micros
from wattline.session import materialize

POWER = "decimal(38,12)"
HISTORY_START = "2025-01-06"


def station_peak_load(sessions: DataFrame, connectors: DataFrame) -> DataFrame:
    """``station_id, day, peak_kw, peak_at, installed_kw``: the highest load of each station and UTC day.

    A session draws its energy evenly. It is cut at midnight; its parts raise the load
    when they begin and lower it when they end, and equal instants are summed first, so a
    session that ends as another begins doesn't overlap it. Power is summed in decimals,
    so the order of the rows doesn't matter.
    """
    us = duration_micros(F.col("start_time"), F.col("end_time"))
    drawing = (sessions.where("start_time < end_time AND energy_kwh > 0 AND station_id IS NOT NULL")
               .withColumn("kw", (F.col("energy_kwh").cast("double") * 3.6e9 / us).cast(POWER))
               .withColumn("day", F.explode(F.expr("sequence(to_date(start_time), to_date(end_time - INTERVAL 1 MICROSECOND))"))))
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    changes = drawing.select("station_id", "day", F.explode(F.array(
        F.struct(F.greatest("start_time", midnight).alias("at"), F.col("kw").alias("kw")),
        F.struct(F.least("end_time", next_midnight).alias("at"), (-F.col("kw")).cast(POWER).alias("kw")))).alias("change"))
    steps = changes.groupBy("station_id", "day", "change.at").agg(F.sum("change.kw").alias("kw"))
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earliest = -F.unix_micros(F.col("at").cast("timestamp"))
    peaks = (steps.withColumn("load", F.sum("kw").over(so_far)).groupBy("station_id", "day")
             .agg(F.max(F.struct("load", earliest.alias("early"), "at")).alias("peak")))
    installed = connectors.groupBy("station_id").agg(F.sum("max_power_kw").alias("kw"))
    return peaks.join(installed, "station_id", "left").select(
        "station_id", "day", F.col("peak.load").cast("double").alias("peak_kw"), F.col("peak.at").alias("peak_at"),
        F.coalesce("kw", F.lit(0)).cast("decimal(20,2)").alias("installed_kw"))


def daily_energy(sessions: DataFrame) -> DataFrame:
    """``station_id, day, kwh`` of completed sessions by the day they started; days without any have no row."""
    return (sessions.where("status = 'completed' AND energy_kwh IS NOT NULL AND start_time IS NOT NULL AND station_id IS NOT NULL")
            .groupBy("station_id", F.to_date("start_time").alias("day")).agg(F.sum("energy_kwh").cast("decimal(20,3)").alias("kwh")))


def forecast_days(stations: DataFrame, daily: DataFrame, until: str, first: str, days: int, since: str = HISTORY_START) -> DataFrame:
    """``station_id, day, predicted_kwh, mean_kwh`` for ``days`` days from ``first``, from the demand before ``until``.

    A station's mean day is drawn towards the mean of all stations by how much of the
    spread between stations is chance, and follows the network's weekly rhythm, which
    is drawn towards none in the same way. Two aggregates and a few network-wide figures are all it reads.
    """
    known = daily.where(F.col("day").between(F.lit(since).cast("date"), F.date_sub(F.lit(until).cast("date"), 1)))
    length = F.datediff(F.lit(until).cast("date"), F.lit(since).cast("date"))
    places = stations.select(F.col("id").alias("station_id"))
    own = materialize(places.distinct().join(
        known.groupBy("station_id").agg((F.sum("kwh") / length).cast("double").alias("mean"),
                                        (F.sum(F.col("kwh").cast("decimal(12,3)") * F.col("kwh").cast("decimal(12,3)")) / length).cast("double").alias("square")),
        "station_id", "left").select("station_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("mean", "square")]))

    def exact(c: Column) -> Column:
        # averaged as decimals, so that the order of the rows leaves no trace
        return F.avg(c.cast("decimal(28,9)")).cast("double")

    spread = own.agg(exact(F.col("mean")).alias("all"), exact(F.col("mean") * F.col("mean")).alias("all_square"), exact(F.col("square")).alias("square"))
    chance = (F.col("square") - F.col("all_square")) / length
    between = F.greatest(F.col("all_square") - F.col("all") * F.col("all") - chance, F.lit(0.0))
    network = spread.select("all", F.coalesce(F.try_divide(between, between + chance), F.lit(0.0)).alias("trust"))
    every_day = places.sparkSession.range(1).select(F.explode(F.sequence(F.lit(since).cast("date"), F.date_sub(F.lit(until).cast("date"), 1))).alias("day"))
    totals = every_day.join(known.groupBy("day").agg(F.sum("kwh").cast("double").alias("kwh")), "day", "left").select(
        F.weekday("day").alias("weekday"), F.coalesce("kwh", F.lit(0.0)).alias("kwh"))
    by_weekday = totals.groupBy("weekday").agg(exact(F.col("kwh")).alias("kwh"), exact(F.col("kwh") * F.col("kwh")).alias("square"), F.count("*").alias("weeks"))
    week = by_weekday.agg(exact(F.col("kwh")).alias("_mean"), exact(F.col("kwh") * F.col("kwh")).alias("_square"),
                          exact((F.col("square") - F.col("kwh") * F.col("kwh")) / F.col("weeks")).alias("_chance"))
    variance = F.greatest(F.col("_square") - F.col("_mean") * F.col("_mean"), F.lit(0.0))
    steady = F.coalesce(F.try_divide(F.greatest(variance - F.col("_chance"), F.lit(0.0)), variance), F.lit(0.0))
    rhythm = by_weekday.crossJoin(week).select("weekday", (1 + steady * (F.coalesce(F.try_divide("kwh", "_mean"), F.lit(1.0)) - 1)).alias("factor"))
    asked = F.explode(F.expr(f"sequence(DATE '{first}', date_add(DATE '{first}', {int(days)} - 1))"))
    return (places.join(own, "station_id").crossJoin(F.broadcast(network)).withColumn("day", asked).withColumn("weekday", F.weekday("day"))
            .join(F.broadcast(rhythm), "weekday")
            .select("station_id", "day", ((F.col("all") + F.col("trust") * (F.col("mean") - F.col("all"))) * F.col("factor")).alias("predicted_kwh"),
                    F.col("mean").alias("mean_kwh")))


def forecast_station_demand(stations: DataFrame, sessions: DataFrame, backtest: str = "2025-03-23", forecast: str = "2025-04-07",
                            days: int = 14) -> dict[str, DataFrame]:
    """Daily energy of every station for ``days`` days from two dates, the first of them already past.

    ``demand`` holds both phases; ``errors`` compares the backtest's root mean squared
    error with that of predicting each station's mean day.
    """
    daily = materialize(daily_energy(sessions))
    past = forecast_days(stations, daily, backtest, backtest, days)
    ahead = forecast_days(stations, daily, forecast, forecast, days)
    true = past.join(daily, ["station_id", "day"], "left").withColumn("kwh", F.coalesce("kwh", F.lit(0)).cast("double"))

    def error(column: str) -> Column:
        return F.sqrt(F.avg((F.col(column) - F.col("kwh")) ** 2))

    demand = past.withColumn("phase", F.lit("backtest")).unionByName(ahead.withColumn("phase", F.lit("forecast")))
    return {"demand": demand.select("station_id", "day", "phase", "predicted_kwh"),
            "errors": true.agg(error("predicted_kwh").alias("forecast_rmse"), error("mean_kwh").alias("station_mean_rmse"))}
