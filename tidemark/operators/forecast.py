"""Next-day hourly load forecast per region from the history of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HALF_LIFE_DAYS = 7


def hourly_history(detail: DataFrame) -> DataFrame:
    """Consumption per (region_id, day, hour) over readings with a time and an amount."""
    rows = detail.where(F.col("consumption_date").isNotNull())
    return rows.groupBy(
        "region_id", F.to_date("consumption_date").alias("day"), F.hour("consumption_date").alias("hour")
    ).agg(F.sum("consumption_amount").alias("consumption"))


def seasonal_forecast(hourly: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Forecast for the day after the newest day: per region and hour, the weighted mean load of that hour.

    Every day of the history counts, one without readings as 0; a day's weight
    halves with each ``half_life_days`` that it lies further back.  The newest
    day's load of the hour is returned beside it.  Every region has 24 rows.
    """
    span = hourly.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    days = span.select(F.explode(F.sequence("first_day", "last_day")).alias("day"), "last_day")

    def weight(day, last_day):
        return F.pow(F.lit(0.5), F.date_diff(last_day, day) / F.lit(float(half_life_days)))

    total = days.agg(F.sum(weight(F.col("day"), F.col("last_day")))).scalar()
    last_day = hourly.agg(F.max("day")).scalar()
    per_hour = hourly.groupBy("region_id", "hour").agg(
        (F.sum(F.col("consumption") * weight(F.col("day"), last_day)) / total).alias("_mean"),
        F.sum(F.when(F.col("day") == last_day, F.col("consumption"))).alias("_last"),
    )
    regions = hourly.select("region_id").distinct()
    grid = regions.select("region_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    money = T.DecimalType(38, 2)
    return grid.join(per_hour, ["region_id", "hour"], "left").select(
        "region_id",
        F.date_add(last_day, 1).alias("forecast_date"),
        F.col("hour").cast("int"),
        F.coalesce(F.round("_mean", 2), F.lit(0)).cast(money).alias("forecast_consumption"),
        F.coalesce(F.col("_last"), F.lit(0)).cast(money).alias("same_hour_last_day"),
    )
