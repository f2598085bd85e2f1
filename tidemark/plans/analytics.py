"""Approximate statistics, the load forecast and the change-feed quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import approx, forecast, quality
from tidemark.operators.events import BID
from tidemark.plans.warehouse import PowerWarehouse
from tidemark.sources.store import KeyedStore
from tidemark.sources.tables import read_feed


def approx_region_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per region and calendar day."""
    detail = PowerWarehouse(spark, data_dir).detail().where(F.col("consumption_date").isNotNull())
    return approx.approx_distinct(
        detail, ["region_id", F.to_date("consumption_date").alias("day")], "user_id", "approx_users"
    )


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of single readings per region and day."""
    detail = PowerWarehouse(spark, data_dir).detail().where(
        F.col("consumption_date").isNotNull() & F.col("consumption_amount").isNotNull()
    )
    return approx.approx_quantiles(
        detail, ["region_id", F.to_date("consumption_date").alias("day")], "consumption_amount",
        {"p50": 0.5, "p95": 0.95},
    )


def approx_distinct_bidders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct bidders per calendar day over every bid event."""
    events = read_feed(spark, data_dir, "auction_events")
    bids = events.where(
        (F.col("event_type") == BID) & F.col("bid.bidder").isNotNull() & F.col("bid.dateTime").isNotNull()
    ).select(F.to_date("bid.dateTime").alias("day"), F.col("bid.bidder").alias("bidder"))
    return approx.approx_distinct(bids, ["day"], "bidder", "approx_bidders")


def region_load_forecast(
    spark: SparkSession, data_dir: str, half_life_days: float = forecast.HALF_LIFE_DAYS
) -> DataFrame:
    """Next-day hourly consumption per region from the whole history, recent days weighing most."""
    detail = PowerWarehouse(spark, data_dir).detail()
    return forecast.seasonal_forecast(forecast.hourly_history(detail), half_life_days)


def late_reading_audit(
    spark: SparkSession, data_dir: str, delay: str = "5 seconds", size: str = "5 seconds"
) -> DataFrame:
    """Readings that arrive in a window a watermark over arrival order has closed; stored aside."""
    feed = read_feed(spark, data_dir, "meter_readings")
    rows = (
        feed.where(F.col("op").isin("I", "U") & F.col("consumption_date").isNotNull())
        .select("change_seq", "consumption_id", "consumption_date").distinct()
    )
    late = quality.late_rows(rows, "change_seq", "consumption_date", delay, size)
    store = KeyedStore(spark, "late_readings")
    stored = store.write_plain(late.select("change_seq", "consumption_id", "consumption_date", "window_end", "watermark"), "late_readings")
    return stored


def reading_quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading changes that cannot be attributed or windowed, with the reason.

    Valid changes go on unchanged to ``valid_changes``; the failing rows are
    written whole to ``quarantine``.
    """
    changes = read_feed(spark, data_dir, "meter_readings").distinct()
    valid, bad = quality.split_quality(changes)
    store = KeyedStore(spark, "reading_quality")
    store.write_plain(valid, "valid_changes")
    stored = store.write_plain(bad, "quarantine")
    return stored.select("change_seq", "consumption_id", "op", "reason")
