"""Typed scans of the landed feeds, batch and streaming.

Each feed is read with its declared schema, never an inferred one, so a column
projection and filter reach the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.config import table_path

FEEDS = {
    "power_users": schemas.POWER_USERS,
    "user_changes": schemas.USER_CHANGES,
    "meter_readings": schemas.METER_READINGS,
    "auction_events": schemas.AUCTION_EVENTS,
    "rec_feed": schemas.REC_FEED,
    "impression_feed": schemas.IMPRESSION_FEED,
    "click_feed": schemas.CLICK_FEED,
    "monitor_samples": schemas.MONITOR_SAMPLES,
    "op_timings": schemas.OP_TIMINGS,
    "settlement_readings": schemas.SETTLEMENT_READINGS,
    "serving_updates": schemas.SERVING_UPDATES,
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one landed feed, ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(FEEDS[name]).parquet(table_path(data_dir, name))


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming scan of the Parquet files of one feed landing in ``folder``.

    ``pattern`` selects the feed's files when several feeds share the folder
    (by default ``<name>.parquet``, the layout of a landed snapshot); files are
    taken in arrival order, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(FEEDS[name]).option("pathGlobFilter", pattern or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
