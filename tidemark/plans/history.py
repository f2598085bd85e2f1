"""Jobs that look back: at earlier states of users, and at earlier versions of the dashboard."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.config import DAILY_WINDOW, DEFAULT_BACKFILL, DEFAULT_NOW, DEFAULT_PUBLISHED
from tidemark.functions.columns import now_column
from tidemark.operators.asof import as_of_join
from tidemark.operators.joins import UNKNOWN_REGION_ID, join_unique
from tidemark.operators.keyed import UPSERT_OPS, changes_between, conform
from tidemark.operators.reach import daily_members, reach
from tidemark.operators.windows import SUM_TYPE
from tidemark.plans.serving import print_changes, serving_rows
from tidemark.plans.warehouse import RAW_LAYER, PowerWarehouse, stored_warehouse
from tidemark.sources.store import KeyedStore
from tidemark.sources.tables import read_feed


def region_consumption_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption per region and day, each reading counted where its user lived when the power was used.

    ``moved_readings`` are those that the detail layer puts into another region,
    because it knows only where users live today.  Readings without a user, or
    whose user had no region at the time, count for region 0.
    """
    wh = stored_warehouse(spark, data_dir, stored=RAW_LAYER)
    detail = wh.detail().where(F.col("consumption_date").isNotNull())
    readings = detail.select("user_id", "consumption_date", "consumption_amount", F.col("region_id").alias("region_today"))
    # The joins below look at the readings several times.
    readings = wh.store.write_plain(readings, "readings")
    first = read_feed(spark, data_dir, "power_users").select("user_id", F.col("region_id").alias("first_region"))
    readings = join_unique(readings, first, "user_id", "user_id", "left")
    moves = read_feed(spark, data_dir, "user_changes").where(F.col("op").isin(*UPSERT_OPS))
    placed = as_of_join(readings, moves, "user_id", "consumption_date", "change_time", "change_seq", ["region_id"])
    region = F.when(F.col("state").isNotNull(), F.col("state.region_id")).otherwise(F.col("first_region"))
    placed = placed.withColumn("region_id", F.coalesce(region, F.lit(UNKNOWN_REGION_ID)))
    return placed.groupBy("region_id", F.to_date("consumption_date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("consumption_amount").cast(SUM_TYPE).alias("total_consumption"),
        F.count_if(F.col("region_id") != F.col("region_today")).alias("moved_readings"),
    )


def region_user_reach(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Different users per region on each day, and over the 7 and 30 days that end with it.

    The counts come from stored daily summaries.  Those of ``database`` are used
    if it has them, and then no reading is read.
    """
    store, spec = KeyedStore(spark, "reach", database=database), schemas.REGION_DAY_USERS
    if not store.has(spec.name):
        detail = PowerWarehouse(spark, data_dir).detail().where("consumption_date IS NOT NULL AND user_id IS NOT NULL")
        store.write(daily_members(detail, "region_id", F.to_date("consumption_date"), "user_id"), spec)
    return reach(store.table(spec.name), "region_id", {"users_1d": 1, "users_7d": 7, "users_30d": 30})


def dashboard_change_feed(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_PUBLISHED, now: datetime | None = DEFAULT_NOW
) -> DataFrame:
    """Rows added to, changed in and removed from the dashboard since ``cutoff``; each is printed."""
    layers = (*RAW_LAYER, schemas.DWD_DETAIL)
    earlier = stored_warehouse(spark, data_dir, now=now, until=cutoff, stored=layers)
    current = stored_warehouse(spark, data_dir, now=now, stored=layers)
    versions = [wh.dashboard().drop("update_time") for wh in (earlier, current)]
    changes = changes_between(*versions, ["dashboard_id"])
    rows = serving_rows(changes.withColumn("update_time", now_column(now)), "change")
    stored = current.store.write_plain(rows, "dashboard_changes")
    for wh in (earlier, current):
        wh.release()
    print_changes(stored)
    return stored


DAILY_DASHBOARD = "published_dashboard_daily"


def publish_daily_dashboard(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_PUBLISHED, database: str | None = None
) -> KeyedStore:
    """Store the daily dashboard of what had arrived by ``cutoff``, a partition for each day.

    Returns the store; later jobs open it by its ``database`` name.
    """
    store = KeyedStore(spark, "daily", database=database)
    rows = stored_warehouse(spark, data_dir, size=DAILY_WINDOW, now=cutoff, until=cutoff).dashboard()
    store.write_days(rows.withColumn("day", F.to_date("stat_date")), "day", DAILY_DASHBOARD)
    return store


def backfill_days(
    spark: SparkSession, data_dir: str, database: str, first_day: date, last_day: date, now: datetime | None = DEFAULT_NOW
) -> DataFrame:
    """Replace the days from ``first_day`` to ``last_day`` in the stored daily dashboard by their current figures.

    Only these days are computed and written; the files of all others stay as they are.
    """
    store = KeyedStore(spark, database=database)
    fresh = stored_warehouse(spark, data_dir, size=DAILY_WINDOW, now=now, days=(first_day, last_day)).dashboard()
    rows = conform(fresh.withColumn("day", F.to_date("stat_date")), store.table(DAILY_DASHBOARD).schema)
    store.replace_days(rows, DAILY_DASHBOARD, "day", first_day, last_day)
    return store.table(DAILY_DASHBOARD).select(*schemas.ADS_DASHBOARD.columns)


def dashboard_backfill(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_PUBLISHED,
    first_day: date = DEFAULT_BACKFILL[0],
    last_day: date = DEFAULT_BACKFILL[1],
    now: datetime | None = DEFAULT_NOW,
) -> DataFrame:
    """The daily dashboard published at ``cutoff``, with some days rebuilt after late and corrected data."""
    published = publish_daily_dashboard(spark, data_dir, cutoff)
    return backfill_days(spark, data_dir, published.database, first_day, last_day, now)
