"""Batch jobs of the power warehouse, each ``job(spark, data_dir, **params)``.

``data_dir`` holds the landed feeds (``power_users``, ``user_changes``,
``meter_readings``).  Jobs that write keyed tables write them into a fresh
folder under the session's storage root and return the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.config import (
    DAILY_WINDOW, DEFAULT_CUTOFF, DEFAULT_DAY, DEFAULT_NOW, DEFAULT_REGIONS, DEFAULT_USER_ID,
    DEFAULT_USER_IDS, DEFAULT_WINDOW,
)
from tidemark.functions.columns import now_column, tariff_rate
from tidemark.operators import keyed, windows
from tidemark.operators.constraints import violations
from tidemark.operators.joins import enrich, join_unique, unmatched, user_defaults
from tidemark.operators.ordered import group_row_number
from tidemark.operators.sequence import assign_ids
from tidemark.plans.warehouse import (
    PowerWarehouse, fold_readings, fold_users, stored_warehouse,
)
from tidemark.sources.store import KeyedStore
from tidemark.sources.tables import read_feed


# ---------------------------------------------------------------- raw layer

def ods_user_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current users: the snapshot plus the change feed, deletes ignored; bucketed by user_id."""
    return stored_warehouse(spark, data_dir).ods_users()


def ods_reading_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings: the latest I/U change per reading, deletes ignored; bucketed by id."""
    return stored_warehouse(spark, data_dir).ods_readings()


def user_cdc_apply_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users as the source database holds them: deletes applied, re-inserts restored."""
    return fold_users(
        read_feed(spark, data_dir, "power_users"), read_feed(spark, data_dir, "user_changes"),
        ignore_deletes=False,
    )


def reading_snapshot_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose latest change is not a delete."""
    return fold_readings(read_feed(spark, data_dir, "meter_readings"), ignore_deletes=False)


def reading_first_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-if-absent load: per reading, its earliest I/U change wins."""
    changes = read_feed(spark, data_dir, "meter_readings").where(F.col("op").isin(*keyed.UPSERT_OPS))
    empty = spark.createDataFrame([], schemas.ODS_READING.schema)
    return keyed.insert_if_absent(empty, changes, ["consumption_id"], ["change_seq"])


def reading_compaction(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compact an earlier snapshot and the changes after ``cutoff`` into a new snapshot.

    The earlier snapshot keeps each reading's winning ``change_seq`` so that it
    folds with the later changes by the same rule; the result is written to a
    new folder and equals folding the whole feed.
    """
    feed = read_feed(spark, data_dir, "meter_readings")
    cut = F.lit(cutoff).cast(T.TimestampNTZType())
    store = KeyedStore(spark, "compaction")
    payload = ["change_seq", *schemas.ODS_READING.columns]
    upserts = feed.where(F.col("op").isin(*keyed.UPSERT_OPS))
    earlier = keyed.latest_by_key(
        upserts.where(F.col("ingest_time") < cut), ["consumption_id"], ["change_seq"], payload
    )
    spec = schemas.TableSpec("reading_snapshot", T.StructType(
        [T.StructField("change_seq", T.LongType())] + list(schemas.ODS_READING.schema.fields)
    ), ("consumption_id",))
    snapshot = store.write(earlier, spec, "snapshot_before")
    later = upserts.where(~(F.col("ingest_time") < cut))
    merged = snapshot.unionByName(later.select(*payload))
    compacted = keyed.latest_by_key(merged, ["consumption_id"], ["change_seq"], payload)
    return store.write(compacted, spec, "snapshot_compacted").select(*schemas.ODS_READING.columns)


# ------------------------------------------------------------- detail layer

def dwd_detail_build(spark: SparkSession, data_dir: str, now: datetime | None = DEFAULT_NOW) -> DataFrame:
    """Every current reading with its user's name, region and type (unknowns filled in)."""
    return stored_warehouse(spark, data_dir, now=now).detail()


def orphan_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings whose non-NULL user id has no user."""
    wh = PowerWarehouse(spark, data_dir)
    readings = wh.ods_readings().where(F.col("user_id").isNotNull())
    return unmatched(readings, wh.ods_users(), "user_id", "user_id").select(
        "consumption_id", "user_id", "consumption_date", "consumption_amount"
    )


def reading_tariff_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each current reading by its user's class and recompute the after-meter value."""
    wh = PowerWarehouse(spark, data_dir)
    users = wh.ods_users().select("user_id", "usage_type")
    joined = enrich(wh.ods_readings(), users, "user_id", user_defaults())
    rate = tariff_rate("usage_type")
    return joined.select(
        "consumption_id", "user_id", "usage_type", rate.alias("tariff_rate"),
        F.round(F.col("consumption_amount") * rate, 2).cast(T.DecimalType(12, 2)).alias("priced_cost"),
        (F.col("meter_reading_before") + F.col("consumption_amount")).cast(T.DecimalType(11, 2)).alias("meter_after"),
    )


def meter_reading_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings whose after-meter differs from before plus amount."""
    r = PowerWarehouse(spark, data_dir).ods_readings()
    diff = F.col("meter_reading_after") - F.col("meter_reading_before") - F.col("consumption_amount")
    complete = (
        F.col("meter_reading_before").isNotNull() & F.col("meter_reading_after").isNotNull()
        & F.col("consumption_amount").isNotNull()
    )
    return r.where(complete & (diff != 0)).select(
        "consumption_id", "user_id", "consumption_amount", "meter_reading_before",
        "meter_reading_after", diff.cast(T.DecimalType(12, 2)).alias("difference"),
    )


# ------------------------------------------------------------ summary layer

def region_window_stats(spark: SparkSession, data_dir: str, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Per region, region name and window: sums, distinct users, average, max and min."""
    return windows.region_stats(PowerWarehouse(spark, data_dir).detail(), size)


def user_window_totals(spark: SparkSession, data_dir: str, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Per user (with name and region) and window: total amount and cost."""
    return windows.user_totals(PowerWarehouse(spark, data_dir).detail(), size)


def region_active_users(spark: SparkSession, data_dir: str, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Users active per region and window, readings without a user counting as one user."""
    return windows.active_users(PowerWarehouse(spark, data_dir).detail(), size)


def region_hourly_load(spark: SparkSession, data_dir: str, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Consumption per region, window and hour of day."""
    return windows.hourly_totals(PowerWarehouse(spark, data_dir).detail(), size)


def region_peak_hour(spark: SparkSession, data_dir: str, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Hour of day with the largest consumption per region and window."""
    return PowerWarehouse(spark, data_dir, size=size).peak_hours()


def dws_region_stats_build(spark: SparkSession, data_dir: str, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Keyed region stats, one row per (region_id, stat_date); bucketed by region_id."""
    return stored_warehouse(spark, data_dir, size=size).region_stats()


def dws_user_ranking_build(spark: SparkSession, data_dir: str, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Keyed user ranking per region and window; bucketed by user_id."""
    return stored_warehouse(spark, data_dir, size=size).user_ranking()


def region_top_user(spark: SparkSession, data_dir: str, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Largest consumer of each region and window (ranking 1)."""
    totals = windows.user_totals(PowerWarehouse(spark, data_dir).detail(), size)
    return windows.top_rows(totals, ["region_id", "stat_date"], windows.user_order(), 1).select(
        "region_id", "stat_date", "user_id", "user_name", "total_consumption"
    )


def users_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current users per region id (NULL is a region of its own)."""
    users = PowerWarehouse(spark, data_dir).ods_users()
    return users.groupBy("region_id").agg(F.count(F.lit(1)).alias("user_count"))


def region_name_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region ids that carry two or more distinct names among current users."""
    users = PowerWarehouse(spark, data_dir).ods_users()
    per_region = users.where(F.col("region_id").isNotNull()).groupBy("region_id").agg(
        F.array_sort(F.collect_set("region_name")).alias("region_names"),
        F.count(F.lit(1)).alias("user_count"),
    )
    # collect_set keeps one copy per distinct name, so its size is bounded by
    # the number of names of a region, not by its users.
    return per_region.where(F.size("region_names") >= 2).select(
        "region_id", F.size("region_names").cast("bigint").alias("name_count"), "region_names",
        "user_count",
    )


# ---------------------------------------------------------- dashboard layer

def power_dashboard(
    spark: SparkSession, data_dir: str, size: str = DEFAULT_WINDOW, now: datetime | None = DEFAULT_NOW
) -> DataFrame:
    """The dashboard: per region and window, totals, users, average, peak hour, largest
    reading and top consumer.  Builds and stores every layer in order."""
    return stored_warehouse(spark, data_dir, size=size, now=now).dashboard()


def power_dashboard_daily(
    spark: SparkSession, data_dir: str, now: datetime | None = DEFAULT_NOW
) -> DataFrame:
    """The dashboard over calendar-day windows."""
    return power_dashboard(spark, data_dir, size=DAILY_WINDOW, now=now)


def dashboard_day_filter(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    regions: Sequence[int] = DEFAULT_REGIONS,
    now: datetime | None = DEFAULT_NOW,
) -> DataFrame:
    """Daily dashboard rows of ``day`` for the listed regions."""
    daily = stored_warehouse(spark, data_dir, size=DAILY_WINDOW, now=now, days=(day, day)).dashboard()
    if not regions:
        return daily.limit(0)
    return daily.where(F.col("region_id").isin(*[int(r) for r in regions]))


# --------------------------------------------------------- keyed-write jobs

def user_touch_update(
    spark: SparkSession,
    data_dir: str,
    ids: Sequence[int] = DEFAULT_USER_IDS,
    now: datetime | None = DEFAULT_NOW,
) -> DataFrame:
    """Every current user, with ``update_time = now`` on the listed ids."""
    users = PowerWarehouse(spark, data_dir).ods_users()
    return keyed.update_where(
        users, F.col("user_id").isin(*[int(i) for i in ids]), {"update_time": now_column(now)}
    )


def user_delete_cascade(
    spark: SparkSession,
    data_dir: str,
    ids: Sequence[int] = DEFAULT_USER_IDS,
    mode: str = "cascade",
) -> DataFrame:
    """Delete the listed users; in cascade mode their readings go too.

    Restrict mode refuses the whole delete while any reading references a listed
    user: the blocking readings are written to a side table and all users and
    readings stay.  Returns the readings left; the user table after the delete is
    written next to it.
    """
    if mode not in ("cascade", "restrict"):
        raise ValueError("mode must be 'cascade' or 'restrict'")
    wh = stored_warehouse(spark, data_dir)
    users, readings = wh.ods_users(), wh.ods_readings()
    listed = F.col("user_id").isin(*[int(i) for i in ids])
    if mode == "restrict":
        blocking = wh.store.write_plain(readings.where(listed), "delete_blocking_readings")
        if not blocking.isEmpty():
            return readings
    wh.store.write(keyed.delete_where(users, listed), schemas.ODS_USER, "ods_power_user_after_delete")
    return keyed.delete_where(readings, listed)


def reading_id_assignment(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Serial ids for readings inserted at or after ``cutoff``, after the current maximum."""
    feed = read_feed(spark, data_dir, "meter_readings")
    cut = F.lit(cutoff).cast(T.TimestampNTZType())
    existing = fold_readings(feed.where(F.col("ingest_time") < cut))
    current_max = F.coalesce(existing.agg(F.max("consumption_id")).scalar(), F.lit(0))
    new_rows = (
        feed.where(~(F.col("ingest_time") < cut) & (F.col("op") == "I"))
        .select("change_seq", "ingest_time").distinct()
    )
    numbered = assign_ids(new_rows, current_max, ["ingest_time", "change_seq"], "new_id")
    return numbered.select("change_seq", "new_id")


def user_insert_defaults(
    spark: SparkSession,
    data_dir: str,
    omitted: Sequence[str] = ("create_time", "update_time"),
    now: datetime | None = DEFAULT_NOW,
) -> DataFrame:
    """Each user's latest insert without the ``omitted`` columns, completed to the user schema.

    An omitted time defaults to ``now`` and any other omitted column to NULL; a
    column that was supplied keeps its value, an explicit NULL included.
    """
    inserts = read_feed(spark, data_dir, "user_changes").where(F.col("op") == "I")
    supplied = [c for c in schemas.POWER_USERS.fieldNames() if c not in omitted]
    latest = keyed.latest_by_key(inserts, ["user_id"], ["change_seq"], supplied)
    defaults = {c: now_column(now) for c in ("create_time", "update_time") if c in omitted}
    return keyed.with_defaults(latest, schemas.POWER_USERS, defaults)


def constraint_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, not-null and foreign-key violation counts of the current users and readings."""
    wh = stored_warehouse(spark, data_dir)
    users, readings = wh.ods_users(), wh.ods_readings()
    user_rules = violations(users, "users", ["user_id"])
    reading_rules = violations(
        readings, "readings", ["consumption_id"],
        required={"null_user": "user_id", "null_date": "consumption_date", "null_amount": "consumption_amount"},
        parents={"orphan_user": (users, "user_id", "user_id")},
    )
    return user_rules.unionByName(reading_rules)


def user_point_lookup(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID) -> DataFrame:
    """One current user by key, reading only that key's bucket."""
    wh = stored_warehouse(spark, data_dir)
    wh.ods_users()
    return wh.store.lookup(schemas.ODS_USER.name, schemas.ODS_USER, user_id=user_id)


def user_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` current users."""
    return PowerWarehouse(spark, data_dir).ods_users().limit(n)


def newest_readings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` newest readings by time (NULL times first, as the source sorts), then id."""
    readings = PowerWarehouse(spark, data_dir).ods_readings()
    return readings.orderBy(F.col("consumption_date").desc_nulls_first(), F.col("consumption_id").desc()).limit(n)


def region_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and calendar day: consumption, the previous day with readings, and the change.

    Daily totals are aggregated first, so the per-region window orders one row
    per day, however many readings a region has.
    """
    detail = PowerWarehouse(spark, data_dir).detail().where(F.col("consumption_date").isNotNull())
    daily = detail.groupBy("region_id", F.to_date("consumption_date").alias("day")).agg(
        F.sum("consumption_amount").cast(T.DecimalType(38, 2)).alias("consumption")
    )
    w = Window.partitionBy("region_id").orderBy("day")
    return daily.select(
        "region_id", "day", "consumption",
        F.lag("day").over(w).alias("previous_day"),
        F.lag("consumption").over(w).alias("previous_consumption"),
        (F.col("consumption") - F.lag("consumption").over(w)).cast(T.DecimalType(38, 2)).alias("change"),
    )


def _total(column: str):
    """Sum of a column, 0 where there is nothing to add."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(windows.SUM_TYPE)


def monthly_power_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill of each known user and month at the tariff of the user's class, against the recorded costs.

    Readings without a time or a known user are in no bill.
    """
    wh = PowerWarehouse(spark, data_dir)
    readings = wh.ods_readings().where(F.col("consumption_date").isNotNull())
    users = wh.ods_users().select("user_id", "user_name", "usage_type")
    priced = F.round(F.col("consumption_amount") * tariff_rate("usage_type"), 2)
    rows = join_unique(readings, users, "user_id", "user_id").withColumn("priced_cost", priced)
    bills = rows.groupBy("user_id", F.trunc("consumption_date", "month").alias("month")).agg(
        F.max("user_name").alias("user_name"),
        F.count(F.lit(1)).alias("readings"),
        _total("consumption_amount").alias("total_consumption"),
        _total("priced_cost").alias("billed_cost"),
        _total("consumption_cost").alias("recorded_cost"),
    )
    difference = F.col("recorded_cost") - F.col("billed_cost")
    return bills.withColumn("difference", difference.cast(windows.SUM_TYPE))


def ranking_hot_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the bulk settlement ranked by consumption within each region and day.

    One region may settle all its users on one day; such a group is numbered by
    many tasks.  Readings without a user are ranked as one user, and those
    without a region count for region 0.
    """
    readings = read_feed(spark, data_dir, "settlement_readings").where(F.col("consumption_date").isNotNull())
    totals = readings.dropDuplicates(["reading_id"]).groupBy(
        F.coalesce("region_id", F.lit(0)).alias("region_id"),
        F.to_date("consumption_date").alias("stat_date"),
        "user_id",
    ).agg(
        F.sum("consumption_amount").cast(windows.SUM_TYPE).alias("total_consumption"),
        F.sum("consumption_cost").cast(windows.SUM_TYPE).alias("total_cost"),
    )
    ranked = group_row_number(totals, ["region_id", "stat_date"], windows.user_order(), "ranking")
    return ranked.withColumn("ranking", F.col("ranking").cast("bigint"))


def layer_reconciliation(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Consumption per day in every stored layer, and what is lost on the way to the dashboard.

    Reads the layers of ``database``, building those it lacks.
    """
    store = KeyedStore(spark, "power", database=database)
    PowerWarehouse(spark, data_dir, store=store).dashboard()
    layers = {
        "raw": (schemas.ODS_READING, "consumption_date", "consumption_amount"),
        "detail": (schemas.DWD_DETAIL, "consumption_date", "consumption_amount"),
        "stats": (schemas.DWS_REGION, "stat_date", "total_consumption"),
        "ranking": (schemas.DWS_RANKING, "stat_date", "total_consumption"),
        "dashboard": (schemas.ADS_DASHBOARD, "stat_date", "total_consumption"),
    }
    daily = None
    for layer, (spec, time, amount) in layers.items():
        sums = store.table(spec.name).groupBy(F.to_date(time).alias("day")).agg(
            F.sum(amount).cast(windows.SUM_TYPE).alias(f"{layer}_consumption")
        )
        daily = sums if daily is None else daily.unionByName(sums, allowMissingColumns=True)
    columns = [f"{layer}_consumption" for layer in layers]
    per_day = daily.groupBy("day").agg(*[_total(c).alias(c) for c in columns])
    lost = F.col("raw_consumption") - F.col("dashboard_consumption")
    return per_day.withColumn("lost_consumption", lost.cast(windows.SUM_TYPE))
