"""Event-time window statistics, rankings and top-1 picks of the summary layer.

Windows are tumbling, ``[start, start + size)`` aligned to 1970-01-01 00:00:00;
``stat_date`` is the start.  Rows with a NULL event time are left out, as an
event-time window drops them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import window_start
from tidemark.operators.ordered import group_row_number, hot_groups

SUM_TYPE = T.DecimalType(38, 2)
AVG_TYPE = T.DecimalType(35, 2)


def user_order() -> list[Column]:
    """Largest consumer first; missing totals, and on ties missing users, last."""
    return [F.col("total_consumption").desc_nulls_last(), F.col("user_id").asc_nulls_last()]


def exact_mean_2dp(column: str):
    """Mean of the non-NULL values, rounded half away from zero to 2 places.

    ``sum / count`` is an exact decimal division; ``avg`` would first round to
    6 places and could round twice.  NULL when every value is NULL.
    """
    return F.round(F.try_divide(F.sum(column), F.count(column)), 2).cast(AVG_TYPE)


def windowed(detail: DataFrame, size: str, ts: str = "consumption_date") -> DataFrame:
    """Detail rows with a non-NULL time and their window start as ``stat_date``, unless they have it already."""
    if "stat_date" in detail.columns:
        return detail
    return detail.where(F.col(ts).isNotNull()).withColumn("stat_date", window_start(ts, size))


WINDOW_GROUP = ("region_id", "stat_date")
# Windows holding a smaller share of the rows than this are gathered before they are aggregated.
SMALL_WINDOW_SHARE = 0.0001


def small_windows(rows: DataFrame) -> bool:
    """Whether every ``(region_id, stat_date)`` of the windowed ``rows`` holds a small share of them.

    Windows are first counted by a hash, so a task sends a bounded number of
    counts however many windows there are.  They are counted one by one only if
    some hash value has too many rows.
    """
    slots = F.lit(int(8 / SMALL_WINDOW_SHARE))
    counts = rows.groupBy(F.pmod(F.xxhash64(*WINDOW_GROUP), slots).alias("_slot")).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()  # shares the shuffle of the counts
    if counts.where(F.col("_n") >= total * F.lit(SMALL_WINDOW_SHARE)).isEmpty():
        return True
    return hot_groups(rows, WINDOW_GROUP, SMALL_WINDOW_SHARE).isEmpty()


def gathered(detail: DataFrame, size: str, small: bool | None = None) -> DataFrame:
    """``windowed`` rows, those of one ``(region_id, stat_date)`` in one task if all these groups are small.

    The steps of a summary then share one shuffle.  Larger groups stay spread,
    as each task reduces its part of them to a few rows before a shuffle.
    ``small`` is the answer of ``small_windows``, if it is known.
    """
    rows = windowed(detail, size)
    if small is None:
        small = small_windows(rows)
    return rows.repartition(*WINDOW_GROUP) if small else rows


def region_stats(detail: DataFrame, size: str) -> DataFrame:
    """Per ``(region_id, region_name, window)``: sums, distinct users, average, max, min.

    ``count_distinct`` next to plain aggregates is planned as a two-level
    aggregation (first by group and user, then by group), each with a map-side
    partial step, so one very active user costs one row per task.
    """
    w = windowed(detail, size)
    return w.groupBy("region_id", "region_name", "stat_date").agg(
        F.sum("consumption_amount").cast(SUM_TYPE).alias("total_consumption"),
        F.sum("consumption_cost").cast(SUM_TYPE).alias("total_cost"),
        F.count_distinct("user_id").alias("user_count"),
        exact_mean_2dp("consumption_amount").alias("avg_consumption"),
        F.max("consumption_amount").alias("max_consumption"),
        F.min("consumption_amount").alias("min_consumption"),
    ).select(
        "region_id", "region_name", "stat_date", "total_consumption", "total_cost", "user_count",
        "avg_consumption", "max_consumption", "min_consumption",
    )


def keep_greatest_name(stats: DataFrame) -> DataFrame:
    """One row per ``(region_id, stat_date)``: the row with the greatest region name.

    Other names' figures are dropped, not merged, as a keyed write of the
    grouped rows would overwrite them.  String order is code point order.
    """
    columns = [c for c in stats.columns if c not in ("region_id", "stat_date")]
    folded = stats.groupBy("region_id", "stat_date").agg(
        F.max(F.struct(*[F.col(c) for c in columns])).alias("_row")
    )
    return folded.select(
        "region_id", "stat_date", *[F.col(f"_row.{c}").alias(c) for c in columns]
    ).select(*stats.columns)


def user_totals(detail: DataFrame, size: str) -> DataFrame:
    """Amount and cost per ``(user_id, user_name, region_id, region_name, window)``."""
    w = windowed(detail, size)
    return w.groupBy("user_id", "user_name", "region_id", "region_name", "stat_date").agg(
        F.sum("consumption_amount").cast(SUM_TYPE).alias("total_consumption"),
        F.sum("consumption_cost").cast(SUM_TYPE).alias("total_cost"),
    )


def active_users(detail: DataFrame, size: str) -> DataFrame:
    """Distinct users per ``(region_id, window)``, a NULL user counting as one user.

    Deduplicate ``(region, window, user)`` first, then count rows, so a NULL
    user id survives as a group of its own.
    """
    w = windowed(detail, size)
    return (
        w.select("region_id", "stat_date", "user_id").distinct()
        .groupBy("region_id", "stat_date").agg(F.count(F.lit(1)).alias("total_count"))
    )


def hourly_totals(detail: DataFrame, size: str) -> DataFrame:
    """Consumption per ``(region_id, window, hour of day)``."""
    w = windowed(detail, size).withColumn("hour", F.hour("consumption_date"))
    return w.groupBy("region_id", "stat_date", "hour").agg(
        F.sum("consumption_amount").cast(SUM_TYPE).alias("hourly_consumption")
    )


def peak_hour(hourly: DataFrame) -> DataFrame:
    """Hour with the largest sum per ``(region_id, stat_date)``; NULL sums last, earliest hour on ties.

    A ``max`` over ``(sum, -hour)`` per group: an aggregate with a map-side
    partial step, rather than a sort of every group.
    """
    rank = F.struct(F.col("hourly_consumption"), (-F.col("hour")).alias("neg_hour"))
    return (
        hourly.groupBy("region_id", "stat_date")
        .agg(F.max_by(F.col("hour"), rank).alias("peak_hour"))
        .select("region_id", "stat_date", F.col("peak_hour").cast("int"))
    )


def rank_users(totals: DataFrame, small: bool = False) -> DataFrame:
    """Number users within ``(stat_date, region_id)``: 1 is the largest total.

    Order: total descending with NULL last, then user id ascending with NULL
    last.  Ranks are distinct and consecutive.  The input holds one row per user
    and window; a (region, window) holding a large share of them (one region
    with most users, over long windows) is numbered across many tasks.  Pass
    ``small`` if there is none, which saves looking for it.
    """
    if small:
        number = F.row_number().over(Window.partitionBy("stat_date", "region_id").orderBy(*user_order()))
        ranked = totals.withColumn("ranking", number)
    else:
        ranked = group_row_number(totals, ["stat_date", "region_id"], user_order(), "ranking")
    return ranked.withColumn("ranking", F.col("ranking").cast("bigint")).select(
        "user_id", "user_name", "region_id", "region_name", "stat_date", "total_consumption",
        "total_cost", "ranking",
    )


def top_rows(df, partition: list[str], order: list, n: int) -> DataFrame:
    """First ``n`` rows per partition in ``order`` (planned with a group limit)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
