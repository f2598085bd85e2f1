"""Exact numbers of different members over any period, from daily summaries.

A summary holds a bitmap of the ids that a group had on a day, cut into ranges of
ids.  Bitmaps of several days merge by bitwise or, so a member counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_members(rows: DataFrame, group: str, day: Column, member: str) -> DataFrame:
    """``(group, day, id_range, members)``: a bitmap for each range of ids that occurs."""
    keyed = rows.select(
        group, day.alias("day"), F.bitmap_bucket_number(member).alias("id_range"), F.bitmap_bit_position(member).alias("_bit")
    )
    return keyed.groupBy(group, "day", "id_range").agg(F.bitmap_construct_agg("_bit").alias("members"))


def reach(daily: DataFrame, group: str, periods: dict[str, int]) -> DataFrame:
    """Per group and day with a summary: the different members of each period of days that ends with it."""
    days = daily.select(group, "day").distinct()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(periods.values()) - 1))).alias("_ahead")
    spread = daily.select("*", ahead).withColumn("day", F.date_add("day", F.col("_ahead")))
    merged = spread.join(days, [group, "day"], "left_semi").groupBy(group, "day", "id_range").agg(*[
        F.bitmap_or_agg(F.when(F.col("_ahead") < length, F.col("members"))).alias(name) for name, length in periods.items()
    ])
    return merged.groupBy(group, "day").agg(*[F.sum(F.bitmap_count(name)).alias(name) for name in periods])
