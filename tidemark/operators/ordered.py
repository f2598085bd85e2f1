"""Running aggregates over one global order, computed without a single global task.

The rows are split into balanced ranges of the order key (``repartitionByRange``
samples the key), each range is numbered, and the ranges are checkpointed so
every later pass sees the same split even after an executor loss.  A running
aggregate is then the aggregate within the row's range combined with the total
of all earlier ranges; the table of range totals has one row per range and is
broadcast, its size bounded by the range count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` (reliably, into the checkpoint folder), computing it once.

    A reliable checkpoint writes its input in a second job; caching first lets
    that job read the cached rows instead of recomputing them, so the ids and
    positions assigned here are computed exactly once.
    """
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored


def range_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def split_ranges(df: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """``df`` with ``_range``: the number of its range of ``order`` (ascending)."""
    n = ranges or range_count(df.sparkSession)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in order])
    return materialize(ranged.withColumn("_range", F.spark_partition_id()))


def _within(order: Sequence[str]) -> Window:
    return Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_last() for c in order])


def _earlier_ranges(totals: DataFrame, column: str, agg) -> DataFrame:
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_range", agg(column).over(earlier).alias(f"_before_{column}"))


def running_max_before(
    df: DataFrame, order: Sequence[str], value: str, out: str, ranges: int | None = None
) -> DataFrame:
    """Add ``out``: the largest ``value`` over the rows strictly before each row in ``order``.

    NULL for the first row (and while every earlier value is NULL).  ``order``
    must be a total order.
    """
    parts = split_ranges(df, order, ranges)
    local = F.max(value).over(_within(order).rowsBetween(Window.unboundedPreceding, -1))
    totals = parts.groupBy("_range").agg(F.max(value).alias(value))
    before = _earlier_ranges(totals, value, F.max)
    joined = parts.withColumn("_local", local).join(F.broadcast(before), "_range")
    return joined.withColumn(out, F.greatest("_local", f"_before_{value}")).drop(
        "_range", "_local", f"_before_{value}"
    )


def global_row_number(
    df: DataFrame, order: Sequence[str], start_after: Column, out: str, ranges: int | None = None
) -> DataFrame:
    """Add ``out = start_after + 1, 2, ...`` in ``order`` (a total order)."""
    parts = split_ranges(df, order, ranges)
    local = F.row_number().over(_within(order))
    totals = parts.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = _earlier_ranges(totals, "_n", F.sum)
    joined = parts.withColumn("_local", local).join(F.broadcast(before), "_range")
    number = start_after.cast("bigint") + F.coalesce(F.col("_before__n"), F.lit(0)) + F.col("_local")
    return joined.withColumn(out, number).drop("_range", "_local", "_before__n")


HOT_GROUP_SHARE = 0.01


def hot_groups(df: DataFrame, group: Sequence[str], share: float = HOT_GROUP_SHARE) -> DataFrame:
    """Groups holding at least ``share`` of the rows: at most ``1 / share`` of them."""
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()  # shares the shuffle of the counts
    return counts.where(F.col("_n") >= total * F.lit(share)).select(*group)


def _numbered_in_ranges(rows: DataFrame, group: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Row numbers within ``group`` for rows of a few large groups, spread over many tasks.

    The rows are range-partitioned and sorted by ``(group, order)``, so one
    large group spans many balanced ranges; a row's number is its position in
    its range plus the group's rows in earlier ranges.  The table of range
    totals holds at most (ranges + groups) rows, both bounded, and is broadcast.
    """
    n = range_count(rows.sparkSession)
    keys = [*[F.col(c).asc_nulls_last() for c in group], *order]
    parts = materialize(
        rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    totals = parts.groupBy("_range", *group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *group, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    off = F.broadcast(offsets.select("_range", "_first", "_before", *[F.col(c).alias(f"_g_{c}") for c in group]))
    cond = parts["_range"] == off["_range"]
    for c in group:
        cond = cond & parts[c].eqNullSafe(off[f"_g_{c}"])
    joined = parts.join(off, cond)
    number = F.col("_before") + (F.col("_pos") - F.col("_first")) + 1
    return joined.select(*rows.columns, number.alias(out))


def group_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    out: str,
    share: float = HOT_GROUP_SHARE,
) -> DataFrame:
    """``row_number() OVER (PARTITION BY group ORDER BY order)`` that splits hot groups.

    Groups holding at least ``share`` of the rows (a bounded number, collected)
    are numbered across balanced range partitions; every other group is numbered
    by an ordinary window, one group per task.  ``order`` must be a total order
    within each group.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    hot = hot_groups(df, group, share).collect()
    if not hot:
        return df.withColumn(out, F.row_number().over(window))
    hot_df = df.sparkSession.createDataFrame(hot, df.select(*group).schema).withColumn("_hot", F.lit(True))
    marked = df.join(F.broadcast(hot_df.select(*[F.col(c).alias(f"_h_{c}") for c in group], "_hot")),
                     _null_safe_hot(df, group), "left")
    normal = marked.where(F.col("_hot").isNull()).select(*df.columns)
    large = marked.where(F.col("_hot")).select(*df.columns)
    return normal.withColumn(out, F.row_number().over(window)).unionByName(
        _numbered_in_ranges(large, group, order, out)
    )


def _null_safe_hot(df: DataFrame, group: Sequence[str]):
    cond = None
    for c in group:
        term = df[c].eqNullSafe(F.col(f"_h_{c}"))
        cond = term if cond is None else cond & term
    return cond
