"""Pipeline metrics: throughput, run summaries, latency reports and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ratings of a mean CRUD latency in milliseconds: below 10 excellent, below 50
# good, below 100 fair, otherwise needs tuning.
LATENCY_BANDS = ((10.0, "优秀"), (50.0, "良好"), (100.0, "一般"))
LATENCY_OVER = "需优化"


def throughput(samples: DataFrame, series: str, ts: str, count: str, interval_s: float) -> DataFrame:
    """Rate of growth of ``count`` between consecutive samples of each series.

    ``(count - previous count) / interval`` with the configured interval, not
    the measured gap.  The first sample of a series has rate 0; a NULL count on
    either side gives NULL.  The window holds one monitoring run per partition.
    """
    w = Window.partitionBy(series).orderBy(ts)
    prev = F.lag(count).over(w)
    first = F.row_number().over(w) == 1
    rate = F.when(first, F.lit(0.0)).otherwise((F.col(count) - prev).cast("double") / F.lit(float(interval_s)))
    return samples.withColumn("tps", rate)


def run_summary(rates: DataFrame, series: str, ts: str) -> DataFrame:
    """Per series: sample count, final counts (of the latest sample), mean and peak rate."""
    latest = F.struct(F.col(ts), F.col("source_count"), F.col("sink_count"))
    return rates.groupBy(series).agg(
        F.count(F.lit(1)).alias("samples"),
        F.max(latest).alias("_last"),
        F.avg("tps").alias("avg_tps"),
        F.max("tps").alias("max_tps"),
    ).select(
        series, "samples", F.col("_last.source_count").alias("final_source_count"),
        F.col("_last.sink_count").alias("final_sink_count"), "avg_tps", "max_tps",
    )


def latency_rating(mean_ms):
    rating = F.lit(LATENCY_OVER)
    for bound, label in reversed(LATENCY_BANDS):
        rating = F.when(mean_ms < F.lit(bound), F.lit(label)).otherwise(rating)
    return rating


def latency_report(timings: DataFrame, op: str = "op", latency: str = "latency_ms") -> DataFrame:
    """Count, mean, min and max latency per operation plus an ``ALL`` row with a rating.

    One ``rollup`` pass: the grand total row is the rollup's NULL grouping.
    """
    rolled = timings.rollup(op).agg(
        F.count(F.lit(1)).alias("ops"), F.avg(latency).alias("avg_ms"),
        F.min(latency).alias("min_ms"), F.max(latency).alias("max_ms"),
        F.grouping(op).alias("_total"),
    )
    is_total = F.col("_total") == 1
    return rolled.select(
        F.when(is_total, F.lit("ALL")).otherwise(F.col(op)).alias("op"),
        "ops", "avg_ms", "min_ms", "max_ms",
        F.when(is_total, latency_rating(F.col("avg_ms"))).alias("rating"),
    )


def freshness_lag(source: DataFrame, source_ts: str, sink: DataFrame, sink_date: str, sink_ts: str) -> DataFrame:
    """Seconds from the newest source event to the newest sink update on matching dates.

    The source is reduced to its distinct dates before it meets the sink (a
    semi-join), so no row pairs are formed.  One row; NULL lag when either side
    has no time.
    """
    days = source.where(F.col(source_ts).isNotNull()).select(F.to_date(source_ts).alias(sink_date)).distinct()
    src = source.agg(F.max(source_ts).alias("source_time"))
    snk = sink.join(days, sink_date, "left_semi").agg(F.max(sink_ts).alias("sink_time"))
    lag = F.timestamp_diff("MICROSECOND", F.col("source_time"), F.col("sink_time")) / F.lit(1e6)
    return src.select("source_time", snk.scalar().alias("sink_time")).select(
        "source_time", "sink_time", lag.cast("double").alias("lag_seconds")
    )
