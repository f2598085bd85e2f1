"""Jobs over the pipeline's own monitor samples and probe timings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import window_seconds
from tidemark.operators import metrics
from tidemark.sources.tables import read_feed


def monitor_throughput(spark: SparkSession, data_dir: str, interval: str = "5 seconds") -> DataFrame:
    """Source-table throughput per monitor sample."""
    samples = read_feed(spark, data_dir, "monitor_samples")
    rates = metrics.throughput(samples, "run_id", "sample_time", "source_count", window_seconds(interval))
    return rates.select("run_id", "sample_time", "source_count", "tps")


def monitor_run_summary(spark: SparkSession, data_dir: str, interval: str = "5 seconds") -> DataFrame:
    """Per monitoring run: samples, final counts, mean and peak throughput."""
    samples = read_feed(spark, data_dir, "monitor_samples")
    rates = metrics.throughput(samples, "run_id", "sample_time", "source_count", window_seconds(interval))
    return metrics.run_summary(rates, "run_id", "sample_time")


def crud_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency per probe operation and overall, with the overall rating."""
    return metrics.latency_report(read_feed(spark, data_dir, "op_timings"))
