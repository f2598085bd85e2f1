"""Checks on incoming changes before they enter the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import window_seconds
from tidemark.operators.ordered import running_max_before


def reading_reasons(changes: DataFrame) -> DataFrame:
    """Reading changes with ``reason``: why the row cannot be attributed or windowed.

    ``unknown_op`` for an operation other than I/U/D; for I/U rows, in order,
    ``null_date``, ``null_amount``, ``negative_amount``, ``null_user``.  Valid
    rows (D rows included) get NULL.
    """
    op = F.col("op")
    upsert = op.isin("I", "U")
    reason = (
        F.when(op.isNull() | ~op.isin("I", "U", "D"), F.lit("unknown_op"))
        .when(upsert & F.col("consumption_date").isNull(), F.lit("null_date"))
        .when(upsert & F.col("consumption_amount").isNull(), F.lit("null_amount"))
        .when(upsert & (F.col("consumption_amount") < 0), F.lit("negative_amount"))
        .when(upsert & F.col("user_id").isNull(), F.lit("null_user"))
    )
    return changes.withColumn("reason", reason)


def split_quality(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows with their reason)."""
    checked = reading_reasons(changes)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    return valid, checked.where(F.col("reason").isNotNull())


def late_rows(
    rows: DataFrame,
    order: str,
    ts: str,
    delay: str = "5 seconds",
    size: str = "5 seconds",
) -> DataFrame:
    """Rows a watermark over arrival order would find in an already closed window.

    The watermark seen by a row is the largest event time of the rows before
    it in ``order``, minus ``delay``; the row is late when that watermark has
    reached its window's end (minus 1 ms, the last instant inside the window).
    """
    with_max = running_max_before(rows.where(F.col(ts).isNotNull()), [order], ts, "_max_before")
    delay_us = int(window_seconds(delay) * 1_000_000)
    watermark = F.timestamp_add("MICROSECOND", F.lit(-delay_us), F.col("_max_before"))
    window_end = F.window(ts, size).end
    closing = F.timestamp_add("MILLISECOND", F.lit(-1), window_end)
    return (
        with_max.withColumn("watermark", watermark)
        .withColumn("window_end", window_end)
        .where(F.col("watermark") >= closing)
    )
