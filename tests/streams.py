"""Helpers that land a feed as several files, so a stream reads it in several micro-batches."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_in_chunks(df: DataFrame, order: str, chunks: int, folder: str | None = None) -> str:
    """Write ``df`` into ``folder`` as ``chunks`` files, split by ranges of ``order``.

    Files are written one after another, so a file stream source takes them in
    order, one per micro-batch with ``maxFilesPerTrigger=1``.
    """
    folder = folder or tempfile.mkdtemp(prefix="tidemark-landed-")
    bounds = df.agg(F.min(order), F.max(order)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // chunks + 1
    for i in range(chunks):
        part = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


def without(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(r) for r in df.drop(*columns).collect()),
        key=lambda row: tuple((x is None, str(x)) for x in row),
    )
