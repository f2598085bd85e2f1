"""Session-level settings shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import date, datetime

from pyspark.sql import SparkSession

# A pinned reporting instant.  Jobs stamp ``update_time`` / ``etl_time`` with
# ``now``; pinning it by default makes a rerun of a backfill write identical rows.
# Live jobs pass ``now=datetime.now()`` (or stream with processing time).
DEFAULT_NOW = datetime(2024, 2, 10, 0, 0, 0)

# Window size of the summary layer (tumbling, aligned to 1970-01-01 00:00:00).
DEFAULT_WINDOW = "5 seconds"
DAILY_WINDOW = "1 day"

# Example parameters of the parameterised jobs.
DEFAULT_USER_ID = 1000000
DEFAULT_AUCTION_ID = 10000000000
DEFAULT_USER_IDS = (1000000, 1000001, 1000002)
DEFAULT_CUTOFF = datetime(2024, 1, 20, 0, 0, 0)
DEFAULT_DAY = date(2024, 1, 15)
DEFAULT_PUBLISHED = datetime(2024, 1, 16, 0, 0, 0)
DEFAULT_BACKFILL = (date(2024, 1, 10), date(2024, 1, 12))
DEFAULT_REGIONS = (1, 2, 3, 4, 5)


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session with no such setting gets a fresh temporary folder, which
    is then also registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, so a job never overwrites what it reads."""
    return f"{storage_root(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def window_seconds(size: str) -> float:
    """Seconds in a duration string such as ``'5 seconds'`` or ``'1 day'``."""
    amount, unit = size.split()
    unit = unit.lower().rstrip("s")
    factor = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return float(amount) * factor
