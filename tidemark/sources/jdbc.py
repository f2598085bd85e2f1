"""The keyed relational serving sink (JDBC).

It writes a batch to a staging table in chunks of ``batchsize`` rows, then merges
the staging table into the target by key in one statement on the database.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

FLUSH_ROWS = 1000
RETRIES = 3


def merge_statement(target: str, staging: str, columns: Sequence[str], key: Sequence[str]) -> str:
    """``INSERT ... ON CONFLICT (key) DO UPDATE`` from the staging table (PostgreSQL)."""
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c not in key)
    return (
        f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
        f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET {updates}"
    )


def upsert_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    execute: Callable[[str], None],
    properties: dict[str, str] | None = None,
    batch_id: int | None = None,
) -> None:
    """Upsert ``df`` into ``table`` by ``key``, retrying the whole batch up to 3 times.

    Rows go from the executors to a staging table (``batchsize`` 1000 per
    round trip); the merge runs once on the database, so no row passes through
    the Spark driver.  Retrying is safe: the staging table is overwritten and
    the merge is idempotent by key.  ``execute(statement)`` runs one SQL
    statement on the database (e.g. through its DB-API driver).
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(FLUSH_ROWS))
    staging = f"{table}_staging" + (f"_{batch_id}" if batch_id is not None else "")
    for attempt in range(1, RETRIES + 1):
        try:
            df.write.mode("overwrite").jdbc(url, staging, properties=props)
            execute(merge_statement(table, staging, df.columns, key))
            return
        except Exception:
            if attempt == RETRIES:
                raise
            time.sleep(attempt)
