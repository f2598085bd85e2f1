"""Keyed tables on Parquet, laid out in buckets by (a prefix of) their key.

A table is written once per job run into a folder of its own under the shared
storage root (``spark.checkpoint.dir``) and registered in the session catalog
with ``CLUSTERED BY`` buckets.  Reading it back through the catalog gives:

* bucket pruning: an equality filter on the bucket key reads one bucket file;
* shuffle-free joins and aggregations on the bucket key;
* a cut lineage, so a layer that several consumers read is computed once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import new_run_dir
from tidemark.schemas import TableSpec


def bucket_count(spark: SparkSession, spec: TableSpec) -> int:
    if spec.buckets:
        return spec.buckets
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


class KeyedStore:
    """A database of keyed tables.

    Without a name it is a new database in a fresh folder under the storage
    root, so no run ever writes over a path that another plan is reading.  A
    later job opens the same tables by passing ``database``.
    """

    def __init__(
        self, spark: SparkSession, job: str = "warehouse", root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        safe = re.sub(r"[^0-9a-zA-Z_]", "_", job)
        self.database = database or f"tm_{safe}_{uuid.uuid4().hex[:8]}"
        if database and spark.catalog.databaseExists(database):
            self.root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
            return
        self.root = (root or new_run_dir(spark, job)).rstrip("/")
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{self.root}'")

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def write(
        self, df: DataFrame, spec: TableSpec, name: str | None = None, by: Sequence[str] | None = None
    ) -> DataFrame:
        """Write ``df`` as the keyed table ``spec`` and return the stored table.

        Rows are hash-partitioned on the bucket key with the same function and
        count as the buckets, so a bucket gets few files.  Where each bucket key
        has one row, buckets are even, and rows that a fold by that key has
        already partitioned are not shuffled again.  Elsewhere the rebalance lets
        several tasks write a bucket that outgrows the advisory partition size,
        such as one with a hot key.  Each file is sorted by the key, so Parquet
        min/max statistics skip row groups on point reads.

        ``by`` names other columns for the buckets, those that the next reader
        joins or groups by; each of their values must have few rows.  If it is
        empty, there are no buckets, and rows are written where they are.
        """
        name = name or spec.name
        n = bucket_count(self.spark, spec)
        rows, buckets = df.select(*spec.columns), spec.bucket_columns if by is None else by
        if buckets:
            even = spec.even_buckets if by is None else True
            keys = [F.col(c) for c in buckets]
            rows = rows.repartition(n, *keys) if even else rows.hint("rebalance", n, *keys)
        writer = rows.write.mode("overwrite").format("parquet").option("compression", "zstd")
        if buckets:
            writer = writer.bucketBy(n, *buckets).sortBy(*spec.key)
        writer.option("path", self.path(name)).saveAsTable(self.qualified(name))
        return self.table(name)

    def write_plain(self, df: DataFrame, name: str) -> DataFrame:
        """Write an unkeyed side table (reports, quarantines) and return it."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def write_days(self, df: DataFrame, day: str, name: str) -> None:
        """Write ``df`` as a managed table with a partition for each value of its last column ``day``."""
        df.hint("rebalance", F.col(day)).write.partitionBy(day).format("parquet").saveAsTable(self.qualified(name))

    def replace_days(self, df: DataFrame, name: str, day: str, first: date, last: date) -> None:
        """Replace the partitions from ``first`` to ``last`` by ``df``, whose columns are bound by position.

        ``df`` is computed before anything is removed.  A repeat gives the same table.
        """
        rows = self.write_plain(df, f"_replacing/{name}-{uuid.uuid4().hex[:8]}")
        table = self.qualified(name)
        for (partition,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect():
            value = partition.split("=", 1)[1]
            if str(first) <= value <= str(last):
                self.spark.sql(f"ALTER TABLE {table} DROP PARTITION ({day} = '{value}')")
        rows.write.insertInto(table)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def pruned(self, name: str, **key_values) -> DataFrame:
        """The lazy read of the rows whose bucket-key columns equal the given values.

        The literals are cast to the column types first, so the bucket id
        computed for pruning is the one the writer used.  Bucket pruning needs
        the planner to keep the bucketed scan (see ``lookup``).
        """
        df = self.table(name)
        types = {f.name: f.dataType for f in df.schema.fields}
        cond = F.lit(True)
        for column, value in key_values.items():
            cond = cond & (F.col(column) == F.lit(value).cast(types[column]))
        return df.where(cond)

    def lookup(self, name: str, spec: TableSpec, **key_values) -> DataFrame:
        """Rows whose bucket-key columns equal the given values, reading only their bucket.

        The planner drops a bucketed scan that feeds no join or aggregate, and
        the bucket pruning with it; the read runs with that removal switched off
        for its own execution only, and its result is stored next to the table.
        """
        setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
        previous = self.spark.conf.get(setting, "true")
        rows = self.pruned(name, **key_values)
        out = self.path(f"_lookups/{name}-{uuid.uuid4().hex[:8]}")
        self.spark.conf.set(setting, "false")
        try:
            rows.write.parquet(out)
        finally:
            self.spark.conf.set(setting, previous)
        return self.spark.read.schema(rows.schema).parquet(out)
