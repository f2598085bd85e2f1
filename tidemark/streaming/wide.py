"""The wide table kept current by one streaming job over its three feeds.

The feeds are read as streams and unioned as partial writes.  Each micro-batch
folds its own writes per key (keeping each column's write position) and
appends them to the wide table's log; the table is the fold of the log.  The
fold is associative and commutative, so any interleaving of the feeds and any
split into batches gives the same table, and a batch needs no read of the
table it updates.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas
from tidemark.operators import keyed
from tidemark.plans.wide import FEED_COLUMNS, KEY, WIDE_COLUMNS, feed_writes
from tidemark.sources.store import KeyedStore
from tidemark.streaming.changelog import Commits

STATE = T.StructType(
    [T.StructField(k, T.StringType()) for k in KEY]
    + [f for c in WIDE_COLUMNS for f in (
        T.StructField(c, schemas.WIDE_ROW[c].dataType), T.StructField(f"_seq_{c}", T.LongType()))]
)


class WideStream:
    """State and per-batch logic of the streaming wide table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/wide_writes"
        self.commits = Commits(spark, self.root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        folded = keyed.fold_partial(batch, KEY, WIDE_COLUMNS, schemas.WIDE_ROW)
        folded.select(*STATE.fieldNames()).write.mode("overwrite").parquet(f"{self.log_path}/batch={batch_id}")
        self.commits.mark(batch_id)

    def start(self, feeds: dict[str, DataFrame], checkpoint: str, trigger: dict | None = None,
              name: str = "wide_table") -> StreamingQuery:
        writes = keyed.union_partial([feed_writes(df, FEED_COLUMNS[n]) for n, df in feeds.items()])
        return (
            writes.writeStream.queryName(name).option("checkpointLocation", checkpoint)
            .foreachBatch(self.process).trigger(**(trigger or {"processingTime": "5 seconds"})).start()
        )

    def state(self) -> DataFrame:
        """Wide rows with per-column write positions, folded over every completed batch."""
        schema = T.StructType(STATE.fields + [T.StructField("batch", T.LongType())])
        try:
            log = self.spark.read.schema(schema).option("basePath", self.log_path).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], STATE)
        done = F.col("batch") <= F.lit(self.commits.last())  # NULL, and so no row, before the first one
        return keyed.fold_partial(log.where(done).drop("batch"), KEY, WIDE_COLUMNS, schemas.WIDE_ROW)

    def current(self) -> DataFrame:
        return self.state().select(*schemas.WIDE_ROW.fieldNames())

    def publish(self, store: KeyedStore) -> DataFrame:
        """Write the current wide table as the keyed table with its 3 buckets."""
        return store.write(self.current(), schemas.WIDE_TABLE)
