"""What each micro-batch costs the streaming detail layer, measured while it runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.operators.keyed import UPSERT_OPS
from tidemark.plans.warehouse import ARRIVAL
from tidemark.schemas import _struct
from tidemark.streaming.power import PowerStream, reading_envelope, user_envelope

COST = _struct(
    "batch_start TIMESTAMP_NTZ, reading_rows BIGINT, user_rows BIGINT, table_rows BIGINT, rewritten_rows BIGINT, rows_read BIGINT"
)
EPOCH = datetime(1970, 1, 1)


class RowsRead:
    """Counts the rows that pass the DataFrames it has seen, within the queries that use them anyway."""

    def __init__(self):
        self.observed: list[Observation] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        self.observed.append(Observation())
        return df.observe(self.observed[-1], F.count(F.lit(1)).alias("rows"))

    def total(self) -> int:
        """The rows so far, once all these queries have run."""
        return sum(map(self._rows, self.observed))

    @staticmethod
    def _rows(observation: Observation) -> int:
        try:
            return observation.get["rows"]
        except Py4JJavaError:  # Spark dropped the read, as nothing could join its rows, and so has no figure
            return 0


def reprocessing_cost(
    users: DataFrame, user_changes: DataFrame, reading_changes: DataFrame, root: str, span: timedelta
) -> DataFrame:
    """One row for each ``span`` in which a change arrived; its changes are one micro-batch of the detail layer.

    ``table_rows`` is the size of the reading table after the batch.
    ``rewritten_rows`` of them changed, or their user did.  ``rows_read`` counts
    the stored and new rows that the batch went through, so it shows when the
    stored changes need compaction.  Spans are aligned to 1970-01-01.
    """
    spark, seconds = users.sparkSession, int(span.total_seconds())
    start = F.lit(EPOCH).cast("timestamp_ntz")
    feeds = {}
    for name, changes in (("user_changes", user_changes), ("meter_readings", reading_changes)):
        number = F.floor(F.timestamp_diff("SECOND", start, F.col(ARRIVAL[name])) / seconds)
        rows = changes.where(F.col("op").isin(*UPSERT_OPS)).dropDuplicates(["change_seq"]).withColumn("_span", number)
        # A folder for each span: a micro-batch reads its own changes only.
        path = f"{root}/_arrived/{name}"
        rows.write.partitionBy("_span").parquet(path)
        feeds[name] = spark.read.schema(rows.schema).parquet(path)
    spans = feeds["user_changes"].select("_span").union(feeds["meter_readings"].select("_span")).distinct()
    pipeline = PowerStream(spark, root, upto_layer="detail", compact_every=0)
    pipeline.load_users(users)
    rows = []
    for batch_id, number in enumerate(sorted(row[0] for row in spans.collect())):  # as many as the history has spans
        new_users, new_readings = (feed.where(F.col("_span") == number) for feed in feeds.values())
        read = RowsRead()
        for log in pipeline.logs:
            log.watch = read
        pipeline.process(read(user_envelope(new_users).unionByName(reading_envelope(new_readings))), batch_id)
        for log in pipeline.logs:
            log.watch = None
        changed = new_readings.select("consumption_id").distinct().withColumn("_own", F.lit(True))
        moved = new_users.select("user_id").distinct().withColumn("_moved", F.lit(True))
        table = pipeline.readings.current(batch_id, columns=["consumption_id", "user_id"])
        touched = table.join(changed, "consumption_id", "left").join(moved, "user_id", "left")
        size, rewritten = touched.agg(F.count(F.lit(1)), F.count_if(F.coalesce("_own", "_moved"))).first()
        counts = (new_readings.count(), new_users.count(), size, rewritten, read.total())
        rows.append((EPOCH + timedelta(seconds=number * seconds), *counts))
    return spark.createDataFrame(rows, COST)
