"""The auction join kept current from the tagged event stream.

Two forms with the same final table:

* ``DeltaJoinStream``: each micro-batch routes its events into the keyed bid
  and auction logs, then probes each side's current table only at the keys the
  other side changed (``operators.joins.delta_join``).  No join state.
* ``RegularJoinStream``: the routed bid and auction streams are joined by
  Spark's stream-stream inner join, which keeps every version of both sides in
  its state store; the joined table keeps, per (auction, bidder), the pair of
  latest versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas
from tidemark.operators import events as ev
from tidemark.operators import keyed
from tidemark.operators.joins import JOINED_COLUMNS, bids_with_auctions, delta_join
from tidemark.sources.store import KeyedStore
from tidemark.streaming.changelog import ChangeLog, Commits, compact_regularly
from tidemark.streaming.power import cut


class DeltaJoinStream:
    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self.commits = Commits(spark, self.root)
        self.bids = ChangeLog(spark, f"{self.root}/bid", schemas.BID_TABLE, self.commits)
        self.auctions = ChangeLog(spark, f"{self.root}/auction", schemas.AUCTION_TABLE, self.commits)
        self.joined = ChangeLog(spark, f"{self.root}/delta_join_sink", schemas.DELTA_JOIN_SINK, self.commits)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        return cut(df, f"{self.root}/_work/{name}")

    def process(self, batch: DataFrame, b: int) -> None:
        batch = batch.persist()
        try:
            bid_delta = self._keep("bid_delta", keyed.latest_by_key(
                ev.route(batch, ev.BID), ["auction", "bidder"], ["event_seq"],
                ["event_seq", *schemas.BID.fieldNames()],
            ))
            auction_delta = self._keep("auction_delta", keyed.latest_by_key(
                ev.route(batch, ev.AUCTION), ["id"], ["event_seq"], ["event_seq", *schemas.AUCTION.fieldNames()],
            ))
            self.bids.write_batch(self.bids.upserts(bid_delta, F.col("event_seq")), b)
            self.auctions.write_batch(self.auctions.upserts(auction_delta, F.col("event_seq")), b)
            # Only these rows can meet a change: the auctions named by changed bids
            # or changed themselves, and the bids that changed or bid on a changed auction.
            ids = bid_delta.select(F.col("auction").alias("id")).unionByName(auction_delta.select("id")).distinct()
            auctions_now = self._keep("auctions_now", self.auctions.current_of(ids, b))
            on_changed = self.bids.changes_upto(b).join(
                auction_delta.select(F.col("id").alias("auction")), "auction", "left_semi"
            ).select("auction", "bidder")
            bid_keys = bid_delta.select("auction", "bidder").unionByName(on_changed).distinct()
            bids_now = self._keep("bids_now", self.bids.current_of(bid_keys, b))
            touched = delta_join(
                bids_now, auctions_now, bid_delta, auction_delta, ["auction", "bidder"], "auction", "id",
                lambda left, right: bids_with_auctions(left, right),
            )
            # The two probe terms can meet at the same key with the same row.
            rows = touched.dropDuplicates(["auction", "bidder"])
            self.joined.write_batch(self.joined.upserts(rows, F.lit(b)), b)
            self.commits.mark(b)
            compact_regularly([self.bids, self.auctions, self.joined], b, self.compact_every)
        finally:
            batch.unpersist()

    def publish(self, store: KeyedStore) -> DataFrame:
        """Write the current bids, auctions and joined rows as keyed tables, bucketed as declared; return the last."""
        for log in (self.bids, self.auctions):
            store.write(log.current(), log.spec)
        return store.write(self.joined.current(), self.joined.spec)

    def start(self, events: DataFrame, checkpoint: str, trigger: dict | None = None,
              name: str = "auction_delta_join") -> StreamingQuery:
        return (
            events.writeStream.queryName(name).option("checkpointLocation", checkpoint)
            .foreachBatch(self.process).trigger(**(trigger or {"processingTime": "5 seconds"})).start()
        )


class RegularJoinStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/regular_join_sink"
        self.commits = Commits(spark, self.root)
        self.log_schema = T.StructType(
            list(schemas.JOINED_BID.fields)
            + [T.StructField("bid_seq", T.LongType()), T.StructField("auction_seq", T.LongType())]
        )

    def joined_stream(self, events: DataFrame) -> DataFrame:
        """Stream-stream inner join of the routed bids and auctions, no time bound."""
        bids = ev.route(events, ev.BID).select(
            F.col("event_seq").alias("bid_seq"), "auction", "bidder", "price", "channel", "url",
            F.col("dateTime").alias("bid_dateTime"), F.col("extra").alias("bid_extra"),
        )
        auctions = ev.route(events, ev.AUCTION).select(
            F.col("event_seq").alias("auction_seq"), F.col("id").alias("_auction_id"), "itemName",
            "description", "initialBid", "reserve", F.col("dateTime").alias("auction_dateTime"),
            "expires", "seller", "category", F.col("extra").alias("auction_extra"),
        )
        return bids.join(auctions, bids["auction"] == auctions["_auction_id"], "inner").drop("_auction_id")

    def _latest(self, rows: DataFrame) -> DataFrame:
        """Per (auction, bidder), the pair of the latest bid and the latest auction version."""
        return keyed.latest_by_key(
            rows, ["auction", "bidder"], ["bid_seq", "auction_seq"], self.log_schema.fieldNames()
        )

    def process(self, batch: DataFrame, b: int) -> None:
        latest = self._latest(batch).select(*self.log_schema.fieldNames())
        latest.write.mode("overwrite").parquet(f"{self.log_path}/batch={b}")
        self.commits.mark(b)

    def publish(self, store: KeyedStore) -> DataFrame:
        """Write the current joined rows as the keyed regular joined table."""
        return store.write(self.current(), schemas.REGULAR_JOIN_SINK)

    def current(self) -> DataFrame:
        """The joined table as of the last completed batch."""
        schema = T.StructType(self.log_schema.fields + [T.StructField("batch", T.LongType())])
        try:
            log = self.spark.read.schema(schema).option("basePath", self.log_path).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], schemas.JOINED_BID)
        done = F.col("batch") <= F.lit(self.commits.last())  # NULL, and so no row, before the first one
        return self._latest(log.where(done).drop("batch")).select(*JOINED_COLUMNS)

    def start(self, events: DataFrame, checkpoint: str, trigger: dict | None = None,
              name: str = "auction_regular_join") -> StreamingQuery:
        return (
            self.joined_stream(events).writeStream.queryName(name).option("checkpointLocation", checkpoint)
            .foreachBatch(self.process).trigger(**(trigger or {"processingTime": "5 seconds"})).start()
        )
