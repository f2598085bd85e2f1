"""Batch jobs of the auction workload: keyed bid and auction tables and their join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.config import DEFAULT_AUCTION_ID
from tidemark.operators import events as ev
from tidemark.operators import keyed
from tidemark.operators.joins import bids_with_auctions, unmatched
from tidemark.sources.store import KeyedStore
from tidemark.sources.tables import read_feed


def auction_rows(events: DataFrame) -> DataFrame:
    """The auction table: latest announcement (largest ``event_seq``) per auction id."""
    routed = ev.route(events, ev.AUCTION)
    return keyed.latest_by_key(routed, ["id"], ["event_seq"], schemas.AUCTION.fieldNames())


def bid_rows(events: DataFrame) -> DataFrame:
    """The bid table: a bidder's latest bid (largest ``event_seq``) per auction."""
    routed = ev.route(events, ev.BID)
    return keyed.latest_by_key(routed, ["auction", "bidder"], ["event_seq"], schemas.BID.fieldNames())


class AuctionTables:
    """Keyed bid and auction tables built from the event feed and stored once."""

    def __init__(self, spark: SparkSession, data_dir: str, store: KeyedStore | None = None):
        self.spark = spark
        self.events = read_feed(spark, data_dir, "auction_events")
        self.store = store or KeyedStore(spark, "auction")
        self._built: dict[str, DataFrame] = {}

    def _layer(self, spec, build) -> DataFrame:
        if spec.name not in self._built:
            self._built[spec.name] = self.store.write(build(), spec)
        return self._built[spec.name]

    def auctions(self) -> DataFrame:
        return self._layer(schemas.AUCTION_TABLE, lambda: auction_rows(self.events))

    def bids(self) -> DataFrame:
        return self._layer(schemas.BID_TABLE, lambda: bid_rows(self.events))

    def joined(self) -> DataFrame:
        return self._layer(
            schemas.DELTA_JOIN_SINK, lambda: bids_with_auctions(self.bids(), self.auctions())
        )


def auction_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed auction table from the tagged stream; deletes are ignored."""
    return AuctionTables(spark, data_dir).auctions()


def bid_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed bid table, bucketed by auction; a later bid replaces the earlier one."""
    return AuctionTables(spark, data_dir).bids()


def auction_bid_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current bid with its current auction: the keyed 16-column joined table."""
    return AuctionTables(spark, data_dir).joined()


def auction_bids_lookup(spark: SparkSession, data_dir: str, auction_id: int = DEFAULT_AUCTION_ID) -> DataFrame:
    """Joined bids of one auction, reading one bucket of each table."""
    tables = AuctionTables(spark, data_dir)
    tables.bids(), tables.auctions()
    bids = tables.store.lookup(schemas.BID_TABLE.name, schemas.BID_TABLE, auction=auction_id)
    auctions = tables.store.lookup(schemas.AUCTION_TABLE.name, schemas.AUCTION_TABLE, id=auction_id)
    return bids_with_auctions(bids, auctions, share=None)


def bid_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bids whose auction never appeared."""
    tables = AuctionTables(spark, data_dir)
    missing = unmatched(tables.bids(), tables.auctions(), "auction", "id")
    return missing.select("auction", "bidder", "price", "dateTime")


def event_stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events the routes cannot use, with the reason; the whole rows go to a quarantine table."""
    events = read_feed(spark, data_dir, "auction_events")
    store = KeyedStore(spark, "event_quarantine")
    quarantined = store.write_plain(ev.invalid_events(events), "quarantine")
    return quarantined.select("event_seq", "event_type", "reason")


def auction_bid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per auction with current bids: bid count, top price and its bidder, reserve met.

    The top bid is the highest price, ties to the smallest bidder.  One
    aggregate over the joined table; a heavily bid auction is reduced per task
    before the shuffle.
    """
    joined = AuctionTables(spark, data_dir).joined()
    top = F.struct(F.col("price"), (-F.col("bidder")).alias("neg_bidder"), F.col("bidder"))
    per_auction = joined.groupBy("auction").agg(
        F.count(F.lit(1)).alias("bids"),
        F.max(top).alias("_top"),
        # Every joined row of an auction carries the same auction columns.
        F.max("itemName").alias("itemName"),
        F.max("reserve").alias("reserve"),
    )
    return per_auction.select(
        "auction", "itemName", "bids", F.col("_top.price").alias("top_price"),
        F.col("_top.bidder").alias("top_bidder"), "reserve",
        (F.col("_top.price") >= F.col("reserve")).alias("reserve_met"),
    )
