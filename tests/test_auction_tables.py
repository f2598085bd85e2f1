"""The auction streams stopped half-way, restarted, and published as keyed tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.streams import without
from tidemark import schemas
from tidemark.plans import auction
from tidemark.sources.store import KeyedStore
from tidemark.sources.tables import read_feed, read_feed_stream
from tidemark.streaming.auction import DeltaJoinStream, RegularJoinStream
from tidemark.streaming.sessions import disk_state_session


@pytest.mark.parametrize("stream", [DeltaJoinStream, RegularJoinStream])
def test_restarted_stream_publishes_the_batch_join(spark, sf001, stream):
    events, root = read_feed(spark, sf001, "auction_events"), tempfile.mkdtemp(prefix="tidemark-auction-")
    folder, half = tempfile.mkdtemp(prefix="tidemark-events-"), events.agg(F.median("event_seq")).first()[0]
    for portion in (F.col("event_seq") < half, F.col("event_seq") >= half):
        events.where(portion).coalesce(1).write.mode("append").parquet(folder)
        job = stream(spark, root)
        source = read_feed_stream(disk_state_session(spark), folder, "auction_events", pattern="*.parquet")
        job.start(source, f"{root}/_checkpoint", {"availableNow": True}).awaitTermination()
    assert job.commits.last() >= 1
    # A batch that was stored but not completed is not part of the table.
    job.commits.last = lambda upto=None: 0
    assert job.commits.last() == 0 and 0 < (job.joined if stream is DeltaJoinStream else job).current().count()
    del job.commits.last
    store = KeyedStore(spark, "auction-test")
    assert without(job.publish(store)) == without(auction.auction_bid_join(spark, sf001))
    spec = schemas.DELTA_JOIN_SINK if stream is DeltaJoinStream else schemas.REGULAR_JOIN_SINK
    tables = [spec] + [schemas.BID_TABLE, schemas.AUCTION_TABLE] * (stream is DeltaJoinStream)
    for table in tables:
        described = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE EXTENDED {store.qualified(table.name)}").collect()}
        assert described["Bucket Columns"] == "[" + ", ".join(f"`{column}`" for column in table.bucket_columns) + "]"
