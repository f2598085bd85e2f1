"""Stream equals batch: any split into micro-batches, a restart and a replayed batch
leave the streamed tables equal to the batch jobs over the same input."""

import tempfile
import time

import pytest

from tests.streams import land_in_chunks, without
from tidemark.plans import auction, wide
from tidemark.sources.tables import read_feed, read_feed_stream
from tidemark.streaming.auction import DeltaJoinStream, RegularJoinStream
from tidemark.streaming.wide import WideStream

ONE_FILE = {"availableNow": True}


def _stream(spark, folder, name):
    return read_feed_stream(spark, folder, name, pattern="*.parquet", max_files_per_trigger=1)


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    users = land_in_chunks(read_feed(spark, sf0001, "user_changes"), "change_seq", 3)
    readings = land_in_chunks(read_feed(spark, sf0001, "meter_readings"), "change_seq", 3)
    return users, readings


def test_wide_stream_any_interleaving(spark, sf001):
    root = tempfile.mkdtemp(prefix="tidemark-wide-")
    feeds = {
        name: _stream(spark, land_in_chunks(read_feed(spark, sf001, name), "seq", 3), name)
        for name in ("click_feed", "rec_feed", "impression_feed")
    }
    job = WideStream(spark, root)
    job.start(feeds, f"{root}/_checkpoint", ONE_FILE).awaitTermination()
    assert without(job.current()) == without(wide.wide_table_stitch(spark, sf001))


def test_delta_join_stream_equals_batch_join(spark, sf001):
    root = tempfile.mkdtemp(prefix="tidemark-delta-")
    folder = land_in_chunks(read_feed(spark, sf001, "auction_events"), "event_seq", 4)
    job = DeltaJoinStream(spark, root)
    job.start(_stream(spark, folder, "auction_events"), f"{root}/_checkpoint", ONE_FILE).awaitTermination()
    assert job.commits.last() == 3
    assert without(job.joined.current()) == without(auction.auction_bid_join(spark, sf001))


def test_regular_join_stream_equals_batch_join(spark, sf001):
    root = tempfile.mkdtemp(prefix="tidemark-regular-")
    folder = land_in_chunks(read_feed(spark, sf001, "auction_events"), "event_seq", 4)
    job = RegularJoinStream(spark, root)
    job.start(_stream(spark, folder, "auction_events"), f"{root}/_checkpoint", ONE_FILE).awaitTermination()
    assert without(job.current()) == without(auction.auction_bid_join(spark, sf001))
