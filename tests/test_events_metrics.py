"""Event routing and validation, pipeline metrics, on hand-made rows."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import events as ev
from tidemark.operators import metrics


def events(spark):
    t = datetime(2024, 1, 1)
    person = (1, "p", "e", "c", "city", "st", t, None)
    auction = (10, "item", None, 1, 2, t + timedelta(seconds=1), t, 3, 4, "x" * 5000)
    bid = (10, 7, 100, None, "u", t + timedelta(seconds=2), None)
    rows = [
        (1, 0, person, None, None), (2, 1, None, auction, None), (3, 2, None, None, bid),
        (4, 3, None, None, bid), (5, None, None, None, bid), (6, 1, None, None, None),
        (7, 2, None, None, (None, 7, 1, None, None, t, None)),
    ]
    return spark.createDataFrame(rows, schemas.AUCTION_EVENTS)


def test_routes_take_only_their_tag_with_keys(spark):
    df = events(spark)
    assert [r.event_seq for r in ev.route(df, ev.AUCTION).collect()] == [2]
    assert [r.event_seq for r in ev.route(df, ev.BID).collect()] == [3]


def test_event_time_follows_the_tag_and_falls_back_to_bid(spark):
    times = {r.event_seq: r.dateTime for r in ev.with_event_time(events(spark)).collect()}
    t = datetime(2024, 1, 1)
    assert times[1] == t and times[2] == t + timedelta(seconds=1) and times[4] == t + timedelta(seconds=2)


def test_invalid_events_get_the_first_reason(spark):
    got = {r.event_seq: r.reason for r in ev.invalid_events(events(spark)).collect()}
    assert got == {4: "unknown_tag", 5: "unknown_tag", 6: "missing_payload", 7: "null_key"}


def test_throughput_first_sample_zero_and_null_counts(spark):
    t = datetime(2024, 1, 1)
    s = spark.createDataFrame(
        [(1, t, 10), (1, t + timedelta(seconds=5), 20), (1, t + timedelta(seconds=11), None),
         (1, t + timedelta(seconds=15), 40), (2, t, None)],
        "run_id BIGINT, sample_time TIMESTAMP_NTZ, source_count BIGINT",
    )
    got = [(r.run_id, r.tps) for r in metrics.throughput(s, "run_id", "sample_time", "source_count", 5.0)
           .orderBy("run_id", "sample_time").collect()]
    assert got == [(1, 0.0), (1, 2.0), (1, None), (1, None), (2, 0.0)]


def test_latency_bands_at_their_edges(spark):
    df = spark.createDataFrame([(9.99,), (10.0,), (50.0,), (99.9,), (100.0,)], "m DOUBLE")
    got = [r[0] for r in df.select(metrics.latency_rating(F.col("m"))).collect()]
    assert got == ["优秀", "良好", "一般", "一般", "需优化"]


def test_latency_report_has_all_row(spark):
    df = spark.createDataFrame([("READ", 1.0), ("READ", 3.0), ("E2E", 5000.0)], "op STRING, latency_ms DOUBLE")
    got = {r.op: (r.ops, r.avg_ms, r.rating) for r in metrics.latency_report(df).collect()}
    assert got["READ"] == (2, 2.0, None) and got["ALL"][0] == 3 and got["ALL"][2] == "需优化"


def test_freshness_lag_empty_sink_is_null_and_negative_allowed(spark):
    src = spark.createDataFrame([(datetime(2024, 1, 2, 0, 0, 10),)], "ts TIMESTAMP_NTZ")
    empty = spark.createDataFrame([], "d DATE, u TIMESTAMP_NTZ")
    row = metrics.freshness_lag(src, "ts", empty, "d", "u").first()
    assert row.sink_time is None and row.lag_seconds is None
    sink = spark.createDataFrame([(datetime(2024, 1, 2).date(), datetime(2024, 1, 2, 0, 0, 9, 500000))], "d DATE, u TIMESTAMP_NTZ")
    assert metrics.freshness_lag(src, "ts", sink, "d", "u").first().lag_seconds == -0.5
