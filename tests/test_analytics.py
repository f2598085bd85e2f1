"""Approximate statistics within their error bounds, the forecast against a brute-force version."""

from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tidemark.operators.forecast import seasonal_forecast
from tidemark.plans import analytics, power


def test_approx_distinct_users_within_bounds(spark, sf001):
    approx = {(r.region_id, r.day): r.approx_users for r in analytics.approx_region_daily_users(spark, sf001).collect()}
    detail = power.dwd_detail_build(spark, sf001).where(F.col("consumption_date").isNotNull())
    exact = {(r.region_id, r.day): r.n for r in detail.groupBy("region_id", F.to_date("consumption_date").alias("day"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[k] - e) <= 0.05 * e for k, e in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[k] - e) <= 0.15 * e + 1 for k, e in exact.items())


def test_approx_quantiles_rank_condition(spark, sf001):
    got = analytics.approx_consumption_quantiles(spark, sf001).collect()
    detail = power.dwd_detail_build(spark, sf001).where(
        F.col("consumption_date").isNotNull() & F.col("consumption_amount").isNotNull()
    ).select("region_id", F.to_date("consumption_date").alias("day"), "consumption_amount").toPandas()
    groups = {k: sorted(g["consumption_amount"]) for k, g in detail.groupby(["region_id", "day"])}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.region_id, r.day)]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_approx_bidders_within_bounds(spark, sf001):
    approx = {r.day: r.approx_bidders for r in analytics.approx_distinct_bidders_daily(spark, sf001).collect()}
    ev = spark.read.parquet(f"{sf001}/auction_events.parquet")
    exact = {r.day: r.n for r in ev.where((F.col("event_type") == 2) & F.col("bid.bidder").isNotNull() & F.col("bid.dateTime").isNotNull())
             .groupBy(F.to_date("bid.dateTime").alias("day")).agg(F.count_distinct("bid.bidder").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - e) <= 0.15 * e + 1 for d, e in exact.items())


def test_forecast_matches_brute_force(spark):
    start = datetime(2024, 1, 1)
    rows = [(r, start + timedelta(days=d, hours=h), Decimal(r * 10 + d + h))
            for r in (1, 2) for d in range(10) for h in (0, 5, 23) if not (r == 2 and h == 5 and d > 6)]
    hourly = spark.createDataFrame(
        [(r, t.date(), t.hour, a) for r, t, a in rows], "region_id INT, day DATE, hour INT, consumption DECIMAL(38,2)"
    )
    got = {(r.region_id, r.hour): r.forecast_consumption for r in seasonal_forecast(hourly, 3).collect()}
    frame = pd.DataFrame([(r, t.date(), t.hour, float(a)) for r, t, a in rows], columns=["region", "day", "hour", "amount"])
    last = frame["day"].max()
    frame["weight"] = [0.5 ** ((last - day).days / 3) for day in frame["day"]]
    total = sum(0.5 ** (back / 3) for back in range(10))
    assert len(got) == 2 * 24
    for (region, hour), value in got.items():
        own = frame[(frame.region == region) & (frame.hour == hour)]
        expected = (own["amount"] * own["weight"]).sum() / total
        assert abs(float(value) - round(expected, 2)) < 0.006
