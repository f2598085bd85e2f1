"""Joins, the keyed store and the shape of the physical plans."""

from datetime import datetime

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.joins import delta_join, enrich, join_unique, unmatched, user_defaults, bids_with_auctions
from tidemark.plans import power
from tidemark.plans.warehouse import PowerWarehouse, stored_warehouse
from tidemark.sources.store import KeyedStore


def test_hot_key_split_join_equals_plain_join(spark):
    fact = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50).alias("k"), F.col("id").alias("v")
    )
    dim = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    for how in ("inner", "left"):
        split = join_unique(fact, dim, "k", "k", how).orderBy("v").collect()
        plain = fact.join(dim, "k", how).select("k", "v", "w").orderBy("v").collect()
        assert split == plain


def test_rows_with_a_null_key_skip_the_join(spark):
    fact = spark.range(300).select(F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("k"), F.col("id").alias("v"))
    dim = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    joined = join_unique(fact, dim, "k", "k", "left", share=0.5)
    assert joined.orderBy("v").collect() == fact.join(dim, "k", "left").select("k", "v", "w").orderBy("v").collect()
    # One branch of the union holds the rows without a key and no join.
    branches = joined._jdf.queryExecution().optimizedPlan().children()
    plans = [branches.apply(i).toString() for i in range(branches.size())]
    assert sorted("Join" in plan for plan in plans) == [False, True]


def test_unmatched_equals_anti_join(spark):
    fact = spark.range(300).select(F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("k"), F.col("id").alias("v"))
    dim = spark.range(40).select(F.col("id").alias("n"), (F.col("id") * 10).alias("v"))
    expected = fact.join(dim.select(F.col("n").alias("k")), "k", "left_anti").orderBy("v").collect()
    assert unmatched(fact, dim, "k", "n").orderBy("v").collect() == expected


def test_enrich_keeps_unmatched_and_null_keys(spark):
    fact = spark.createDataFrame([(1, 1), (2, None), (3, 99)], "consumption_id BIGINT, user_id BIGINT")
    dim = spark.createDataFrame([(1, None, 5, "r", "工业")], "user_id BIGINT, user_name STRING, region_id INT, region_name STRING, usage_type STRING")
    got = {r.consumption_id: (r.user_name, r.region_id) for r in enrich(fact, dim, "user_id", user_defaults()).collect()}
    assert got == {1: ("未知用户", 5), 2: ("未知用户", 0), 3: ("未知用户", 0)}


def _bid(a, b, p):
    return (a, b, p, None, None, datetime(2024, 1, 1), None)


def _auction(i, name):
    return (i, name, None, 1, 1, datetime(2024, 1, 1), None, 1, 1, None)


def test_delta_join_covers_both_sides_changes(spark):
    bids_before = [_bid(1, 1, 10), _bid(2, 1, 5)]        # bid 2 waits for its auction
    auctions_before = [_auction(1, "one")]
    bid_delta = [_bid(1, 1, 11), _bid(3, 1, 1)]          # replacing bid; bid with no auction
    auction_delta = [_auction(2, "two"), _auction(1, "one again")]  # late auction; re-announced
    bids_now = spark.createDataFrame([bid_delta[0], bids_before[1], bid_delta[1]], schemas.BID)
    auctions_now = spark.createDataFrame([auction_delta[1], auction_delta[0]], schemas.AUCTION)
    touched = delta_join(
        bids_now, auctions_now, spark.createDataFrame(bid_delta, schemas.BID),
        spark.createDataFrame(auction_delta, schemas.AUCTION), ["auction", "bidder"], "auction", "id",
        lambda l, r: bids_with_auctions(l, r),
    ).dropDuplicates(["auction", "bidder"])
    got = sorted((r.auction, r.price, r.itemName) for r in touched.collect())
    assert got == [(1, 11, "one again"), (2, 5, "two")]


def test_store_write_is_bucketed_and_lookup_reads_one_bucket(spark, sf001):
    wh = stored_warehouse(spark, sf001)
    wh.ods_users()
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        plan = wh.store.pruned(schemas.ODS_USER.name, user_id=1000000)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "SelectedBucketsCount: 1 out of" in plan
    assert wh.store.lookup(schemas.ODS_USER.name, schemas.ODS_USER, user_id=1000000).count() == 1
    assert spark.conf.get(setting) == before


def test_dashboard_plan_has_no_python_or_cartesian_steps(spark, sf001):
    wh = stored_warehouse(spark, sf001)
    for df in (power.region_window_stats(spark, sf001), wh.dashboard(), power.reading_tariff_pricing(spark, sf001)):
        text = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text


def test_parquet_scans_prune_columns(spark, sf001):
    df = power.meter_reading_mismatch(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "remark" not in text.split("ReadSchema:")[-1]


def test_auction_lookup_returns_only_that_auction(spark, sf001):
    from tidemark.plans import auction

    df = auction.auction_bids_lookup(spark, sf001, auction_id=10000000000)
    assert df.count() > 0
    assert df.where(F.col("auction") != 10000000000).count() == 0


def _databases(spark):
    return {d.name for d in spark.catalog.listDatabases()}


def test_reports_write_no_table(spark, sf0001):
    before = _databases(spark)
    assert power.newest_readings(spark, sf0001).count() == 10
    assert power.region_active_users(spark, sf0001).count() > 0
    assert _databases(spark) == before


def test_later_job_reads_the_stored_layer(spark, sf0001):
    first = stored_warehouse(spark, sf0001)
    rows = first.ods_readings().count()
    later = PowerWarehouse(spark, "no such folder", store=KeyedStore(spark, database=first.store.database))
    assert later.ods_readings().count() == rows


def test_several_tasks_write_a_hot_bucket(spark):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(200000, numPartitions=8).select(
        F.lit(7).cast("bigint").alias("auction"), F.col("id").alias("bidder"), F.xxhash64("id").alias("price"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.BID.fields[3:]],
    )
    before = spark.conf.get(setting)
    spark.conf.set(setting, "256k")
    try:
        written = KeyedStore(spark, "hot").write(rows, schemas.BID_TABLE)
    finally:
        spark.conf.set(setting, before)
    assert written.count() == 200000
    assert len(written.inputFiles()) > 1


def test_folded_rows_are_written_without_another_shuffle(spark, tmp_path):
    folded = spark.range(1000).selectExpr("id % 50 AS user_id", "id").groupBy("user_id").agg(F.max("id").alias("newest"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert schemas.ODS_USER.even_buckets and schemas.SERVING.even_buckets and not schemas.DWS_REGION.even_buckets
    plan = folded.repartition(n, "user_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
