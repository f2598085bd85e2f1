"""Parameterised jobs: their laws and parameters."""

from datetime import datetime

from pyspark.sql import functions as F

from tidemark.plans import power
from tidemark.sources.jdbc import merge_statement
from tidemark.sources.tables import read_feed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_compaction_equals_full_fold_for_any_cutoff(spark, sf0001):
    expected = _rows(power.ods_reading_ingest(spark, sf0001))
    for cutoff in (datetime(2023, 1, 1), datetime(2024, 1, 10), datetime(2024, 3, 1)):
        assert _rows(power.reading_compaction(spark, sf0001, cutoff=cutoff)) == expected


def test_restrict_mode_refuses_while_readings_reference_users(spark, sf0001):
    all_readings = power.ods_reading_ingest(spark, sf0001).count()
    assert power.user_delete_cascade(spark, sf0001, ids=[1000000], mode="restrict").count() == all_readings
    cascaded = power.user_delete_cascade(spark, sf0001, ids=[1000000])
    assert cascaded.where(F.col("user_id") == 1000000).count() == 0
    unused = power.user_delete_cascade(spark, sf0001, ids=[-5], mode="restrict")
    assert unused.count() == all_readings


def test_touch_update_changes_only_listed_users(spark, sf0001):
    now = datetime(2030, 1, 1)
    touched = power.user_touch_update(spark, sf0001, ids=[1000000, 1000000, -1], now=now)
    assert touched.where(F.col("update_time") == F.lit(now)).count() == 1
    assert touched.count() == power.ods_user_ingest(spark, sf0001).count()


def test_insert_defaults_fill_only_omitted_columns(spark, sf0001):
    now = datetime(2030, 1, 1)
    feed = read_feed(spark, sf0001, "user_changes").where("op = 'I'")
    out = power.user_insert_defaults(spark, sf0001, omitted=["update_time", "phone"], now=now).collect()
    assert len(out) == feed.select("user_id").distinct().count()
    assert all(r.update_time == now and r.phone is None for r in out)
    latest = {r.user_id: r.create_time for r in feed.orderBy("change_seq").collect()}
    assert {r.user_id: r.create_time for r in out} == latest


def test_bills_hold_every_priced_reading_of_known_users_once(spark, sf0001):
    bills = power.monthly_power_bills(spark, sf0001)
    known = power.ods_user_ingest(spark, sf0001).select("user_id")
    dated = power.ods_reading_ingest(spark, sf0001).where("consumption_date IS NOT NULL").select("consumption_id")
    priced = power.reading_tariff_pricing(spark, sf0001).join(known, "user_id").join(dated, "consumption_id")
    expected = priced.agg(F.count("*"), F.sum("priced_cost")).first()
    assert tuple(bills.agg(F.sum("readings"), F.sum("billed_cost")).first()) == tuple(expected)
    assert bills.count() == bills.select("user_id", "month").distinct().count()


def test_layers_reconcile(spark, sf0001):
    days = power.layer_reconciliation(spark, sf0001).collect()
    assert any(r.day is None for r in days) and len(days) > 20
    for r in days:
        assert r.raw_consumption == r.detail_consumption
        assert r.stats_consumption == r.dashboard_consumption
        assert r.lost_consumption == r.raw_consumption - r.dashboard_consumption
        assert r.day is None or r.ranking_consumption == r.raw_consumption


def test_id_assignment_is_consecutive_above_the_maximum(spark, sf0001):
    ids = sorted(r.new_id for r in power.reading_id_assignment(spark, sf0001).collect())
    assert ids == list(range(ids[0], ids[0] + len(ids)))


def test_merge_statement_updates_all_but_the_key():
    assert "ON CONFLICT (k) DO UPDATE SET v = EXCLUDED.v" in merge_statement("t", "s", ["k", "v"], ["k"])


def test_quarantine_keeps_whole_rows_and_passes_valid_rows_unchanged(spark, odd):
    from tidemark.operators.quality import split_quality
    from tidemark.plans import analytics

    changes = read_feed(spark, odd, "meter_readings").distinct()
    valid, bad = split_quality(changes)
    assert valid.count() + bad.count() == changes.count()
    assert valid.columns == changes.columns and "ingest_time" in bad.columns
    listed = analytics.reading_quality_quarantine(spark, odd)
    assert listed.count() == bad.count()


def test_event_quarantine_reasons_cover_every_unusable_event(spark, odd):
    from tidemark.plans import auction

    events = read_feed(spark, odd, "auction_events")
    reasons = {r.reason for r in auction.event_stream_validation(spark, odd).collect()}
    assert reasons <= {"unknown_tag", "missing_payload", "null_key"}
    routed = events.where(F.col("event_type").isin(0, 1, 2)).count()
    unknown = events.count() - routed
    assert auction.event_stream_validation(spark, odd).where(F.col("reason") == "unknown_tag").count() == unknown
