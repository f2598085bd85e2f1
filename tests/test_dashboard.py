"""The dashboard and the jobs that read it, against rows worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tidemark import schemas
from tidemark.functions.columns import tariff_rate
from tidemark.plans import power
from tidemark.plans.warehouse import PowerWarehouse, stored_warehouse

DAY = datetime(2024, 1, 15)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Feeds made up for the test: two users in region 1, a tie in region 2, a reading of an unknown user."""
    folder = str(tmp_path_factory.mktemp("landed"))
    users = [(i, f"user {i}", "工业", region, f"region {region}", None, None, DAY, DAY) for i, region in ((1, 1), (2, 1), (3, 2), (4, 1))]
    moved = (1, "U", DAY, 4, "user 4", "工业", 2, "region 2", None, None, DAY, DAY)
    readings = [(1, 1, "10.00", 8), (2, 1, "5.00", 9), (3, 2, "20.00", 9), (4, 4, "7.00", 3), (5, 3, "7.00", 4), (6, 99, "1.00", 0)]
    rows = [(i, "I", i, user, Decimal(amount), Decimal("1.00"), DAY.replace(hour=hour), None, None, None, DAY)
            for i, user, amount, hour in readings]
    spark.createDataFrame(users, schemas.POWER_USERS).write.parquet(f"{folder}/power_users.parquet")
    spark.createDataFrame([moved], schemas.USER_CHANGES).write.parquet(f"{folder}/user_changes.parquet")
    spark.createDataFrame(rows, schemas.METER_READINGS).write.parquet(f"{folder}/meter_readings.parquet")
    return folder


@pytest.fixture(scope="module")
def busy(spark, landed, tmp_path_factory):
    """Feeds made up for the test: 24,000 readings of the users above, two in each window, some of unknown users."""
    folder = str(tmp_path_factory.mktemp("busy"))
    for name in ("power_users", "user_changes"):
        spark.read.parquet(f"{landed}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    made = {
        "change_seq": "id", "op": "'I'", "consumption_id": "id", "user_id": "nullif(id % 6, 5)",
        "consumption_amount": "id % 91", "consumption_cost": "id % 17", "ingest_time": "timestamp_seconds(id)",
        "consumption_date": "timestamp_seconds(1705000000 + 5 * (id DIV 2))",
    }
    columns = [f"CAST({made.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.METER_READINGS]
    spark.range(24_000).selectExpr(*columns).write.parquet(f"{folder}/meter_readings.parquet")
    return folder


def test_summaries_of_small_windows_meet_without_a_shuffle(spark, busy):
    wh = stored_warehouse(spark, busy)
    rows, computed = wh.dashboard(), PowerWarehouse(spark, busy).dashboard()
    assert rows.count() == computed.count() > 12_000
    assert rows.exceptAll(computed).isEmpty()
    both = wh.region_stats().join(wh.user_ranking().hint("merge"), ["region_id", "stat_date"])
    assert "Exchange" not in both._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    power.layer_reconciliation,
])
def test_tables_that_are_read_as_a_whole_have_no_buckets(spark, landed, job):
    before = {database.name for database in spark.catalog.listDatabases()}
    job(spark, landed).count()
    new = [database.name for database in spark.catalog.listDatabases() if database.name not in before]
    tables = [(table.name, name) for name in new for table in spark.catalog.listTables(name)]
    whole = {table for table, name in tables if not any(c.isBucket for c in spark.catalog.listColumns(table, name))}
    assert schemas.DWD_DETAIL.name in whole
    assert whole <= {schemas.DWD_DETAIL.name, schemas.SERVING.name}
    assert all(table in whole for table, _ in tables if table == schemas.SERVING.name)


def test_daily_dashboard(spark, landed):
    rows = {row.region_id: row for row in power.power_dashboard_daily(spark, landed).collect()}
    assert set(rows) == {0, 1, 2}
    one = rows[1]
    assert (one.stat_date, one.total_consumption, one.total_cost, one.user_count) == (DAY, 35, 3, 2)
    assert (one.avg_consumption, one.peak_hour, one.peak_consumption) == (Decimal("11.67"), 9, 20)
    assert (one.top_user_id, one.top_user_name, one.top_user_consumption) == (2, "user 2", 20)
    tie = rows[2]  # equal totals: the smaller user id and the earlier hour win
    assert (tie.total_consumption, tie.top_user_id, tie.peak_hour) == (14, 3, 3)
    assert rows[0].top_user_id == 99


def test_day_filter_keeps_the_day_and_regions(spark, landed):
    assert {row.region_id for row in power.dashboard_day_filter(spark, landed).collect()} == {1, 2}


def test_tariff_ignores_any_white_space_around_the_class(spark):
    rows = spark.createDataFrame([("\t工业",), ("　工业 ",), ("工业",)], "usage STRING")
    assert rows.select(tariff_rate("usage").alias("rate")).distinct().count() == 1


def _log_rows(spark, log, user_ids, seq):
    values = [{"region_id": 1, "stat_date": DAY, "user_id": u, "_op": "U", "_seq": seq} for u in user_ids]
    return spark.createDataFrame([tuple(v.get(name) for name in log.change_schema.names) for v in values], log.change_schema)
