"""Window statistics, rankings, peak hours and dashboard rows on hand-made detail rows."""

from datetime import datetime
from decimal import Decimal


from tidemark.functions.columns import dashboard_id, narrow_decimal, tariff_rate
from tidemark.operators import windows
from tidemark.plans.warehouse import dashboard_rows

DETAIL = (
    "consumption_id BIGINT, user_id BIGINT, user_name STRING, consumption_amount DECIMAL(10,2), "
    "consumption_cost DECIMAL(10,2), consumption_date TIMESTAMP_NTZ, region_id INT, region_name STRING, "
    "usage_type STRING, etl_time TIMESTAMP_NTZ"
)


def detail(spark, rows):
    full = [(i, u, n, Decimal(a) if a is not None else None, Decimal(a) if a is not None else None, t, r, rn, "工业", None)
            for i, (u, n, a, t, r, rn) in enumerate(rows)]
    return spark.createDataFrame(full, DETAIL)


def test_window_boundaries_null_times_and_exact_rounding(spark):
    d = detail(spark, [
        (1, "a", "0.01", datetime(2024, 1, 1, 0, 0, 0), 1, "r"),
        (2, "b", "0.02", datetime(2024, 1, 1, 0, 0, 4, 999000), 1, "r"),
        (3, "c", "5.00", datetime(2024, 1, 1, 0, 0, 5), 1, "r"),
        (4, "d", "9.00", None, 1, "r"),
        (None, "x", None, datetime(2024, 1, 1, 0, 0, 6), 1, "r"),
    ])
    stats = {r.stat_date: r for r in windows.region_stats(d, "5 seconds").collect()}
    first = stats[datetime(2024, 1, 1, 0, 0, 0)]
    assert first.avg_consumption == Decimal("0.02")
    assert first.user_count == 2 and first.total_consumption == Decimal("0.03")
    second = stats[datetime(2024, 1, 1, 0, 0, 5)]
    assert second.user_count == 1 and second.avg_consumption == Decimal("5.00")
    assert len(stats) == 2
    active = {r.stat_date: r.total_count for r in windows.active_users(d, "5 seconds").collect()}
    assert active[datetime(2024, 1, 1, 0, 0, 5)] == 2


def test_all_null_amounts_give_null_sums_and_average(spark):
    d = detail(spark, [(1, "a", None, datetime(2024, 1, 1, 0, 0, 1), 1, "r")])
    row = windows.region_stats(d, "5 seconds").first()
    assert row.total_consumption is None and row.avg_consumption is None and row.user_count == 1


def test_ranking_ties_go_to_smaller_user_and_null_totals_last(spark):
    t = datetime(2024, 1, 1, 10, 0, 0)
    d = detail(spark, [(7, "a", "5.00", t, 1, "r"), (3, "b", "5.00", t, 1, "r"), (9, "c", None, t, 1, "r"),
                       (None, "z", "5.00", t, 1, "r"), (4, "d", "6.00", t, 1, "r")])
    ranked = windows.rank_users(windows.user_totals(d, "1 day"))
    order = [r.user_id for r in ranked.orderBy("ranking").collect()]
    assert order == [4, 3, 7, None, 9]


def test_peak_hour_ties_go_to_earliest_hour(spark):
    d = detail(spark, [
        (1, "a", "5.00", datetime(2024, 1, 1, 3, 0, 0), 1, "r"),
        (1, "a", "5.00", datetime(2024, 1, 1, 1, 0, 0), 1, "r"),
        (1, "a", None, datetime(2024, 1, 1, 0, 0, 0), 1, "r"),
    ])
    assert windows.peak_hour(windows.hourly_totals(d, "1 day")).first().peak_hour == 1


def test_greatest_region_name_wins(spark):
    t = datetime(2024, 1, 1, 0, 0, 1)
    d = detail(spark, [(1, "a", "1.00", t, 1, "北溪片区"), (2, "b", "2.00", t, 1, "北溪片区 ")])
    kept = windows.keep_greatest_name(windows.region_stats(d, "5 seconds")).collect()
    assert len(kept) == 1 and kept[0].region_name == "北溪片区 " and kept[0].total_consumption == Decimal("2.00")


def test_dashboard_id_and_top_user_overflow(spark):
    df = spark.createDataFrame([(1, datetime(2024, 1, 1)), (None, datetime(2024, 1, 1))], "r INT, t TIMESTAMP_NTZ")
    ids = [r[0] for r in df.select(dashboard_id("r", "t")).collect()]
    assert ids == ["DASHBOARD_1_2024-01-01 00:00:00.000", None]
    big = spark.createDataFrame([(Decimal("123456789.99"),), (Decimal("99999999.99"),)], "x DECIMAL(38,2)")
    assert [r[0] for r in big.select(narrow_decimal("x", 10, 2)).collect()] == [None, Decimal("99999999.99")]


def test_tariff_rates_trim_the_class(spark):
    df = spark.createDataFrame([(" 工业",), ("商业",), ("居民",), (None,), ("未知",)], "t STRING")
    assert [r[0] for r in df.select(tariff_rate("t")).collect()] == [
        Decimal("1.00"), Decimal("0.90"), Decimal("0.70"), Decimal("0.70"), Decimal("0.70")]


def test_dashboard_rows_keep_unmatched_groups(spark):
    t = datetime(2024, 1, 1)
    stats = spark.createDataFrame(
        [(1, "r", t, Decimal(1), Decimal(1), 1, Decimal(1), Decimal(1), Decimal(1))],
        "region_id INT, region_name STRING, stat_date TIMESTAMP_NTZ, total_consumption DECIMAL(38,2), "
        "total_cost DECIMAL(38,2), user_count BIGINT, avg_consumption DECIMAL(35,2), "
        "max_consumption DECIMAL(10,2), min_consumption DECIMAL(10,2)",
    )
    ranking = spark.createDataFrame([], "user_id BIGINT, user_name STRING, region_id INT, region_name STRING, stat_date TIMESTAMP_NTZ, total_consumption DECIMAL(38,2), total_cost DECIMAL(38,2), ranking BIGINT")
    peaks = spark.createDataFrame([], "region_id INT, stat_date TIMESTAMP_NTZ, peak_hour INT")
    row = dashboard_rows(stats, ranking, peaks, datetime(2024, 2, 1)).first()
    assert row.top_user_id is None and row.peak_hour is None and row.peak_consumption == Decimal(1)
    assert row.update_time == datetime(2024, 2, 1)


def test_top_rows_keeps_n_per_partition(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 5), (1, 7), (1, 6), (2, 1)], "g INT, v INT")
    got = sorted(tuple(r) for r in windows.top_rows(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == [(1, 6), (1, 7), (2, 1)]


def test_steps_over_small_windows_share_one_shuffle(spark):
    rows = spark.range(20_000).selectExpr(
        "id AS consumption_id", "id % 7 AS user_id", "'n' AS user_name", "CAST(id % 90 AS DECIMAL(10,2)) AS consumption_amount",
        "CAST(1 AS DECIMAL(10,2)) AS consumption_cost", "CAST(timestamp_seconds(id * 5) AS TIMESTAMP_NTZ) AS consumption_date",
        "CAST(id % 3 AS INT) AS region_id", "CAST(id % 3 AS STRING) AS region_name",
    )

    def stats(detail):
        return windows.keep_greatest_name(windows.region_stats(detail, "5 seconds"))

    small = stats(windows.gathered(rows, "5 seconds"))
    assert small._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert small.exceptAll(stats(rows)).isEmpty() and small.count() == 20_000
    assert "Exchange" not in windows.gathered(rows, "1 day")._jdf.queryExecution().executedPlan().toString()
