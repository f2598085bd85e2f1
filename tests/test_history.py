"""Jobs that look back: as-of joins, pair counts, merged summaries, dashboard versions and backfills."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_PUBLISHED
from tidemark.operators.asof import as_of_join
from tidemark.operators.keyed import changes_between
from tidemark.operators.pairs import count_pairs
from tidemark.plans import history, power
from tidemark.plans.warehouse import PowerWarehouse
from tidemark.sources.store import KeyedStore

DAY = datetime(2024, 1, 1)


def test_as_of_join_equals_a_search_through_all_states(spark):
    draw = random.Random(1)

    def moment():
        return DAY + timedelta(minutes=draw.randrange(600))

    facts = [(i, draw.choice([1, 1, 1, 1, 2, 3, None]), draw.choice([moment(), moment(), moment(), None])) for i in range(400)]
    states = [(draw.choice([1, 2, None]), moment(), order, draw.choice(["a", "b", None])) for order in range(60)]
    states.append((2, facts[0][2] or DAY, 99, "tie"))
    joined = as_of_join(
        spark.createDataFrame(facts, "id int, who int, at timestamp_ntz"),
        spark.createDataFrame(states, "who int, since timestamp_ntz, version int, value string"),
        "who", "at", "since", "version", ["value"],
    )
    expected = {}
    for i, who, at in facts:
        held = [(version, value) for key, since, version, value in states if key == who and who and at and since <= at]
        expected[i] = max(held, key=lambda state: state[0], default=None)
    found = joined.collect()
    assert len(found) == len(facts)
    assert {row.id: row.state and tuple(row.state) for row in found} == expected


@pytest.mark.parametrize("tile", [1000, 7])
def test_pairs_equal_a_full_count_however_large_groups_are_cut(spark, tile):
    draw = random.Random(2)
    groups = {0: range(60), 1: draw.sample(range(80), 30), 2: [5], 3: [5, 6]}
    members = spark.createDataFrame([(g, f"i{i}") for g, items in groups.items() for i in items], "who int, what string")
    expected = Counter(pair for items in groups.values() for a, b in combinations(items, 2) for pair in ((a, b), (b, a)))
    found = {(row.item, row.partner): row.groups for row in count_pairs(members, "who", "what", tile).collect()}
    assert found == {(f"i{a}", f"i{b}"): n for (a, b), n in expected.items()}


def test_reach_is_read_from_stored_summaries(spark, sf0001, tmp_path):
    store = KeyedStore(spark, "reach-test")
    first = sorted(map(tuple, history.region_user_reach(spark, sf0001, database=store.database).collect()))
    again = history.region_user_reach(spark, str(tmp_path), database=store.database)  # a folder without feeds
    assert sorted(map(tuple, again.collect())) == first
    assert all(one <= seven <= thirty for _, _, one, seven, thirty in first)


def test_changes_turn_one_version_into_the_other(spark):
    schema = "k int, a int, b string"
    old = spark.createDataFrame([(1, 1, "x"), (2, None, "x"), (3, None, None), (4, 1, "x")], schema)
    new = spark.createDataFrame([(1, 1, "x"), (2, 5, "x"), (3, None, None), (5, None, None)], schema)
    found = sorted(tuple(row) for row in changes_between(old, new, ["k"]).collect())
    assert found == [("D", 4, 1, "x"), ("I", 5, None, None), ("U", 2, 5, "x")]


def rows_by_id(df, *dropped):
    columns = [c for c in df.columns if c not in ("dashboard_id", *dropped)]
    return {row.dashboard_id: tuple(row[c] for c in columns) for row in df.collect()}


def test_change_feed_leads_from_the_earlier_dashboard_to_the_current_one(spark, sf0001):
    earlier = PowerWarehouse(spark, sf0001, until=DEFAULT_PUBLISHED, store=KeyedStore(spark, "earlier")).dashboard()
    serving = [df.withColumn("stat_date", F.to_date("stat_date")) for df in (earlier, power.power_dashboard(spark, sf0001))]
    table, current = (rows_by_id(df, "update_time") for df in serving)
    feed = history.dashboard_change_feed(spark, sf0001)
    changes, kinds = rows_by_id(feed, "update_time", "change"), {row.dashboard_id: row.change for row in feed.collect()}
    assert set(kinds.values()) == {"I", "U", "D"}
    for key, row in changes.items():
        assert (key in table) == (kinds[key] != "I")
        assert kinds[key] != "U" or table[key] != row
        if kinds[key] == "D":
            del table[key]
        else:
            table[key] = row
    assert table == current


def test_backfill_replaces_only_its_days(spark, sf0001):
    store = history.publish_daily_dashboard(spark, sf0001)
    published = rows_by_id(store.table(history.DAILY_DASHBOARD).drop("day"))
    first, last, now = date(2024, 1, 10), date(2024, 1, 12), datetime(2024, 2, 1)
    fresh = {key: row for key, row in rows_by_id(power.power_dashboard_daily(spark, sf0001, now=now)).items()
             if first <= row[0].date() <= last}
    others = {key: row for key, row in published.items() if not first <= row[0].date() <= last}
    for _ in range(2):
        assert rows_by_id(history.backfill_days(spark, sf0001, store.database, first, last, now)) == others | fresh
    everything = history.backfill_days(spark, sf0001, store.database, date(2000, 1, 1), date(2100, 1, 1), now)
    assert rows_by_id(everything) == rows_by_id(power.power_dashboard_daily(spark, sf0001, now=now))


def test_as_of_regions_fold_the_readings_once(spark, sf0001):
    files = history.region_consumption_as_of(spark, sf0001).inputFiles()
    assert files and not any("meter_readings" in path for path in files)


def test_change_feed_stores_no_summary_that_it_reads_once(spark, sf0001):
    before = {database.name for database in spark.catalog.listDatabases()}
    history.dashboard_change_feed(spark, sf0001)
    new = [database.name for database in spark.catalog.listDatabases() if database.name not in before]
    tables = {table.name for name in new for table in spark.catalog.listTables(name)}
    assert tables == {"ods_power_user", "ods_power_consumption", "dwd_power_consumption_detail"}
