"""Declared schemas of the landed feeds and of every stored table.

Schemas are fixed: nothing is inferred, so a streaming read and a batch read of
the same folder see the same types.  Timestamps are zoneless (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import re

from pyspark.sql import types as T


_SCALARS = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "BINARY": T.BinaryType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip()
    if name.startswith("DECIMAL("):
        precision, scale = name[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SCALARS[name]


def _struct(columns: str) -> T.StructType:
    """Schema from ``"name TYPE, name TYPE"`` with flat column types only."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns):
        name, kind = part.strip().split(None, 1)
        fields.append(T.StructField(name, _type(kind), True))
    return T.StructType(fields)


USER_COLUMNS = (
    "user_id BIGINT, user_name STRING, usage_type STRING, region_id INT, region_name STRING, "
    "address STRING, phone STRING, create_time TIMESTAMP_NTZ, update_time TIMESTAMP_NTZ"
)
READING_COLUMNS = (
    "consumption_id BIGINT, user_id BIGINT, consumption_amount DECIMAL(10,2), "
    "consumption_cost DECIMAL(10,2), consumption_date TIMESTAMP_NTZ, "
    "meter_reading_before DECIMAL(10,2), meter_reading_after DECIMAL(10,2), remark STRING"
)

POWER_USERS = _struct(USER_COLUMNS)
USER_CHANGES = _struct(
    "change_seq BIGINT, op STRING, change_time TIMESTAMP_NTZ, " + USER_COLUMNS
)
METER_READINGS = _struct(
    "change_seq BIGINT, op STRING, consumption_id BIGINT, user_id BIGINT, "
    "consumption_amount DECIMAL(10,2), consumption_cost DECIMAL(10,2), "
    "consumption_date TIMESTAMP_NTZ, meter_reading_before DECIMAL(10,2), "
    "meter_reading_after DECIMAL(10,2), remark STRING, ingest_time TIMESTAMP_NTZ"
)

PERSON_COLUMNS = (
    "id BIGINT, name STRING, emailAddress STRING, creditCard STRING, city STRING, state STRING, "
    "dateTime TIMESTAMP_NTZ, extra STRING"
)
AUCTION_COLUMNS = (
    "id BIGINT, itemName STRING, description STRING, initialBid BIGINT, reserve BIGINT, "
    "dateTime TIMESTAMP_NTZ, expires TIMESTAMP_NTZ, seller BIGINT, category BIGINT, extra STRING"
)
BID_COLUMNS = (
    "auction BIGINT, bidder BIGINT, price BIGINT, channel STRING, url STRING, "
    "dateTime TIMESTAMP_NTZ, extra STRING"
)
PERSON = _struct(PERSON_COLUMNS)
AUCTION = _struct(AUCTION_COLUMNS)
BID = _struct(BID_COLUMNS)
AUCTION_EVENTS = T.StructType(
    [
        T.StructField("event_seq", T.LongType(), True),
        T.StructField("event_type", T.IntegerType(), True),
        T.StructField("person", PERSON, True),
        T.StructField("auction", AUCTION, True),
        T.StructField("bid", BID, True),
    ]
)
JOINED_BID = _struct(
    "auction BIGINT, bidder BIGINT, price BIGINT, channel STRING, url STRING, "
    "bid_dateTime TIMESTAMP_NTZ, bid_extra STRING, itemName STRING, description STRING, "
    "initialBid BIGINT, reserve BIGINT, auction_dateTime TIMESTAMP_NTZ, expires TIMESTAMP_NTZ, "
    "seller BIGINT, category BIGINT, auction_extra STRING"
)

REC_FEED = _struct("user_id STRING, item_id STRING, rec_score DOUBLE, rec_ts TIMESTAMP_NTZ, seq BIGINT")
IMPRESSION_FEED = _struct("user_id STRING, item_id STRING, imp_cnt INT, imp_ts TIMESTAMP_NTZ, seq BIGINT")
CLICK_FEED = _struct("user_id STRING, item_id STRING, click_cnt INT, clk_ts TIMESTAMP_NTZ, seq BIGINT")
WIDE_ROW = _struct("user_id STRING, item_id STRING, rec_score DOUBLE, imp_cnt INT, click_cnt INT")

MONITOR_SAMPLES = _struct(
    "run_id BIGINT, sample_time TIMESTAMP_NTZ, source_count BIGINT, sink_count BIGINT, "
    "running_jobs INT, total_jobs INT"
)
OP_TIMINGS = _struct("run_id BIGINT, op STRING, started_at TIMESTAMP_NTZ, latency_ms DOUBLE")

SETTLEMENT_READINGS = _struct(
    "reading_id BIGINT, user_id BIGINT, region_id INT, consumption_amount DECIMAL(10,2), "
    "consumption_cost DECIMAL(10,2), consumption_date TIMESTAMP_NTZ"
)
SERVING_UPDATES = _struct("update_seq BIGINT, stat_date DATE, region_id INT, update_time TIMESTAMP_NTZ")

DETAIL = _struct(
    "consumption_id BIGINT, user_id BIGINT, user_name STRING, consumption_amount DECIMAL(10,2), "
    "consumption_cost DECIMAL(10,2), consumption_date TIMESTAMP_NTZ, region_id INT, "
    "region_name STRING, usage_type STRING, etl_time TIMESTAMP_NTZ"
)
REGION_STATS = _struct(
    "region_id INT, region_name STRING, stat_date TIMESTAMP_NTZ, total_consumption DECIMAL(38,2), "
    "total_cost DECIMAL(38,2), user_count BIGINT, avg_consumption DECIMAL(35,2), "
    "max_consumption DECIMAL(10,2), min_consumption DECIMAL(10,2)"
)
USER_RANKING = _struct(
    "user_id BIGINT, user_name STRING, region_id INT, region_name STRING, stat_date TIMESTAMP_NTZ, "
    "total_consumption DECIMAL(38,2), total_cost DECIMAL(38,2), ranking BIGINT"
)
DASHBOARD = _struct(
    "dashboard_id STRING, stat_date TIMESTAMP_NTZ, region_id INT, region_name STRING, "
    "total_consumption DECIMAL(38,2), total_cost DECIMAL(38,2), user_count BIGINT, "
    "avg_consumption DECIMAL(35,2), peak_hour INT, peak_consumption DECIMAL(10,2), "
    "top_user_id BIGINT, top_user_name STRING, top_user_consumption DECIMAL(10,2), "
    "update_time TIMESTAMP_NTZ"
)
SERVING_DASHBOARD = _struct(
    "dashboard_id STRING, stat_date DATE, region_id INT, region_name STRING, "
    "total_consumption DECIMAL(38,2), total_cost DECIMAL(38,2), user_count BIGINT, "
    "avg_consumption DECIMAL(35,2), peak_hour INT, peak_consumption DECIMAL(10,2), "
    "top_user_id BIGINT, top_user_name STRING, top_user_consumption DECIMAL(10,2), "
    "update_time TIMESTAMP_NTZ"
)


@dataclass(frozen=True)
class TableSpec:
    """A keyed table: its schema, primary key, bucket key and delete policy.

    ``buckets=None`` takes the session's ``spark.sql.shuffle.partitions``, which a
    cluster sizes to its data; a fixed count (as the wide table declares) wins.
    ``row_id`` names a column that alone tells the rows apart, if the key has more.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    bucket_key: tuple[str, ...] = field(default=())
    buckets: int | None = None
    ignore_deletes: bool = True
    row_id: str | None = None

    @property
    def even_buckets(self) -> bool:
        """Whether each bucket key has one row, so that no bucket outgrows the others."""
        return self.buckets is None and self.bucket_columns in (self.key, (self.row_id,))

    @property
    def bucket_columns(self) -> tuple[str, ...]:
        return self.bucket_key or self.key

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


ODS_USER = TableSpec("ods_power_user", POWER_USERS, ("user_id",))
ODS_READING = TableSpec("ods_power_consumption", _struct(READING_COLUMNS), ("consumption_id",))
DWD_DETAIL = TableSpec("dwd_power_consumption_detail", DETAIL, ("consumption_id",))
# What the summaries read of the detail layer, by window.
WINDOW_READINGS = TableSpec(
    "readings_by_window",
    _struct(
        "region_id INT, stat_date TIMESTAMP_NTZ, region_name STRING, user_id BIGINT, user_name STRING, "
        "consumption_date TIMESTAMP_NTZ, consumption_amount DECIMAL(10,2), consumption_cost DECIMAL(10,2)"
    ),
    ("region_id", "stat_date"),
)
DWS_REGION = TableSpec("dws_region_daily_stats", REGION_STATS, ("region_id", "stat_date"), ("region_id",))
DWS_RANKING = TableSpec("dws_user_ranking", USER_RANKING, ("user_id", "stat_date"), ("user_id",))
ADS_DASHBOARD = TableSpec(
    "ads_power_dashboard", DASHBOARD, ("dashboard_id", "stat_date", "region_id"), ("dashboard_id",),
    row_id="dashboard_id",
)
SERVING = TableSpec(
    "serving_power_dashboard", SERVING_DASHBOARD, ("dashboard_id", "stat_date", "region_id"),
    ("dashboard_id",), ignore_deletes=False, row_id="dashboard_id",
)
AUCTION_TABLE = TableSpec("auction", AUCTION, ("id",))
BID_TABLE = TableSpec("bid", BID, ("auction", "bidder"), ("auction",))
DELTA_JOIN_SINK = TableSpec("delta_join_sink", JOINED_BID, ("auction", "bidder"), ("auction",))
REGULAR_JOIN_SINK = TableSpec("regular_join_sink", JOINED_BID, ("auction", "bidder"), ("auction",))
WIDE_TABLE = TableSpec("user_rec_wide", WIDE_ROW, ("user_id", "item_id"), buckets=3)
REGION_DAY_USERS = TableSpec(
    "dws_region_day_users", _struct("region_id INT, day DATE, id_range BIGINT, members BINARY"),
    ("region_id", "day", "id_range"), ("region_id", "id_range"),
)
PARTICIPANT_SESSIONS = TableSpec(
    "participant_sessions",
    _struct("participant BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, auctions BIGINT, bids BIGINT, top_bid BIGINT"),
    ("participant", "session_start"), ("participant",),
)
