"""The layered power warehouse: raw (ODS), detail (DWD), summary (DWS), dashboard (ADS).

Jobs that build a layer write it, and those below it, once as keyed
tables that later jobs open by name.  Reports that pass no store only compute
what they return.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.config import DEFAULT_NOW, DEFAULT_WINDOW
from tidemark.functions.columns import dashboard_id, narrow_decimal, now_column
from tidemark.operators import keyed, windows
from tidemark.operators.joins import enrich, user_defaults
from tidemark.sources.store import KeyedStore
from tidemark.sources.tables import read_feed

RAW_LAYER = (schemas.ODS_USER, schemas.ODS_READING)
USER_ATTRS = ["user_id", "user_name", "region_id", "region_name", "usage_type"]
READING_PAYLOAD = schemas.ODS_READING.columns
# When a row of a change feed arrived.
ARRIVAL = {"meter_readings": "ingest_time", "user_changes": "change_time"}


def fold_users(snapshot: DataFrame, changes: DataFrame, ignore_deletes: bool = True) -> DataFrame:
    """The user table: snapshot plus change feed, folded by ``change_seq``."""
    return keyed.apply_changes(snapshot, changes, ["user_id"], "change_seq", "op", ignore_deletes)


def fold_readings(changes: DataFrame, ignore_deletes: bool = True) -> DataFrame:
    """The reading table: latest ``I``/``U`` row per ``consumption_id``."""
    return keyed.fold_changes(
        changes, ["consumption_id"], "change_seq", "op", ignore_deletes, READING_PAYLOAD
    ).select(*READING_PAYLOAD)


def enrich_readings(readings: DataFrame, users: DataFrame, now: datetime | None) -> DataFrame:
    """Detail rows: every reading with its user's attributes, unknowns filled in."""
    joined = enrich(readings, users.select(*USER_ATTRS), "user_id", user_defaults())
    return joined.select(
        "consumption_id", "user_id", "user_name", "consumption_amount", "consumption_cost",
        "consumption_date", "region_id", "region_name", "usage_type",
        now_column(now).alias("etl_time"),
    )


def dashboard_rows(
    stats: DataFrame, ranking: DataFrame, peaks: DataFrame, now: datetime | None
) -> DataFrame:
    """Dashboard rows: region stats with the top user and the peak hour of the window.

    All three inputs are keyed by ``(region_id, stat_date)``; the two left
    joins share one hash partitioning of that key.
    """
    top = ranking.where(F.col("ranking") == 1).select(
        "region_id", "stat_date", F.col("user_id").alias("top_user_id"),
        F.col("user_name").alias("top_user_name"), F.col("total_consumption").alias("_top_total"),
    )
    keys = ["region_id", "stat_date"]
    joined = stats.join(top, keys, "left").join(peaks, keys, "left")
    return joined.select(
        dashboard_id("region_id", "stat_date").alias("dashboard_id"),
        "stat_date", "region_id", "region_name", "total_consumption", "total_cost", "user_count",
        "avg_consumption", "peak_hour", F.col("max_consumption").alias("peak_consumption"),
        "top_user_id", "top_user_name",
        narrow_decimal("_top_total", 10, 2).alias("top_user_consumption"),
        now_column(now).alias("update_time"),
    )


def stored_warehouse(spark: SparkSession, data_dir: str, **options) -> PowerWarehouse:
    """A warehouse that keeps its layers in a new database."""
    return PowerWarehouse(spark, data_dir, store=KeyedStore(spark, "power"), **options)


class PowerWarehouse:
    """The warehouse layers over the landed feeds in ``data_dir``.

    With a ``store``, a layer method returns the stored table, writing it first
    if the store has none.  Without one the layer is computed within the query
    that reads it, and nothing is written.

    ``until`` leaves out what arrived at or after that moment.  ``days``, a first
    and a last calendar day, limits the detail layer and those above it.  ``stored``
    names the layers to store if not all: a job that reads the others once computes
    them in its own query, and calls ``release`` when it is done.

    A layer has the buckets its ``TableSpec`` declares.  If the whole warehouse is
    built for a dashboard, the layers are laid out for that instead: the detail
    layer has no buckets, and small windows are gathered once, for all summaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        size: str = DEFAULT_WINDOW,
        now: datetime | None = DEFAULT_NOW,
        store: KeyedStore | None = None,
        until: datetime | None = None,
        days: tuple[date, date] | None = None,
        stored: Collection[schemas.TableSpec] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.size = size
        self.now = now
        self.store = store
        self.until = until
        self.days = days
        self.stored = stored
        self._built: dict[str, DataFrame] = {}
        self._cached: list[DataFrame] = []
        self._windows: DataFrame | None = None
        self._small_windows = False
        self._for_dashboard = False

    def feed(self, name: str) -> DataFrame:
        rows = read_feed(self.spark, self.data_dir, name)
        if self.until is not None and name in ARRIVAL:
            rows = rows.where(F.col(ARRIVAL[name]) < F.lit(self.until).cast("timestamp_ntz"))
        return rows

    def _layer(self, spec: schemas.TableSpec, build) -> DataFrame:
        if self.store is None or (self.stored is not None and spec not in self.stored):
            return build()
        if spec.name not in self._built and self.store.has(spec.name):
            self._built[spec.name] = self.store.table(spec.name)
        if spec.name not in self._built:
            rows = build()
            self._built[spec.name] = self.store.write(rows, spec, by=self._layout(spec))
            self.release()
        return self._built[spec.name]

    def _layout(self, spec: schemas.TableSpec) -> tuple[str, ...] | None:
        """The bucket columns of a layer that the dashboard is built from, None for the declared ones."""
        if not self._for_dashboard or spec in RAW_LAYER:
            return None
        if spec == schemas.DWD_DETAIL:
            return ()
        return windows.WINDOW_GROUP if self._small_windows else None

    def release(self) -> None:
        """Free the rows kept in memory for layers that have been computed."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    def ods_users(self) -> DataFrame:
        return self._layer(
            schemas.ODS_USER,
            lambda: fold_users(self.feed("power_users"), self.feed("user_changes")),
        )

    def ods_readings(self) -> DataFrame:
        return self._layer(schemas.ODS_READING, lambda: fold_readings(self.feed("meter_readings")))

    def detail(self) -> DataFrame:
        def build() -> DataFrame:
            readings = self.ods_readings()
            if self.days is not None:
                first, last = (F.lit(day) for day in self.days)
                readings = readings.where(F.to_date("consumption_date").between(first, last))
            return enrich_readings(readings, self.ods_users(), self.now)

        return self._layer(schemas.DWD_DETAIL, build)

    def _gathered(self) -> DataFrame:
        """The detail layer by region and window; one look at its groups serves all summaries."""
        if self.store is None:
            return self.detail()
        if self._windows is None:
            rows = windows.windowed(self.detail(), self.size)
            self._small_windows = windows.small_windows(rows)
            if self._small_windows and self._for_dashboard and self.stored is None:
                spec = schemas.WINDOW_READINGS
                self._windows = self.store.write(rows, spec, f"{spec.name}_{uuid.uuid4().hex[:8]}")
            else:
                self._windows = windows.gathered(rows, self.size, self._small_windows)
        return self._windows

    def region_stats(self) -> DataFrame:
        return self._layer(
            schemas.DWS_REGION,
            lambda: windows.keep_greatest_name(windows.region_stats(self._gathered(), self.size)),
        )

    def user_ranking(self) -> DataFrame:
        def build() -> DataFrame:
            totals = windows.user_totals(self._gathered(), self.size)
            if self.store and not self._small_windows:
                # The totals feed the hot-group check and the numbering: keep
                # them until the layer is written or released.
                self._cached.append(totals.persist())
            return windows.rank_users(totals, self._small_windows)

        return self._layer(schemas.DWS_RANKING, build)

    def peak_hours(self) -> DataFrame:
        return windows.peak_hour(windows.hourly_totals(self._gathered(), self.size))

    def dashboard(self) -> DataFrame:
        def build() -> DataFrame:
            self._for_dashboard = True
            stats, ranking = self.region_stats(), self.user_ranking()
            return dashboard_rows(stats, ranking, self.peak_hours(), self.now)

        return self._layer(schemas.ADS_DASHBOARD, build)
