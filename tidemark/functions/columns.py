"""Scalar Column helpers.  All are built-in Spark expressions (codegen, no UDFs)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Usage classes of the power users and their tariff rates (yuan per kWh):
# industrial 1.00, commercial 0.90; every other class 0.70.
INDUSTRIAL = "工业"
COMMERCIAL = "商业"
RESIDENTIAL = "居民"
TARIFF_RATES = {INDUSTRIAL: "1.00", COMMERCIAL: "0.90"}
DEFAULT_TARIFF = "0.70"


def now_column(now: datetime | None) -> Column:
    """``now`` as a zoneless timestamp; the query's local timestamp when ``None``."""
    if now is None:
        return F.localtimestamp()
    return F.lit(now).cast(T.TimestampNTZType())


def window_start(ts: str | Column, size: str) -> Column:
    """Start of the tumbling window of ``size`` holding ``ts``, aligned to 1970-01-01.

    NULL for a NULL time (callers drop those rows, as an event-time window does).
    """
    return F.window(ts, size).start


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(ts)


def dashboard_id(region_id: str | Column, stat_date: str | Column) -> Column:
    """``'DASHBOARD_' || region_id || '_' || stat_date`` with millisecond text.

    ``concat`` (not ``concat_ws``) keeps the SQL rule that a NULL part gives NULL.
    """
    return F.concat(
        F.lit("DASHBOARD_"),
        F.col(region_id).cast("string") if isinstance(region_id, str) else region_id.cast("string"),
        F.lit("_"),
        F.date_format(stat_date, "yyyy-MM-dd HH:mm:ss.SSS"),
    )


def narrow_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Cast to a narrower decimal, NULL instead of an error when it does not fit."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(T.DecimalType(precision, scale))


def tariff_rate(usage_type: str | Column) -> Column:
    """Tariff of a usage class; surrounding white space is ignored."""
    cls = F.regexp_replace(usage_type, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    rate = F.lit(DEFAULT_TARIFF).cast(T.DecimalType(3, 2))
    for name, value in reversed(list(TARIFF_RATES.items())):
        rate = F.when(cls == F.lit(name), F.lit(value).cast(T.DecimalType(3, 2))).otherwise(rate)
    return rate


_EPOCH = datetime(1970, 1, 1)


def ntz_to_instant(ts: str | Column) -> Column:
    """A zoneless time as the instant whose UTC wall clock it is, in any session time zone.

    Event-time watermarks need instants; converting through epoch microseconds
    keeps window boundaries where the zoneless times put them.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit(_EPOCH).cast(T.TimestampNTZType())
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col))


def instant_to_ntz(ts: str | Column) -> Column:
    """Inverse of ``ntz_to_instant``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit(_EPOCH).cast(T.TimestampNTZType())
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch)
