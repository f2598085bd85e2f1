"""Column expressions shared by the operators."""

from tidemark.functions.columns import (
    dashboard_id,
    hour_of_day,
    narrow_decimal,
    now_column,
    tariff_rate,
    window_start,
)

__all__ = ["dashboard_id", "hour_of_day", "narrow_decimal", "now_column", "tariff_rate", "window_start"]
