"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from martwright.functions.keys import scd_id, surrogate_key
from martwright.functions.money import exact_mean, order_value, rounded_ratio, tip_percentage
from martwright.functions.timeparts import (
    calendar_day,
    clock_hour,
    day_of_week,
    duration_hours,
    duration_minutes,
    is_weekend,
)

__all__ = [
    "calendar_day",
    "clock_hour",
    "day_of_week",
    "duration_hours",
    "duration_minutes",
    "exact_mean",
    "is_weekend",
    "order_value",
    "rounded_ratio",
    "scd_id",
    "surrogate_key",
    "tip_percentage",
]
