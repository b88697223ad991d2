"""Calendar and duration expressions on zone-less (``timestamp_ntz``) values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions._cols import col


def calendar_day(ts: "Column | str") -> Column:
    """The calendar day of a timestamp (time of day dropped)."""
    return F.to_date(col(ts))


def duration_minutes(start: "Column | str", end: "Column | str") -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (may be negative).

    Subtracting two zone-less timestamps gives an exact interval, so a trip
    across a daylight-saving change still counts wall-clock minutes correctly.
    """
    seconds = (col(end) - col(start)).cast("long")
    return F.call_function("div", seconds, F.lit(60))


def duration_hours(minutes: "Column | str", fractional: bool = False) -> Column:
    """Minutes to hours as double; whole hours truncated toward zero unless ``fractional``."""
    m = col(minutes)
    if fractional:
        return (m / F.lit(60)).cast("double")
    return F.call_function("div", m, F.lit(60)).cast("double")


def day_of_week(day: "Column | str") -> Column:
    """Weekday number with Sunday as 0 through Saturday as 6."""
    return (F.dayofweek(col(day)) - F.lit(1)).cast("int")


def is_weekend(day: "Column | str") -> Column:
    """True on Saturday and Sunday, false on other days and on a NULL day."""
    return F.coalesce(F.dayofweek(col(day)).isin(1, 7), F.lit(False))


def clock_hour(ts: "Column | str") -> Column:
    """The first moment of a timestamp's clock hour, without a zone."""
    return F.to_date(col(ts)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(col(ts)))
