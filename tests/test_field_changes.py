"""Changed fields of corrected trips, with NULLs and an unchanged version."""

from datetime import datetime as T

from cases import trip
from martwright.operators import history
from martwright.sources.schemas import TRIP_SCHEMA


def test_changed_fields_are_listed_with_both_values(spark):
    at = T(2024, 1, 6, 10, 0, 0)
    stored = [trip(i, at, 1, "1.00", "5.00", None, "5.00", 10) for i in (1, 2, 3)]
    later = T(2024, 2, 1, 3, 0, 0)
    corrected = [
        trip(1, at, None, "1.00", "-3.00", "0.50", "5.00", 10, later),
        trip(2, at, 1, "1.00", "5.00", None, "5.00", 10, later),
    ]
    versions = history.replay_snapshot_by_day(spark.createDataFrame(stored, TRIP_SCHEMA), spark.createDataFrame(corrected, TRIP_SCHEMA))
    assert sorted(tuple(r) for r in history.trip_field_changes(versions).collect()) == [
        (1, later, "fare_amount", "5.00", "-3.00"),
        (1, later, "passenger_count", "1", None),
        (1, later, "tip_amount", None, "0.50"),
    ]
