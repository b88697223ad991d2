"""Typed readers, writers and the declared schemas of the raw inputs."""

from martwright.sources.schemas import (
    ORDER_ITEM_SCHEMA,
    RUN_LOG_SCHEMA,
    TRIP_COLUMNS,
    TRIP_CSV_FIELDS,
    TRIP_LINE_SCHEMA,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)
from martwright.sources.sinks import append_rows, publish_table, publish_view
from martwright.sources.tables import load_seed, read_source, read_table, read_trip_csv

__all__ = [
    "ORDER_ITEM_SCHEMA",
    "RUN_LOG_SCHEMA",
    "TRIP_COLUMNS",
    "TRIP_CSV_FIELDS",
    "TRIP_LINE_SCHEMA",
    "TRIP_SCHEMA",
    "ZONE_SCHEMA",
    "append_rows",
    "load_seed",
    "publish_table",
    "publish_view",
    "read_source",
    "read_table",
    "read_trip_csv",
]
