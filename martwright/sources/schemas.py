"""Declared schemas of every raw input and of the run log.

Inputs are always read against these schemas, never inferred, so a change in
a source's types fails loudly instead of silently changing results.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
ORDER_MONEY = DecimalType(12, 2)

TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", MONEY),
        StructField("fare_amount", MONEY),
        StructField("tip_amount", MONEY),
        StructField("total_amount", MONEY),
        StructField("trip_duration_min", IntegerType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)
TRIP_COLUMNS = TRIP_SCHEMA.fieldNames()

# The eight text fields of a landed trip CSV file, in the order they are checked.
TRIP_CSV_FIELDS = [
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
]

# One landed CSV data line: where it came from, when the file landed, and its fields as text.
TRIP_LINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_number", LongType()),
        StructField("received_at", TimestampNTZType()),
    ]
    + [StructField(name, StringType()) for name in TRIP_CSV_FIELDS]
)

ORDER_ITEM_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_item_id", IntegerType()),
        StructField("customer_id", StringType()),
        StructField("customer_city", StringType()),
        StructField("customer_state", StringType()),
        StructField("product_id", StringType()),
        StructField("product_category_name_english", StringType()),
        StructField("order_status", StringType()),
        StructField("order_purchase_timestamp", TimestampNTZType()),
        StructField("payment_type", StringType()),
        StructField("payment_value", ORDER_MONEY),
        StructField("price", ORDER_MONEY),
        StructField("freight_value", ORDER_MONEY),
        StructField("review_score", IntegerType()),
        StructField("is_late_delivery", BooleanType()),
    ]
)
ORDER_ITEM_COLUMNS = ORDER_ITEM_SCHEMA.fieldNames()

ZONE_SCHEMA = StructType(
    [
        StructField("zone_id", IntegerType()),
        StructField("zone_name", StringType()),
        StructField("borough", StringType()),
    ]
)

RUN_LOG_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("run_id", StringType()),
        StructField("run_date", DateType()),
        StructField("status", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

# Raw tables of a warehouse folder and their declared schemas.
RAW_TABLES = {
    "taxi_trips": TRIP_SCHEMA,
    "trip_corrections": TRIP_SCHEMA,
    "trip_csv": TRIP_LINE_SCHEMA,
    "order_items": ORDER_ITEM_SCHEMA,
    "taxi_zones": ZONE_SCHEMA,
}
