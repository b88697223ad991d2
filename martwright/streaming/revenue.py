"""Revenue marts kept current while rows arrive.

Both jobs keep additive per-day parts in Spark's state store and publish
the finished mart after every micro-batch.  No watermark is used: a trip
loaded days after its pickup still counts toward its pickup day.  The state
holds one row per day (and, for distinct orders, one entry per day and
order), partitioned across the state store like any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions import calendar_day
from martwright.operators.orders import ORDER_VALUE_TYPE, delivered_orders
from martwright.operators.trip_marts import finish_trip_measures, trip_measure_parts
from martwright.operators.trips import clean_trips
from martwright.sources.sinks import publish_table

_DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _publish(location: str, finish=None):
    """Publish each micro-batch's complete result as the mart's next version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_table(finish(batch) if finish else batch, location)

    return write


def daily_revenue_parts(trip_stream: DataFrame) -> DataFrame:
    """Streaming per-day parts of the daily revenue mart over clean trips."""
    return trip_measure_parts(clean_trips(trip_stream), calendar_day("pickup_datetime").alias("pickup_date"))


def run_daily_revenue(
    trip_stream: DataFrame, location: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the daily revenue mart at ``location`` (read it with ``read_published``)."""

    def finish(parts: DataFrame) -> DataFrame:
        return finish_trip_measures(parts, ["pickup_date"])

    writer = daily_revenue_parts(trip_stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(_publish(location, finish)).start()


def order_revenue_parts(order_stream: DataFrame) -> DataFrame:
    """Streaming per-day revenue and distinct orders of delivered item rows.

    Revenue adds every delivered row.  Distinct orders come from a streaming
    de-duplication on (day, order), whose first sighting adds one to the day.
    """
    delivered = delivered_orders(order_stream).withColumn("purchase_date", calendar_day("order_purchase_timestamp"))
    values = delivered.select("purchase_date", F.col("total_order_value").alias("_value"), F.lit(0).alias("_new"))
    firsts = (
        delivered.select("purchase_date", "order_id")
        .dropDuplicates(["purchase_date", "order_id"])
        .select("purchase_date", F.lit(None).cast("decimal(13,2)").alias("_value"), F.lit(1).alias("_new"))
    )
    return values.unionByName(firsts).groupBy("purchase_date").agg(
        F.sum("_new").cast("long").alias("orders"), F.sum("_value").cast(ORDER_VALUE_TYPE).alias("revenue")
    )


def run_order_revenue_by_day(
    order_stream: DataFrame, location: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain per-day delivered revenue and distinct orders at ``location`` (read it with ``read_published``).

    The state has an entry for every order, so it is kept in RocksDB, on the
    workers' disks, and not in their memory.  A stream started with another
    state store goes on with that one.
    """
    writer = order_revenue_parts(order_stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf, before = order_stream.sparkSession.conf, {}
    for name, value in _DISK_STATE.items():
        before[name] = conf.get(name, None)
        conf.set(name, value)
    try:  # a stream keeps the settings it was started with
        return writer.foreachBatch(_publish(location)).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
