"""The late-delivery model learns a planted pattern and scores it on held-out orders."""

from datetime import datetime as T

from pyspark.sql import functions as F

from martwright.operators.orders import delivered_orders
from martwright.plans.late_delivery import late_delivery_rows, train_late_delivery_model
from martwright.sources.schemas import ORDER_ITEM_SCHEMA


def test_model_finds_a_planted_pattern(spark):
    # Made-up orders: items bought in state "LATE" are always late, all others never.
    raw = spark.range(4000).select(
        F.concat(F.lit("o"), (F.col("id") % 2000).cast("string")).alias("order_id"),
        (F.col("id") / 2000).cast("int").alias("order_item_id"),
        F.lit("c").alias("customer_id"),
        F.lit("city").alias("customer_city"),
        F.when(F.col("id") % 2000 < 500, "LATE").otherwise("FINE").alias("customer_state"),
        F.lit("p").alias("product_id"),
        F.when(F.col("id") % 7 == 0, None).otherwise("toys").alias("product_category_name_english"),
        F.lit("delivered").alias("order_status"),
        F.lit(T(2018, 5, 1, 10, 0, 0)).cast("timestamp_ntz").alias("order_purchase_timestamp"),
        F.lit("boleto").alias("payment_type"),
        F.lit(10).cast("decimal(12,2)").alias("payment_value"),
        (F.col("id") % 13).cast("decimal(12,2)").alias("price"),
        F.when(F.col("id") % 11 == 0, None).otherwise(F.lit(2)).cast("decimal(12,2)").alias("freight_value"),
        F.lit(4).alias("review_score"),
        (F.col("id") % 2000 < 500).alias("is_late_delivery"),
    )
    delivered = delivered_orders(spark.createDataFrame(raw.collect(), ORDER_ITEM_SCHEMA))
    split = late_delivery_rows(delivered).groupBy("order_id").agg(F.count_distinct("held_out").alias("sides"))
    assert split.where("sides > 1").count() == 0
    _, metrics = train_late_delivery_model(delivered)
    (m,) = metrics.collect()
    assert m.train_rows + m.test_rows == 4000
    assert m.auc > 0.95 and m.accuracy > 0.95
