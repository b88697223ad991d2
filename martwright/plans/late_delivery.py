"""Learn whether a delivered order item arrives late, with Spark ML.

Features are the buyer's state and the product category (one-hot, unseen
values kept in their own slot), price, freight and the purchase month,
weekday and hour.  Rows are split into training and held-out parts by a hash
of ``order_id``, so all items of one order fall on the same side and the
held-out score is not inflated by items of orders seen in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["customer_state", "product_category_name_english"]
NUMERIC = ["price_d", "freight_d", "purchase_month", "purchase_weekday", "purchase_hour"]


def late_delivery_rows(delivered: DataFrame, held_out_buckets: int = 5) -> DataFrame:
    """Labelled feature rows of delivered items that carry a late flag, with their split side."""
    ts = F.col("order_purchase_timestamp")
    return delivered.where(F.col("is_late_delivery").isNotNull()).select(
        "order_id",
        F.coalesce("customer_state", F.lit("(none)")).alias("customer_state"),
        F.coalesce("product_category_name_english", F.lit("(none)")).alias("product_category_name_english"),
        F.col("price").cast("double").alias("price_d"),
        F.col("freight_value").cast("double").alias("freight_d"),
        F.month(ts).cast("double").alias("purchase_month"),
        F.dayofweek(ts).cast("double").alias("purchase_weekday"),
        F.hour(ts).cast("double").alias("purchase_hour"),
        F.col("is_late_delivery").cast("double").alias("label"),
        (F.pmod(F.xxhash64("order_id"), F.lit(held_out_buckets)) == 0).alias("held_out"),
    )


def late_delivery_pipeline() -> Pipeline:
    """Imputation, encoding and a logistic regression, as one pipeline."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, model])


def train_late_delivery_model(delivered: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training side and score the held-out side.

    Returns the fitted pipeline and one metrics row: row counts, the late
    share, held-out area under the ROC curve, held-out accuracy at a 0.5
    threshold and the accuracy of always answering "on time".
    """
    rows = late_delivery_rows(delivered).cache()
    train, test = rows.where(~F.col("held_out")), rows.where("held_out")
    model = late_delivery_pipeline().fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    spark = delivered.sparkSession
    summary = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == 0).cast("double")).alias("majority_accuracy"),
    )
    counts = rows.agg(
        F.count_if(~F.col("held_out")).alias("train_rows"), F.avg("label").alias("late_share")
    )
    metrics = (
        counts.crossJoin(summary)
        .crossJoin(spark.createDataFrame([(float(auc),)], "auc double"))
        .select(
            F.lit("logistic_regression").alias("model"),
            "train_rows",
            "test_rows",
            "late_share",
            "auc",
            "accuracy",
            "majority_accuracy",
        )
    )
    metrics = spark.createDataFrame(metrics.collect(), metrics.schema)
    rows.unpersist()
    return model, metrics
