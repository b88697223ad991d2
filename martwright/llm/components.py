"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest reachable node, as ``label``, of every node of ``edges`` (a, b).

    Each pass gives a node the smallest label around it and then the label of
    that label, so paths shorten quickly. Passes are stored under ``folder``.
    """
    spark = edges.sparkSession
    kind = edges.schema["a"].dataType.simpleString()
    edges.select("a", "b").union(edges.select("b", "a")).distinct().write.parquet(f"{folder}/edges")
    both = spark.read.schema(f"a {kind}, b {kind}").parquet(f"{folder}/edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/labels-{step}")
        labels = spark.read.schema(f"node {kind}, label {kind}").parquet(f"{folder}/labels-{step}")
        around = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(around.withColumnRenamed("a", "node"), "node")
        nearer = nearer.select("node", "label", F.least("label", "near").alias("low"))
        if nearer.where("low < label").isEmpty():
            return labels
        jump = labels.select(F.col("node").alias("low"), F.col("label").alias("lower"))
        labels = nearer.join(jump, "low").select("node", F.least("low", "lower").alias("label"))
        step += 1
