"""A training corpus from raw documents: stages that each write their table before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.jobs import pack_documents
from martwright.llm.line_rules import keep_clean
from martwright.llm.passage_dedup import remove_repeated_passages
from martwright.llm.quality_model import fit_quality, keep_good
from martwright.llm.similarity_join import similar_texts
from martwright.sources.workspace import fresh_location

_KEY = "_document"

def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date, if there is one."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts. Rows are judged alone, so repeated ones share their fate."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def clean_by_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that fail a rule, and the documents that fail as a whole, those without a text among them."""
    return _counted(keep_clean(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents are told apart by id and text, so ids may be null or repeat. Of rows
    that are equal in both, one is kept. The join and the choice among equal
    rows share one exchange.
    """
    keyed = docs.withColumn(_KEY, F.struct("doc_id", F.md5("text").alias("text")))
    groups = similar_texts(keyed.select(F.col(_KEY).alias("doc_id"), "text"), fresh_location(spark, "similar"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(_KEY)).hint("merge")
    return keyed.join(first, _KEY, "left_semi").dropDuplicates([_KEY]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that a document with a smaller id holds, and documents of which nothing is left.

    Documents with equal ids, or with none, keep what they share with each other.
    """
    left = remove_repeated_passages(docs, with_text=True).where("text != ''")
    others = {c: F.col("others").getField(c) for c in docs.columns if c not in ("doc_id", "text")}
    columns = [others[c].alias(c) if c in others else F.col(c) for c in docs.columns]
    return _counted(left.select(*columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", clean_by_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    folder = fresh_location(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
