"""Whole-table jobs: each takes (spark, data_dir) and returns the operator's result for every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.collocations import collocations
from martwright.llm.importance import draw, weigh
from martwright.llm.line_rules import clean_lines
from martwright.llm.merge_dropout import encode_documents
from martwright.llm.multi_index import build_index, search, usable_vectors
from martwright.llm.packing import PackingParams, pack_pieces
from martwright.llm.passage_dedup import remove_repeated_passages
from martwright.llm.quality_model import fit_quality, score_quality
from martwright.llm.secrets import scan_secrets, span_digests
from martwright.llm.similarity_join import JoinParams, similar_texts
from martwright.llm.tokens import token_pieces
from martwright.llm.toxicity import fit_toxicity, score_toxicity
from martwright.llm.training import held_out
from martwright.llm.warc import read_archives, record_summaries, write_archives
from martwright.sources.workspace import fresh_location


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out third of the labels."""
    documents, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = fit_toxicity(documents, labels.where(~held_out("doc_id", 3, 1)))
    return score_toxicity(documents, model).select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out quarter of the labels."""
    documents, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    model = fit_quality(documents, labels.where(~held_out("doc_id", 4, 2)))
    return score_quality(documents, model).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it survives line-first cleaning."""
    return clean_lines(_read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record's payload and what it refers to."""
    archives = write_archives(_read(spark, data_dir, "pages"), fresh_location(spark, "pages"))
    return record_summaries(read_archives(archives))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product, among all others."""
    folder, vectors = fresh_location(spark, "vectors"), usable_vectors(_read(spark, data_dir, "embeddings"))
    return search(vectors.where("vec_id % 20 = 0"), folder, build_index(vectors, folder))


def pack_documents(documents: DataFrame, tokenizer: str, params: PackingParams = PackingParams()) -> DataFrame:
    """Cut documents into token pieces and pack them into sequences; one row per piece.

    The pieces are stored first and numbered as stored, so that every later step
    and every retry sees the same numbers.
    """
    spark = documents.sparkSession
    folder = fresh_location(spark, "packing")
    pieces = token_pieces(documents, tokenizer, end_id=1, longest=params.capacity)
    pieces.withColumn("item", F.monotonically_increasing_id()).write.parquet(f"{folder}/pieces")
    stored = spark.read.schema(f"{_columns(pieces)}, item long").parquet(f"{folder}/pieces")
    return stored.join(pack_pieces(stored.select("item", "length"), folder, params), "item").drop("item")


def _columns(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens, as few as the search finds."""
    return pack_documents(_read(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that links of at least 85 percent shared four-word shingles join into components."""
    params = JoinParams(words=4, percent=85)
    return similar_texts(_read(spark, data_dir, "documents"), fresh_location(spark, "similar"), params)


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when strings of 50 bytes are kept only where their document id is smallest."""
    return remove_repeated_passages(_read(spark, data_dir, "documents"))


def varied_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of every document under seeded merge dropout, each decoded again as a check."""
    return encode_documents(_read(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document towards the benchmark texts, and the rank of the twentieth part that is drawn by it."""
    weighed = weigh(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return draw(weighed, fresh_location(spark, "resampled"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document. A source owns its documents, and each of them is a repository."""
    scanned = scan_secrets(_read(spark, data_dir, "documents"), fresh_location(spark, "secrets"), "source", "doc_id")
    return span_digests(scanned)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(_read(spark, data_dir, "documents"), fresh_location(spark, "phrases"))
