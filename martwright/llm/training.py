"""Fitting small models on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def logistic(margins: np.ndarray) -> np.ndarray:
    """Probabilities of the margins, without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * np.clip(margins, -60, 60)))


def held_out(doc_id: str, parts: int, part: int):
    """Whether a document is kept from training: the CRC-32 of its id as text falls in ``part`` of ``parts``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def bounded_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents, picked by a hash of their ids.

    Only ids and labels are ranked, and at most ``rows`` of them are broadcast
    to the documents. Rows without an id or a label are left out.
    """
    marks = labels.where("doc_id is not null and label is not null").select("doc_id", "label")
    picked = marks.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", F.col("label").cast("int").alias("label"))


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[str], np.ndarray], np.ndarray]) -> bytes:
    """Run ``fit(texts, labels)`` over the bounded sample in one task; its weights as float32 bytes.

    Rows are put in order of their ids first, so a retry gives the same model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            labels += batch["label"].to_pylist()
        weights = fit(texts, np.array(labels, np.int64)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    one = sample.repartition(1).sortWithinPartitions("doc_id", "label", F.xxhash64("text"))
    found = one.mapInArrow(run, "weights binary").collect()
    return bytes(found[0]["weights"]) if found else fit([], np.zeros(0, np.int64)).astype(np.float32).tobytes()
