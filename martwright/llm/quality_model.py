"""Quality scores from a logistic regression on hashed word n-grams.

A text is read as words and runs of punctuation. A word that repeats one of the
two tokens before it is read as a repeat mark, so that runs of any word look
alike. One- and two-token n-grams are hashed to ``2 ** bits`` slots; a text's
feature is its slot count over the square root of its tokens. Training updates
the weights one text at a time by the follow-the-regularised-leader rule, which
keeps most of them exactly zero. A score is one sparse dot product.

Odd rows: null and empty texts have no features and score the model's bias.
Equal texts score equally. Without training rows every text scores 0.5. Other
columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.training import bounded_sample, fit_in_one_task, logistic
from martwright.llm.words import hash_tokens, mix, text_blocks, text_bytes

_REPEAT = np.uint64(0x5EED)


@dataclass(frozen=True)
class QualityParams:
    """``training_rows`` bounds the labelled sample; the others are those of the update rule."""

    bits: int = 18
    training_rows: int = 6_000
    passes: int = 3
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.1
    threshold: float = 0.7


def feature_slots(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams in text order, and where each text's begin (one more entry than texts)."""
    data, offsets = text_bytes(texts)
    tokens, first, symbols = hash_tokens(data, offsets)
    marked = tokens.copy()
    for back in (1, 2):
        marked[back:][(tokens[back:] == tokens[:-back]) & ~symbols[back:]] = _REPEAT
    pairs = mix(marked * np.uint64(0x9E3779B97F4A7C15) + np.append(marked[1:], [np.uint64(0)])[: len(marked)])
    ends = first[1:][first[1:] > first[:-1]] - 1
    pairs[ends] = 1  # the last token of a text has no successor
    slots = np.stack([mix(marked), pairs], axis=1).ravel() >> np.uint64(64 - bits)
    return slots.astype(np.int64), 2 * first


def fit_weights(texts: list[str], labels: np.ndarray, params: QualityParams) -> np.ndarray:
    """Weights by slot; the bias is the last entry."""
    size = (1 << params.bits) + 1
    pull, squares = np.zeros(size), np.zeros(size)

    def weights_at(slots: np.ndarray) -> np.ndarray:
        shrunk = np.sign(pull[slots]) * np.maximum(np.abs(pull[slots]) - params.l1, 0)
        return -shrunk / ((params.beta + np.sqrt(squares[slots])) / params.alpha + params.l2)

    examples = []
    for text in texts:
        slots, _ = feature_slots(pa.array([text], pa.large_string()), params.bits)
        own, counts = np.unique(slots, return_counts=True)
        examples.append((np.append(own, size - 1), np.append(counts / np.sqrt(max(1, len(slots))), 1.0)))
    order = np.random.default_rng(11)
    for _ in range(params.passes):
        for i in order.permutation(len(examples)):
            slots, values = examples[i]
            weights = weights_at(slots)
            slope = (logistic(weights @ values) - labels[i]) * values
            step = (np.sqrt(squares[slots] + slope**2) - np.sqrt(squares[slots])) / params.alpha
            pull[slots] += slope - step * weights
            squares[slots] += slope**2
    return weights_at(np.arange(size))


def fit_quality(documents: DataFrame, labels: DataFrame, params: QualityParams = QualityParams()) -> bytes:
    """Fit on a bounded sample of ``labels`` (doc_id, quality) and return the weights as bytes."""
    sample = bounded_sample(documents, labels.select("doc_id", F.col("quality").alias("label")), params.training_rows)
    return fit_in_one_task(sample, lambda texts, marks: fit_weights(texts, marks, params))


def _scores(texts: pa.Array, weights: np.ndarray, bits: int) -> np.ndarray:
    slots, first = feature_slots(texts, bits)
    sums = np.diff(np.append(0.0, np.cumsum(weights[slots], dtype=np.float64))[first])
    return logistic(sums / np.sqrt(np.maximum(1, np.diff(first))) + weights[-1])


def score_quality(documents: DataFrame, model: bytes, params: QualityParams = QualityParams()) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 from ``params.threshold`` on)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema["doc_id"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.frombuffer(shared.value, np.float32)
        for batch in batches:
            for low, high in text_blocks(batch["text"]):
                scores = _scores(batch["text"][low:high], weights, params.bits)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][low:high], pa.array(scores)], ["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= params.threshold).cast("int"))


def keep_good(documents: DataFrame, model: bytes, params: QualityParams = QualityParams()) -> DataFrame:
    """The rows of ``documents`` that score at least ``params.threshold``, whole and with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.frombuffer(shared.value, np.float32)
        for batch in batches:
            for low, high in text_blocks(batch["text"]):
                good = _scores(batch["text"][low:high], weights, params.bits) >= params.threshold
                yield batch.slice(low, high - low).filter(pa.array(good))

    return documents.mapInArrow(keep, documents.schema)
