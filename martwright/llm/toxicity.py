"""Toxicity scores from a linear classifier on character n-grams.

A text's features are the distinct character n-grams of its lower-case form,
hashed to ``2 ** bits`` slots. Each feature is scaled by its naive Bayes
log-count ratio, the log of how much more often it occurs in toxic than in
other training texts. A logistic regression on the scaled features then sets
the weights.

Odd rows: a null text counts as empty. An empty text, or one shorter than every
n-gram, has no features and scores the model's bias. Equal texts score equally.
Without training rows of both labels every text scores the share of toxic rows
(0 if there are none). Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.training import bounded_sample, fit_in_one_task, logistic

BLOCK_CHARS = 1 << 20


@dataclass(frozen=True)
class ToxicityParams:
    """``training_rows`` bounds the labelled sample that the model is fitted on."""

    sizes: tuple[int, ...] = (4, 5)
    bits: int = 18
    training_rows: int = 6_000
    least_texts: int = 8
    smoothing: float = 1.0
    penalty: float = 3e-4
    passes: int = 6
    threshold: float = 0.7


def ngram_slots(text: str, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Distinct slots of the text's character n-grams, found a block of characters at a time."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for low in range(0, len(codes), BLOCK_CHARS):
        block = codes[low : low + BLOCK_CHARS + max(sizes) - 1].astype(np.uint64)
        rolling, length = block, 1
        slots = []
        for size in sorted(sizes):
            while length < size and len(rolling) > 1:
                rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + block[length:]
                length += 1
            if length == size:
                slots.append((rolling * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits))
        if slots:
            found.append(_distinct(np.concatenate(slots).astype(np.int64), bits))
    if len(found) > 1:
        return np.unique(np.concatenate(found))
    return found[0] if found else np.zeros(0, np.int64)


_LAST_SEEN: dict[int, np.ndarray] = {}


def _distinct(slots: np.ndarray, bits: int) -> np.ndarray:
    """One of each slot, in linear time: the position that wrote a slot's cell last stands for it."""
    cells = _LAST_SEEN.setdefault(bits, np.zeros(1 << bits, np.int32))
    places = np.arange(len(slots), dtype=np.int32)
    cells[slots] = places
    return slots[cells[slots] == places]


def fit_weights(texts: list[str], labels: np.ndarray, params: ToxicityParams) -> np.ndarray:
    """Weights by slot, already multiplied by the log-count ratios; the bias is the last entry."""
    size = 1 << params.bits
    weights = np.zeros(size + 1)
    toxic = labels.astype(bool)
    if toxic.all() or not toxic.any():
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-9, 1 - 1e-9)
        weights[-1] = np.log(share / (1 - share))
        return weights
    slots = [ngram_slots(text, params.sizes, params.bits).astype(np.int32) for text in texts]
    counts = np.zeros((2, size))
    for own, label in zip(slots, toxic, strict=True):
        counts[int(label), own] += 1
    smoothed = counts + params.smoothing
    ratio = np.log(smoothed[1] / smoothed[1].sum()) - np.log(smoothed[0] / smoothed[0].sum())
    ratio -= np.log(toxic.sum() / smoothed[1].sum()) - np.log((~toxic).sum() / smoothed[0].sum())
    ratio[counts.sum(0) < params.least_texts] = 0
    slots = [own[ratio[own] != 0] for own in slots]
    scaled, bias = _fit_logistic(slots, ratio, toxic.astype(float), params)
    weights[:-1] = scaled * ratio
    weights[-1] = bias
    return weights


def _fit_logistic(
    slots: list[np.ndarray], ratio: np.ndarray, labels: np.ndarray, params: ToxicityParams
) -> tuple[np.ndarray, float]:
    """Minibatch descent with per-weight step sizes on the ratio-scaled features."""
    weights, squares = np.zeros(len(ratio)), np.full(len(ratio), 1e-3)
    bias = float(np.log(labels.mean() / (1 - labels.mean())))
    bias_squares = 1e-3
    order = np.random.default_rng(7)
    for _ in range(params.passes):
        for batch in np.array_split(order.permutation(len(slots)), max(1, len(slots) // 64)):
            lengths = np.array([len(slots[i]) for i in batch])
            columns = np.concatenate([slots[i] for i in batch])
            rows = np.repeat(np.arange(len(batch)), lengths)
            margin = np.bincount(rows, weights[columns] * ratio[columns], len(batch)) + bias
            error = (logistic(margin) - labels[batch]) / len(batch)
            slope = np.bincount(columns, error[rows], len(ratio)) * ratio + params.penalty * weights
            squares += slope**2
            weights -= 0.05 * slope / np.sqrt(squares)
            bias_squares += error.sum() ** 2
            bias -= 0.05 * error.sum() / np.sqrt(bias_squares)
    return weights, bias


def fit_toxicity(documents: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()) -> bytes:
    """Fit on a bounded sample of ``labels`` (doc_id, toxic) and return the weights as bytes."""
    sample = bounded_sample(documents, labels.select("doc_id", F.col("toxic").alias("label")), params.training_rows)
    return fit_in_one_task(sample, lambda texts, marks: fit_weights(texts, marks, params))


def score_toxicity(documents: DataFrame, model: bytes, params: ToxicityParams = ToxicityParams()) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 from ``params.threshold`` on)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema["doc_id"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.frombuffer(shared.value, np.float32)
        for batch in batches:
            margins = np.fromiter(
                (weights[ngram_slots(text.as_py() or "", params.sizes, params.bits)].sum() for text in batch["text"]),
                np.float64,
                batch.num_rows,
            )
            scores = pa.array(logistic(margins + weights[-1]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= params.threshold).cast("int"))
