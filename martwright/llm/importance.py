"""Importance resampling of documents towards a target corpus, by hashed word n-grams.

Every run of one to three words is a feature, and the CRC-32 of its UTF-8 bytes
picks one of a fixed number of buckets. A bucket that is more common in the target
than in the corpus has a positive gain, and a document's weight is the sum over its
features. Documents are then drawn without replacement by weight plus seeded noise.

CRC-32 works through the bytes in order, so the CRC of a feature continues that of
its first words. Frequent words and pairs are counted over the whole corpus and
their CRCs are shared with all tasks; the CRCs of other features are computed from
their bytes. The frequent ones only save work: bucket totals are exact either way.

Odd rows: null and empty texts have no features and weight 0. Null ids count as empty
text in the seeded noise. Repeated rows are drawn one by one. A corpus or target
without features has totals of 0. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.words import text_blocks, text_bytes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.array([b > 127 or chr(b).isdigit() or chr(b).islower() for b in range(256)])
_STEPS = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ np.uint32(zlib.crc32(b"\0"))
_FULL = np.uint32(0xFFFFFFFF)
_SHORT = 24  # bytes; the few longer words are read one at a time


@dataclass(frozen=True)
class ImportanceParams:
    """``frequent_share``: words and pairs with at least this share of a block's words are candidates for the shared
    list, which holds at most the inverse of it."""

    buckets: int = 10_000
    frequent_share: float = 2e-4
    least_words: int = 20
    percent: int = 5
    seed: int = 42


class Frequent(NamedTuple):
    """Frequent words with their CRCs, and frequent pairs (two places in ``words``, as one sorted number) with theirs."""

    words: pa.Array
    word_crcs: np.ndarray
    pairs: np.ndarray
    pair_crcs: np.ndarray


class Words(NamedTuple):
    """The lower-case words of some texts: their bytes end to end, offsets, and where each text's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Words are runs of digits, letters a to z and all characters beyond ASCII; A to Z count as a to z."""
    data, text_offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = text_offsets[:-1][text_offsets[:-1] < text_offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    kept = np.cumsum(inside)
    offsets = np.append(kept[starts] - 1, kept[-1] if len(kept) else 0).astype(np.int64)
    return Words(data[inside], offsets, np.searchsorted(starts, text_offsets))


def _as_arrow(words: Words) -> pa.Array:
    buffers = [None, pa.py_buffer(words.offsets), pa.py_buffer(np.ascontiguousarray(words.data))]
    return pa.Array.from_buffers(pa.large_binary(), len(words.offsets) - 1, buffers)


def extend(crcs: np.ndarray, which: np.ndarray, words: Words, space: bool) -> np.ndarray:
    """Continue each CRC with the word ``which`` points to, after a space if asked."""
    state = crcs ^ _FULL
    if space:
        state = _STEPS[(state ^ np.uint32(0x20)) & np.uint32(255)] ^ (state >> np.uint32(8))
    low = words.offsets[which]
    size = words.offsets[which + 1] - low
    for i in np.flatnonzero(size > _SHORT):
        state[i] = zlib.crc32(words.data[low[i] : low[i] + size[i]], int(state[i] ^ _FULL)) ^ 0xFFFFFFFF
    left = np.flatnonzero(size <= _SHORT)
    for step in range(_SHORT):
        left = left[size[left] > step]
        if not len(left):
            break
        now = state[left]
        state[left] = _STEPS[(now ^ words.data[low[left] + step]) & np.uint32(255)] ^ (now >> np.uint32(8))
    return state ^ _FULL


def feature_buckets(words: Words, frequent: Frequent, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature, and the text that holds it."""
    count = len(words.offsets) - 1
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    known = pc.fill_null(pc.index_in(_as_arrow(words), frequent.words), -1).to_numpy().astype(np.int64)
    crcs = np.zeros(count, np.uint32)
    head = known >= 0
    crcs[head] = frequent.word_crcs[known[head]]
    tail = np.flatnonzero(~head)
    crcs[tail] = extend(crcs[tail], tail, words, space=False)

    second = np.flatnonzero(text[1:] == text[:-1]) + 1
    keys = np.where(head[second - 1] & head[second], known[second - 1] * len(frequent.words) + known[second], -1)
    place = np.minimum(np.searchsorted(frequent.pairs, keys), max(0, len(frequent.pairs) - 1))
    shared = frequent.pairs[place] == keys if len(frequent.pairs) else np.zeros(len(keys), bool)
    pairs = np.zeros(len(second), np.uint32)
    pairs[shared] = frequent.pair_crcs[place[shared]]
    pairs[~shared] = extend(crcs[second[~shared] - 1], second[~shared], words, space=True)

    longer = np.flatnonzero(second[1:] == second[:-1] + 1)
    third = second[longer + 1] if len(longer) else second[:0]
    triples = extend(pairs[longer], third, words, space=True)
    return np.concatenate([crcs, pairs, triples]) % np.uint32(buckets), np.concatenate([text, text[second], text[third]])


def frequent_features(documents: DataFrame, params: ImportanceParams) -> Frequent:
    """The most frequent words and pairs of all texts.

    A feature with the given share of all words has it in some block too, so
    blocks report only those. What reaches the driver is bounded by the share.
    """
    share = params.frequent_share

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_blocks(batch["text"]):
                words = split_words(batch["text"][low:high])
                coded = _as_arrow(words).dictionary_encode()
                codes, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary
                if not len(codes):
                    continue
                least = max(2, share * len(codes))
                counts = np.bincount(codes, minlength=len(names))
                often = np.flatnonzero(counts >= least)
                yield _counted(names.take(pa.array(often)), None, counts[often])
                inner = np.ones(len(codes), bool)
                inner[words.first[:-1][words.first[:-1] < len(codes)]] = False
                both = inner[1:] & (counts[codes[1:]] >= least) & (counts[codes[:-1]] >= least)
                keys, sums = np.unique(codes[:-1][both] * len(names) + codes[1:][both], return_counts=True)
                keys, sums = keys[sums >= least], sums[sums >= least]
                yield _counted(names.take(pa.array(keys // len(names))), names.take(pa.array(keys % len(names))), sums)

    counted = documents.select("text").mapInArrow(run, "word binary, next binary, n long")
    totals = counted.groupBy("word", "next").agg(F.sum("n").alias("n"))
    most = math.ceil(1 / share)
    order = [F.desc("n"), "word", "next"]
    found = totals.where("next is null").orderBy(*order).limit(most).collect()
    rows = totals.where("next is not null").orderBy(*order).limit(most).collect()
    names = sorted(bytes(row["word"]) for row in found)
    place = {name: i for i, name in enumerate(names)}
    pairs = {}
    for row in rows:
        if row["word"] in place and row["next"] in place:
            word, following = bytes(row["word"]), bytes(row["next"])
            pairs[place[word] * len(names) + place[following]] = zlib.crc32(word + b" " + following)
    keys = sorted(pairs)
    return Frequent(
        pa.array(names, pa.large_binary()),
        np.array([zlib.crc32(name) for name in names], np.uint32),
        np.array(keys, np.int64),
        np.array([pairs[key] for key in keys], np.uint32),
    )


def _counted(words: pa.Array, following: pa.Array | None, counts: np.ndarray) -> pa.RecordBatch:
    following = pa.nulls(len(words), pa.binary()) if following is None else following.cast(pa.binary())
    return pa.RecordBatch.from_arrays([words.cast(pa.binary()), following, pa.array(counts.astype(np.int64))], ["word", "next", "n"])


def bucket_totals(texts: DataFrame, frequent, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket. ``frequent`` is a broadcast."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for low, high in text_blocks(batch["text"]):
                found, _ = feature_buckets(split_words(batch["text"][low:high]), frequent.value, buckets)
                totals += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and in the corpus, rounded down."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log(((t + 1) * (all_corpus + buckets)) / ((s + 1) * (all_target + buckets))))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def weigh(documents: DataFrame, target: DataFrame, params: ImportanceParams = ImportanceParams()) -> DataFrame:
    """One row per document: doc_id, n_words, n_features and weight."""
    context = documents.sparkSession.sparkContext
    frequent = context.broadcast(frequent_features(documents, params))
    corpus = bucket_totals(documents, frequent, params.buckets)
    gains = context.broadcast(bucket_gains(corpus, bucket_totals(target, frequent, params.buckets)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_blocks(batch["text"]):
                words = split_words(batch["text"][low:high])
                found, text = feature_buckets(words, frequent.value, params.buckets)
                weights = np.zeros(high - low, np.int64)
                order = np.argsort(text, kind="stable")
                sums = np.append(0, np.cumsum(gains.value[found[order]]))
                counts = np.bincount(text, minlength=high - low)
                ends = np.cumsum(counts)
                weights = sums[ends] - sums[ends - counts]
                columns = [batch["doc_id"][low:high], *(pa.array(c.astype(np.int64)) for c in (np.diff(words.first), counts, weights))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, folder: str, params: ImportanceParams = ImportanceParams()) -> DataFrame:
    """Add each document's score and, for the drawn ones, its rank from 1.

    Scores are stored in order, cut into ranges that one task each can hold. A
    document's rank is its place in its range after the sizes of the ranges before.
    """
    spark = weighed.sparkSession
    noted = F.concat(F.lit(f"{params.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(noted, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored = scored.withColumn("fits", F.col("n_words") >= params.least_words)
    ranges = scored.repartitionByRange(F.desc("fits"), F.desc("score"), "doc_id", "n_features")
    ranges = ranges.withColumn("range", F.spark_partition_id())
    ranges.write.parquet(f"{folder}/scored")
    stored = spark.read.schema(ranges.schema).parquet(f"{folder}/scored")

    sizes = stored.where("fits").groupBy("range").agg(F.count(F.lit(1)).alias("n")).orderBy("range").collect()
    drawn = params.percent * sum(row["n"] for row in sizes) // 100
    before, starts = 0, []
    for row in sizes:
        starts.append((row["range"], before))
        before += row["n"]
    offsets = F.broadcast(spark.createDataFrame(starts, "range int, before long"))
    in_range = Window.partitionBy("range", "fits").orderBy(F.desc("score"), "doc_id", "n_features")
    placed = stored.join(offsets, "range", "left").withColumn("place", F.col("before") + F.row_number().over(in_range))
    rank = F.when(F.col("fits") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))
