"""Phrases whose words meet more often than chance, mined per language.

Texts are split at punctuation and line ends into pieces, and those into words. The
corpus is cut into shards, which fit in memory and are counted one by one.

No phrase is more frequent than a part of it. So the words are counted first, then the
pairs of words that are both frequent in the whole corpus, then the phrases of three
words whose first and last two are a frequent pair, and so on. A shard passes on a
number for each of its phrases of that length, so what is shuffled grows with the text
and not with the number of shards. The frequent phrases are known to the next step as
a filter of fixed size, which may let a few more through. The last step counts the
phrases themselves and not their hashes, so those fail the support there.

Odd rows: null and empty texts have no words. A null language is ``und``. Repeated
rows and ids count as often as they occur. An empty table gives no phrases. Other
columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.memory import release_memory
from martwright.llm.tables import stored_table
from martwright.llm.words import hash_ranges, mix, text_blocks, text_bytes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_KIND = np.full(256, 2, np.uint8)  # 0: ends a piece, 1: blank, 2: part of a word
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 0
_KIND[[*b" \t"]] = 1
_SLICE_BITS = 1 << 15  # of the filter, in one row
_RANKED_PARTS = 64  # of a language, ranked apart first


@dataclass(frozen=True)
class PhraseParams:
    """``shards`` is their number as long as they fit ``shard_bytes``, which one may exceed by half; ``filter_bits`` is a power of two."""

    support: int = 100
    longest: int = 5
    top: int = 2000
    shards: int = 24
    shard_bytes: int = 16 << 20
    filter_bits: int = 1 << 26


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Languages and texts of one shard after the other.

    A shard is only split off once half as much again is there. So no small one is
    left over at the end, which would pass on nearly as many phrases as it has words.
    """
    parts, sizes = [], []
    for batch in batches:
        for low, high in text_blocks(batch["text"], shard_bytes // 4):
            parts.append(batch.slice(low, high - low))
            sizes.append(pc.sum(pc.binary_length(parts[-1]["text"])).as_py() or 0)
            while len(parts) > 1 and sum(sizes) > shard_bytes * 3 // 2:
                upto = max(1, int(np.searchsorted(np.cumsum(sizes), shard_bytes, "right")))
                first, parts = parts[:upto], parts[upto:]
                sizes = sizes[upto:]
                yield _joined(first)
                release_memory()
    if parts:
        yield _joined(parts)
    release_memory()


def _joined(parts: list[pa.RecordBatch]) -> tuple[pa.Array, pa.Array]:
    """Languages and texts of all parts in one piece each. Empties the list, so that the batches behind it can go."""
    whole = pa.Table.from_batches(parts)
    parts.clear()
    return whole["lang"].combine_chunks(), whole["text"].combine_chunks()


class Words(NamedTuple):
    """The words of a shard: their text, the place of their document, and whether the next word is in the same piece."""

    spelled: pa.Array
    text: np.ndarray
    follows: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lower-case words in text order; A to Z count as a to z. Works block by block, so it adds little to the texts."""
    spelled, owners, same_piece = [], [], []
    for low, high in text_blocks(texts):
        data, offsets = text_bytes(texts[low:high])
        data = _LOWER[data]
        kinds = _KIND[data]
        inside = kinds == 2
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        text = np.searchsorted(offsets, starts, "right") - 1
        piece = np.cumsum(kinds == 0, dtype=np.int32)[starts]
        kept = np.cumsum(inside, dtype=np.int32)
        bounds = np.append(kept[starts] - 1, kept[-1] if len(kept) else 0).astype(np.int32)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])]
        spelled.append(pa.Array.from_buffers(pa.binary(), len(starts), buffers))
        owners.append((text + low).astype(np.int32))
        same_piece.append(np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), np.zeros(min(1, len(starts)), bool)))
    if not spelled:
        return Words(pa.array([], pa.large_binary()), np.zeros(0, np.int32), np.zeros(0, bool))
    coded = pa.chunked_array(spelled).dictionary_encode().combine_chunks()
    return Words(coded, np.concatenate(owners), np.concatenate(same_piece))


class Phrases(NamedTuple):
    """The different phrases of one length in a shard. ``spell`` gives their languages and texts while they are the latest."""

    length: int
    hashes: np.ndarray
    counts: np.ndarray
    spell: Callable[[], tuple[pa.Array, pa.Array]]


def mine(langs: pa.Array, texts: pa.Array, longest: int, likely: np.ndarray) -> Iterator[Phrases]:
    """Yield the phrases of each length whose hashes are in the filter, and all that remain of the greatest length.

    A phrase is only counted if those without its first and without its last word
    are in the filter. First comes an empty phrase for each language, with the
    number of its words.
    """
    words = split_words(texts)
    if not len(words.spelled):
        return
    codes, names = words.spelled.indices.to_numpy(), words.spelled.dictionary
    name_bytes, name_ends = text_bytes(names)
    name_hashes = hash_ranges(name_bytes, name_ends[:-1], name_ends[1:])
    spoken = langs.dictionary_encode()
    ids = spoken.indices.to_numpy()[words.text]  # of the phrase that begins at each place
    counts = np.bincount(ids, minlength=len(spoken.dictionary))
    hashes = np.zeros(len(counts), np.uint64)
    yield Phrases(0, hashes, counts, lambda: (spoken.dictionary, pa.array([b""] * len(counts), pa.binary())))

    places = np.arange(len(codes), dtype=np.int32)
    for length in range(1, longest + 1):
        keys = pa.array(ids.astype(np.int64) * len(names) + codes[places + (length - 1)]).dictionary_encode()
        ids, distinct = keys.indices.to_numpy(), keys.dictionary.to_numpy()
        del keys
        before, last = np.divmod(distinct, len(names))
        hashes = mix(hashes[before] * np.uint64(0xA0761D6478BD642F) + name_hashes[last])
        del before, last
        if length < longest:
            stay = np.flatnonzero(_in_filter(likely, hashes))
            renumbered = np.full(len(distinct), -1, np.int32)
            renumbered[stay] = np.arange(len(stay))
            ids, hashes = renumbered[ids], hashes[stay]
            places, ids = places[ids >= 0], ids[ids >= 0]
        if not len(places):
            return

        def spell() -> tuple[pa.Array, pa.Array]:
            somewhere = np.zeros(len(hashes), np.int32)
            somewhere[ids] = places
            spelled = (names.take(pa.array(codes[somewhere + k])) for k in range(length))
            return langs.take(pa.array(words.text[somewhere])), pc.binary_join_element_wise(*spelled, b" ")

        yield Phrases(length, hashes, np.bincount(ids, minlength=len(hashes)), spell)

        longer = np.append(places[1:] == places[:-1] + 1, False) & words.follows[places]
        places, ids = places[longer], ids[longer]


def _in_filter(likely: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes % np.uint64(8 * len(likely))
    return (likely[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _frequent_hashes(texts: DataFrame, length: int, likely: np.ndarray, shard_bytes: int, support: int) -> DataFrame:
    """Hashes of the phrases of one length that have the support in all texts. Shorter ones must be in the filter."""
    shared = texts.sparkSession.sparkContext.broadcast(likely)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _shards(batches, shard_bytes):
            for found in mine(langs, texts, length, shared.value):
                if found.length == length:
                    yield pa.RecordBatch.from_arrays([pa.array(found.hashes.view(np.int64)), pa.array(found.counts)], ["hash", "n"])

    counted = texts.mapInArrow(run, "hash long, n long").repartition("hash")  # few repeat in a shard, so none are summed before
    return counted.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= support).select("hash")


def likely_phrases(texts: DataFrame, folder: str, shard_bytes: int, params: PhraseParams) -> np.ndarray:
    """The filter: a bit for the hash of every frequent phrase but the longest. Stores the hashes under ``folder``."""
    likely = np.zeros((-(-params.filter_bits // _SLICE_BITS), _SLICE_BITS // 8), np.uint8)
    bit = F.pmod("hash", F.lit(8 * likely.size))
    for length in range(1, params.longest):
        hashes = _frequent_hashes(texts, length, likely.ravel(), shard_bytes, params.support)
        hashes = stored_table(hashes, f"{folder}/likely/length={length}")
        slices = hashes.groupBy(F.floor(bit / _SLICE_BITS).alias("slice"))
        found = slices.agg(F.bitmap_construct_agg(bit % _SLICE_BITS).alias("bits")).collect()
        for row in found:
            likely[row["slice"]] |= np.frombuffer(row["bits"], np.uint8)
        if not found:
            break  # nor are there longer ones
    return likely.ravel()


def frequent_phrases(documents: DataFrame, folder: str, params: PhraseParams = PhraseParams()) -> DataFrame:
    """All phrases of at most ``longest`` words with the given support: lang, phrase and n; the empty phrase counts all words.

    Hashes of frequent phrases are stored under ``folder``.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long")).alias("n")).first()["n"] or 1
    texts = texts.coalesce(max(params.shards, -(-total // params.shard_bytes)))
    shard_bytes = max(1, min(params.shard_bytes, -(-total // params.shards)))
    shared = documents.sparkSession.sparkContext.broadcast(likely_phrases(texts, folder, shard_bytes, params))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _shards(batches, shard_bytes):
            for found in mine(langs, texts, params.longest, shared.value):
                lang, phrase = found.spell()
                columns = [lang.cast(pa.string()), phrase.cast(pa.string()), pa.array(found.counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    counted = texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= params.support) | (F.col("phrase") == ""))


def collocations(documents: DataFrame, folder: str, params: PhraseParams = PhraseParams()) -> DataFrame:
    """Per language, the phrases that are most frequent compared with their parts.

    Returns lang, rank, phrase, a (its count), l and r (those of its parts at the
    weakest cut), n (all words) and score (thousandths of a * n / (l * r), rounded
    down). A phrase is left out if a longer one holds it just as often. The
    frequent phrases are stored under ``folder``.
    """
    frequent = frequent_phrases(documents, folder, params)
    frequent.write.parquet(f"{folder}/phrases")
    stored = documents.sparkSession.read.schema(frequent.schema).parquet(f"{folder}/phrases")

    words = F.split("phrase", " ")
    found = stored.where("phrase != ''").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    found = found.where(F.size("words") > 1)
    shorter = F.array(*(F.array_join(F.expr(f"slice(words, {first}, size(words) - 1)"), " ") for first in (1, 2)))
    within = found.select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    found = found.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumn("head", F.array_join(F.expr("slice(words, 1, k)"), " "))
    cuts = cuts.withColumn("rest", F.array_join(F.expr("slice(words, k + 1, size(words) - k)"), " ")).drop("words")
    cuts = cuts.join(stored.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(stored.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    all_words = stored.where("phrase = ''").select("lang", "n")
    cuts = cuts.join(F.broadcast(all_words), "lang")  # one row per language
    exact = "cast(1000 * cast(a as decimal(38, 0)) * n div (cast(l as decimal(38, 0)) * r) as long)"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r", "n")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS))], ["lang"]):  # the best of parts, then of all
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        scored = scored.withColumn("rank", place).where(F.col("rank") <= params.top)
    return scored.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
