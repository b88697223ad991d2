"""Exact Jaccard join of texts on word shingles, with PartEnum signatures.

Two sets of shingles with a high enough similarity differ in few elements,
relative to their sizes. Sets are joined within bands of sizes, and each band
has a bound on that difference. The shingles' hash domain is cut into so many
partitions that one of them must hold at most one differing shingle. Each
partition is cut into three parts, and every two of them are a signature. So two
similar sets share a signature, and only sets that do are compared.

Texts with equal sets are one node. The nodes of a signature are not paired with
each other. Each node is first compared with its hub, the node around it with
most shared buckets. Then only pairs that are still in different components
are compared. A pair in one component already needs no further link. Bit
sketches rule out most pairs before their shingles are read: a short one while
a signature's nodes are together, and one as long as the set needs for each pair
that is left. Nothing else is left out.

A 64-bit hash stands for each shingle and for each set.

Odd rows: null texts and texts without words have no shingles and link with
nothing. A text with fewer words than a shingle is one shingle. Repeated rows
share a node. A null id is kept and never is a component's id, except of rows
that link with nothing. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.components import connected_components
from martwright.llm.tables import stored_table
from martwright.llm.words import hash_runs, hash_words, mix, text_blocks, text_bytes

_PARTS, _TRIALS = 3, 12
_SKETCH_BITS = 512  # of the short sketch; the long one grows with the set
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JoinParams:
    """Texts link if 100 * shared shingles >= percent * all shingles of the two."""

    words: int = 5
    percent: int = 80
    shard_signatures: int = 1_000_000


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one text after the other, and where each begins."""
    hashes, first = hash_words(*text_bytes(texts), lower=True)
    counts = np.diff(first)
    shingles = [hash_runs(hashes, words)]
    text = np.repeat(np.arange(len(counts)), counts)
    owners = [text[: len(shingles[0])]]
    whole = owners[0] == text[words - 1 :][: len(owners[0])]
    shingles[0], owners[0] = shingles[0][whole], owners[0][whole]
    for length in range(1, words):
        short = np.flatnonzero(counts == length)
        if len(short):
            shingles.append(hash_runs(hashes, length)[first[short]])
            owners.append(short)
    values, owners = np.concatenate(shingles), np.concatenate(owners)
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))


def _set_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set: of the sum of its mixed values."""
    sums = np.append(np.uint64(0), np.cumsum(mix(values * _SPREAD)))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Largest size of each band: similar sets are in one band or in neighbouring ones."""
    tops, low = [0], 1
    while tops[-1] <= largest:
        tops.append(low * 100 // percent)
        low = tops[-1] + 1
    return np.array([*tops, low * 100 // percent])


def signatures(values: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets, and the set of each.

    A set signs for its own band and for the next one. Where too many partitions
    are thin, with all shingles in one part, the set signs again with another
    cut, and so does any similar set for which no fuller partition agrees. A
    band's spare partitions allow for twice the thin ones that its smallest sets
    are expected to have, so few sets sign again.
    """
    sizes = np.diff(first)
    tops = size_bands(percent, int(sizes.max(initial=0)))
    found, owners = [], []
    for ahead in (0, 1):
        band = np.searchsorted(tops, sizes) + ahead
        bound = (100 - percent) * 2 * tops[np.minimum(band, len(tops) - 1)] // (100 + percent)
        needed = bound // 2 + 1
        smallest = tops[np.maximum(band - 1, 0)] * percent / 100
        spares = 1 + (2 * _PARTS * needed * np.exp(-smallest * (_PARTS - 1) / (_PARTS * needed))).astype(np.int64)
        active = np.flatnonzero((sizes > 0) & (bound > 0))  # with a bound of 0 only equal sets are similar
        for trial in range(_TRIALS):
            if not len(active):
                break
            spare = spares[active]
            partitions = needed[active] + spare
            lengths = sizes[active]
            own = np.repeat(np.arange(len(active)), lengths)
            inside = np.arange(len(own)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            chosen = values[np.repeat(first[:-1][active], lengths) + inside]
            salt = mix((band[active] * 64 + trial).astype(np.uint64) * _SPREAD)
            slots = (mix(chosen ^ salt[own]) % (partitions[own] * _PARTS).astype(np.uint64)).astype(np.int64)
            begin = np.cumsum(partitions) - partitions
            places = begin[own] * _PARTS + slots
            sums = np.zeros(int(partitions.sum()) * _PARTS, np.uint64)
            np.add.at(sums, places, mix(chosen))
            held = np.bincount(places, minlength=len(sums)).reshape(-1, _PARTS)
            sums = sums.reshape(-1, _PARTS)
            pairs, pair_held = sums.sum(1)[:, None] - sums, held.sum(1)[:, None] - held  # all parts but one
            thin = np.add.reduceat((pair_held == 0).any(1), begin)
            again = thin > spare
            owner = np.repeat(np.arange(len(active)), partitions)
            use = (pair_held > 0) | (again[owner][:, None] if trial == _TRIALS - 1 else False)
            number = (np.arange(len(owner)) - begin[owner])[:, None] * _PARTS + np.arange(_PARTS)
            codes = mix(pairs + mix(salt[owner][:, None] + number.astype(np.uint64)))
            found.append(codes[use])
            owners.append(np.broadcast_to(active[owner][:, None], codes.shape)[use])
            active = active[again]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def _sketches(values: np.ndarray, first: np.ndarray, bits: np.ndarray) -> list[bytes]:
    """Per set, bits that say whether an odd number of its values falls on each; two sketches differ in no more bits than the sets in values.

    ``bits`` is the length of each sketch, a power of two. The exclusive or of a sketch's halves is the sketch of half its length.
    """
    begins = np.append(0, np.cumsum(bits))
    sizes = np.diff(first)
    spots = np.repeat(begins[:-1], sizes) + (mix(values + _SPREAD) & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(spots, minlength=begins[-1]) & 1
    packed = np.packbits(odd.astype(bool)).tobytes()
    return [packed[a:b] for a, b in zip(begins[:-1] // 8, begins[1:] // 8, strict=True)]


def _long_sketch_bits(sizes: np.ndarray) -> np.ndarray:
    """At least one bit a shingle: unrelated sets then differ in clearly more bits than similar ones may."""
    return np.maximum(_SKETCH_BITS, 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))


def _text_sets(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and node (null without shingles) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_blocks(batch["text"]):
                values, first = shingle_sets(batch["text"][low:high], words)
                sizes = np.diff(first)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][low:high],
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "node": pa.array(_set_sums(values, first), pa.int64(), mask=sizes == 0),
                    }
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, node long")


def _shared_signatures(documents: DataFrame, params: JoinParams, shards: int) -> DataFrame:
    """Rows (bucket, node) of each different set of nodes that share a signature.

    Tasks send the signatures of many texts as one row per shard, with each node
    once and its number of signatures. Near copies share many signatures, so the
    same nodes meet often; a bucket is the hash of its nodes and is kept once.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_blocks(batch["text"]):
                values, first = shingle_sets(batch["text"][low:high], params.words)
                nodes = _set_sums(values, first)
                codes, owners = signatures(values, first, params.percent)
                if not len(codes):
                    continue
                shard = (codes % np.uint64(shards)).astype(np.int64)
                order = np.lexsort((nodes[owners], shard))
                codes = (codes[order] // np.uint64(shards)).astype("<u4")
                shard, owned = shard[order], nodes[owners][order]
                new = np.ones(len(order), bool)
                new[1:] = (shard[1:] != shard[:-1]) | (owned[1:] != owned[:-1])
                runs = np.flatnonzero(new)
                lengths = np.diff(np.append(runs, len(order))).astype("<u4")
                sent, begins = np.unique(shard, return_index=True)
                edges = np.append(begins, len(order))
                run_edges = np.searchsorted(runs, edges)

                def cut(values: np.ndarray, at: np.ndarray) -> pa.Array:
                    return pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())

                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array(sent, pa.int64()),
                        "codes": cut(codes, edges),
                        "nodes": cut(owned[runs], run_edges),
                        "lengths": cut(lengths, run_edges),
                    }
                )

    def meet(table: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), "<u4")
        lengths = np.frombuffer(b"".join(table["lengths"].to_pylist()), "<u4")
        nodes = np.repeat(np.frombuffer(b"".join(table["nodes"].to_pylist()), np.int64), lengths)
        order = np.lexsort((nodes, codes))
        codes, nodes = codes[order], nodes[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (nodes[1:] != nodes[:-1])
        codes, nodes = codes[new], nodes[new]
        shared = np.zeros(len(codes), bool)
        shared[1:] = codes[1:] == codes[:-1]
        shared[:-1] |= shared[1:]
        codes, nodes = codes[shared], nodes[shared]
        if not len(codes):
            return pa.table({"bucket": pa.array([], pa.int64()), "node": pa.array([], pa.int64())})
        begins = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        sizes = np.diff(np.append(begins, len(codes)))
        groups = mix(np.add.reduceat(mix(nodes.view(np.uint64) ^ _SPREAD), begins) + sizes.astype(np.uint64)).view(np.int64)
        kept = np.zeros(len(groups), bool)
        kept[np.unique(groups, return_index=True)[1]] = True
        return pa.table({"bucket": pa.array(np.repeat(groups, sizes * kept)), "node": pa.array(nodes[np.repeat(kept, sizes)])})

    sent = documents.select("text").mapInArrow(send, "shard long, codes binary, nodes binary, lengths binary")
    return sent.groupBy("shard").applyInArrow(meet, "bucket long, node long").distinct()


def _features(documents: DataFrame, words: int) -> DataFrame:
    """node, its number of shingles, these as bytes, and its two sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_blocks(batch["text"]):
                values, first = shingle_sets(batch["text"][low:high], words)
                own = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                sizes = np.diff(first)
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": pa.array(_set_sums(values, first)),
                        "size": pa.array(sizes, pa.int64()),
                        "shingles": pa.array(own, pa.binary()),
                        "sketch": pa.array(_sketches(values, first, np.full(len(sizes), _SKETCH_BITS)), pa.binary()),
                        "long_sketch": pa.array(_sketches(values, first, _long_sketch_bits(sizes)), pa.binary()),
                    }
                )

    return documents.select("text").mapInArrow(run, "node long, size long, shingles binary, sketch binary, long_sketch binary")


def _with_both(pairs: DataFrame, features: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b) with the features of a as ``one`` and those of b as ``other``."""
    one, other = (features.select(F.col("node").alias(end), F.struct(*columns).alias(side)) for end, side in (("a", "one"), ("b", "other")))
    return pairs.select("a", "b").join(one, "a").join(other, "b").select("a", "b", "one", "other")


def _not_ruled_out(pairs: DataFrame, features: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose long sketches leave room for enough similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch[side].field("long_sketch")] for side in ("one", "other")]
            apart = []
            for x, y in zip(*sides, strict=True):
                short = min(len(x), len(y))
                x, y = (np.bitwise_xor.reduce(side.reshape(-1, short)) for side in (x, y))
                apart.append(int(np.bitwise_count(x ^ y).sum(dtype=np.int64)))
            sizes = sum(batch[side].field("size").to_numpy() for side in ("one", "other"))
            near = (100 + percent) * np.array(apart, np.int64) <= (100 - percent) * sizes
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return _with_both(pairs, features, "size", "long_sketch").mapInArrow(run, "a long, b long")


def _links(pairs: DataFrame, features: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by exact count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(*(batch[side].field("shingles") for side in ("one", "other")), strict=True):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return _with_both(pairs, features, "shingles").mapInArrow(run, "a long, b long")


def _pairs_apart(members: DataFrame, percent: int, shards: int) -> DataFrame:
    """Pairs of one bucket but different labels that the sketches do not rule out.

    Near copies share many buckets. Buckets with one least node meet in one task, which so gives most pairs only once.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        buckets, nodes, labels, sizes = (table[c].to_numpy() for c in ("bucket", "node", "label", "size"))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(nodes), -1)
        edges = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        found, seen = [], set()
        for low, high in zip(edges, np.append(edges[1:], len(nodes)), strict=True):
            group = nodes[low:high].tobytes()
            if group in seen:
                continue
            seen.add(group)
            for i in range(low, high - 1):
                rest = slice(i + 1, high)
                apart = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(1, dtype=np.int64)
                near = (100 + percent) * apart <= (100 - percent) * (sizes[rest] + sizes[i])
                partners = nodes[rest][near & (labels[rest] != labels[i])]
                found.append(np.stack([np.minimum(partners, nodes[i]), np.maximum(partners, nodes[i])], 1))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    shard = F.pmod(F.xxhash64("least"), F.lit(shards)).alias("shard")
    return members.select(shard, "*").groupBy("shard").applyInArrow(run, "a long, b long").distinct()


def similar_texts(documents: DataFrame, folder: str, params: JoinParams = JoinParams()) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Intermediate tables are stored under ``folder``.
    """

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return stored_table(rows, f"{folder}/{name}")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        near = stored(_not_ruled_out(pairs, features, params.percent), f"{name}-candidates")
        return stored(_links(near, features, params.percent), name)

    sets = stored(_text_sets(documents, params.words), "sets")
    nodes = stored(
        sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size")),
        "nodes",
    )
    total = nodes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shards = max(1, -(-total // params.shard_signatures))
    members = stored(_shared_signatures(documents, params, shards), "members")
    weights = stored(members.groupBy("node").agg(F.count(F.lit(1)).alias("weight")), "weights")
    wanted = weights.join(nodes, "node").select("doc_id")
    features = stored(_features(documents.join(wanted, "doc_id", "left_semi"), params.words).dropDuplicates(["node"]), "features")

    rank = F.struct("weight", "node")
    hubs = members.join(weights, "node").groupBy("bucket").agg(F.max(rank).alias("hub"))
    nearest = members.join(hubs, "bucket").groupBy("node").agg(F.max("hub").alias("hub"))
    to_hub = nearest.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).where("a != b")
    first_links = links(to_hub, "hub-links")
    labels = connected_components(first_links, f"{folder}/hub-components")

    labelled = weights.select("node").join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    told = members.join(labelled, "node")
    mixed = told.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("node").alias("least"))
    open_members = told.join(mixed.where("low < high").select("bucket", "least"), "bucket").join(features.select("node", "size", "sketch"), "node")
    other_links = links(stored(_pairs_apart(open_members, params.percent, shards), "pairs"), "links")
    components = connected_components(first_links.union(other_links), f"{folder}/components")

    joined = nodes.join(components, "node", "left").select("node", "doc_id", F.coalesce("label", "node").alias("label"))
    ids = joined.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    by_node = joined.join(ids, "label").select("node", "component_id")
    return sets.join(stored(by_node, "component-ids"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
