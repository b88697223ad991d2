"""Removal of passages that a document with a smaller id already holds.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Strings are judged on the input, and never cross
documents.

Each string has an anchor: of the short grams in it, that with the least hash.
Equal strings have equal anchors, wherever they are. Documents are dealt into
batches, and three exchanges between batches and shards find the answer:

1. Batches tell shards the anchors they hold; shards reply which of them occur
   in more than one document.
2. Batches send the passages around those anchors, each distinct one once. A
   shard sorts all suffixes of its passages. Suffixes next to each other with a
   long enough common prefix hold the same string. The shard replies with the
   smallest document id of each string.
3. Batches remove what the replies cover.

Shards hear from batches, not from documents, so a passage that a third of all
documents share is one entry per batch.

Odd rows: a null text is empty. A text shorter than ``length`` loses nothing. A
null id counts as greater than all others, and equal ids never remove from each
other. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.llm.memory import release_memory
from martwright.llm.suffix_array import common_prefixes, sort_suffixes
from martwright.llm.words import hash_ranges, mix, text_bytes

_GRAM = 16
_STARTS = 1 << 21  # strings looked at in one go
_LAST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PassageParams:
    """``length`` is that of a string in bytes, at least 18."""

    length: int = 50
    batch_bytes: int = 16 << 20
    shard_bytes: int = 4 << 20


class Passages(NamedTuple):
    """Runs of string starts with one anchor: first and last start, the anchor's hash and the whole passage's."""

    low: np.ndarray
    high: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


def find_passages(data: np.ndarray, offsets: np.ndarray, length: int) -> Passages:
    """All passages of texts that lie end to end."""
    starts = np.ones(len(data), bool)  # where a string of full length begins
    for end in range(1, length):
        starts[np.maximum(offsets[1:] - end, offsets[:-1])[offsets[1:] > offsets[:-1]]] = False
    found = [Passages(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64)))]
    for begin in range(0, len(data), _STARTS):
        part = data[begin : begin + _STARTS + length - 1]
        valid = np.flatnonzero(starts[begin : begin + _STARTS])
        if not len(valid):
            continue
        grams = part.astype(np.uint64)
        for step in (1, 2, 4, 8):
            grams = grams[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 2**64)) + grams[step:]
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        least = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        span, width = 1, length - _GRAM + 1
        while span < width:  # the least of ever more grams from each position on
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        anchor = (least[valid] & np.uint64(0xFFFFFF)).astype(np.int64)
        new = np.ones(len(valid), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1] + 1)
        low, high = valid[new], valid[np.append(np.flatnonzero(new)[1:], len(valid)) - 1]
        hashes = hash_ranges(part, low, high + length)
        found.append(Passages(low + begin, high + begin, mix(grams[anchor[new]]), hashes))
    return Passages(*(np.concatenate(parts) for parts in zip(*found, strict=True)))


def _pack(values: np.ndarray, kind: str, ends: np.ndarray) -> pa.Array:
    """Slices of the values up to each end as binary rows."""
    values = values.astype(kind)
    return pa.array([part.tobytes() for part in np.split(values, ends[:-1])], pa.binary())


def _join(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _slots(anchors: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and 32-bit code of each anchor. Equal codes of different anchors only cause needless passages."""
    return (anchors % np.uint64(shards)).astype(np.int64), (anchors // np.uint64(shards)).astype("<u4")


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return pc.fill_null(column.combine_chunks(), _LAST).to_numpy(zero_copy_only=False)


def _batch(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, Passages, np.ndarray]:
    """Bytes and offsets of a batch, its passages, and the row that each is in."""
    release_memory()
    data, offsets = text_bytes(pa.concat_arrays(table["text"].cast(pa.large_string()).chunks))
    passages = find_passages(data, offsets, length)
    return data, offsets, passages, np.searchsorted(offsets, passages.low, "right") - 1


def _tell_anchors(table: pa.Table, params: PassageParams, shards: int) -> pa.Table:
    _, _, passages, rows = _batch(table, params.length)
    shard, codes = _slots(passages.anchors, shards)
    order = np.argsort(shard << 32 | codes.astype(np.int64), kind="stable")  # rows stay in order
    shard, codes, rows = shard[order], codes[order], rows[order]
    new = np.ones(len(order), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (shard[1:] != shard[:-1])
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(order)) - 1
    several = rows[firsts] != rows[lasts] if len(order) else np.zeros(0, bool)
    sent, begins = np.unique(shard[firsts], return_index=True)
    ends = np.append(begins[1:], len(firsts))
    return pa.table(
        {
            "shard": pa.array(sent, pa.int64()),
            "batch": pa.array(np.full(len(sent), table["batch"][0].as_py()), pa.int64()),
            "codes": _pack(codes[firsts], "<u4", ends) if len(sent) else pa.array([], pa.binary()),
            "several": _pack(several, "u1", ends) if len(sent) else pa.array([], pa.binary()),
        }
    )


def _reply_shared(table: pa.Table) -> pa.Table:
    codes, several = _join(table["codes"], "<u4"), _join(table["several"], "u1")
    distinct, place, counts = np.unique(codes, return_inverse=True, return_counts=True)
    shared = (counts > 1) | (np.bincount(place, several, len(distinct)) > 0)
    ends = np.cumsum([len(own) // 4 for own in table["codes"].to_pylist()])
    parts = zip(np.split(codes, ends[:-1]), np.split(shared[place], ends[:-1]), strict=True)
    return table.select(["shard", "batch"]).append_column("codes", pa.array([c[s].tobytes() for c, s in parts], pa.binary()))


def _send_passages(table: pa.Table, replies: pa.Table, params: PassageParams, shards: int) -> pa.Table:
    schema = pa.schema(
        [("shard", pa.int64()), ("batch", pa.int64()), *((c, pa.binary()) for c in ("text", "sizes", "hashes", "lows"))]
    )
    if not table.num_rows or not replies.num_rows:
        return schema.empty_table()
    data, _, passages, rows = _batch(table, params.length)
    shard, codes = _slots(passages.anchors, shards)
    sizes = [len(own) // 4 for own in replies["codes"].to_pylist()]
    shared = np.repeat(replies["shard"].to_numpy(), sizes) << 32 | _join(replies["codes"], "<u4").astype(np.int64)
    shared.sort()
    wanted = shard << 32 | codes.astype(np.int64)
    chosen = np.flatnonzero(np.append(shared, -1)[np.searchsorted(shared, wanted)] == wanted)
    ids = _ids(table["doc_id"])[rows[chosen]]
    order = np.lexsort((ids, passages.hashes[chosen], shard[chosen]))
    chosen, ids = chosen[order], ids[order]
    new = np.ones(len(chosen), bool)
    new[1:] = passages.hashes[chosen[1:]] != passages.hashes[chosen[:-1]]
    chosen, ids = chosen[new], ids[new]
    if not len(chosen):
        return schema.empty_table()
    sent, begins = np.unique(shard[chosen], return_index=True)
    ends = np.append(begins[1:], len(chosen))
    low, high = passages.low[chosen], passages.high[chosen] + params.length
    texts = [
        b"".join(data[a:b].tobytes() for a, b in zip(low[i:j], high[i:j], strict=True)) for i, j in zip(begins, ends, strict=True)
    ]
    columns = [
        pa.array(sent), pa.array(np.full(len(sent), table["batch"][0].as_py())), pa.array(texts, pa.binary()),
        _pack(high - low, "<u4", ends), _pack(passages.hashes[chosen], "<u8", ends), _pack(ids, "<i8", ends),
    ]
    return pa.Table.from_arrays(columns, schema=schema)


def smallest_owners(text: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each position of passages that lie end to end, the least owner of a passage with the same string.

    Positions without a whole string keep their own passage's owner.
    """
    ends = np.cumsum(sizes)
    lows = np.repeat(owners, sizes)
    order = sort_suffixes(text, length)
    order = order[order + length <= np.repeat(ends, sizes)[order]]
    if len(order):
        heads = np.flatnonzero(common_prefixes(text, order, length) < length)
        least = np.minimum.reduceat(lows[order], heads)
        lows[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    return lows


def _reply_owners(table: pa.Table, length: int) -> pa.Table:
    """Per batch, runs of string starts (of a passage, from, to) that have a smaller owner outside."""
    release_memory()
    texts, sizes = _join(table["text"], "u1"), _join(table["sizes"], "<u4").astype(np.int64)
    hashes, lows = _join(table["hashes"], "<u8"), _join(table["lows"], "<i8")
    begins = np.cumsum(sizes) - sizes
    order = np.lexsort((lows, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    kept = order[new]
    text = np.concatenate([texts[begins[k] : begins[k] + sizes[k]] for k in kept])
    owners = smallest_owners(text, sizes[kept], lows[kept], length)

    place = np.repeat(np.arange(len(kept)), sizes[kept])
    inside = np.arange(len(text)) - np.repeat(np.cumsum(sizes[kept]) - sizes[kept], sizes[kept])
    starts = np.flatnonzero(inside + length <= sizes[kept][place])
    edge = np.ones(len(starts), bool)
    edge[1:] = (place[starts[1:]] != place[starts[:-1]]) | (owners[starts[1:]] != owners[starts[:-1]])
    heads = np.flatnonzero(edge)
    tails = np.append(heads[1:], len(starts)) - 1
    run_place, run_from, run_to = place[starts[heads]], inside[starts[heads]], inside[starts[tails]] + 1
    run_low = owners[starts[heads]]
    first_run = np.searchsorted(run_place, np.arange(len(kept) + 1))

    asked = np.searchsorted(hashes[kept], hashes)  # each batch gets the runs of what it sent
    counts = np.diff(first_run)[asked]
    sender = np.repeat(np.arange(len(hashes)), counts)
    run = np.arange(len(sender)) - np.repeat(np.cumsum(counts) - counts, counts) + first_run[asked][sender]
    useful = run_low[run] < lows[sender]
    sender, run = sender[useful], run[useful]
    per_batch = np.cumsum([len(own) // 8 for own in table["hashes"].to_pylist()])
    ends = np.searchsorted(sender, per_batch)
    return pa.table(
        {
            "batch": table["batch"],
            "hashes": _pack(hashes[sender], "<u8", ends),
            "starts": _pack(run_from[run], "<u4", ends),
            "stops": _pack(run_to[run], "<u4", ends),
            "lows": _pack(run_low[run], "<i8", ends),
        }
    )


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (k, i) with first[k] <= i < last[k]."""
    counts = last - first
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]


def _remove(table: pa.Table, replies: pa.Table, params: PassageParams, with_text: bool) -> Iterator[dict]:
    data, offsets, passages, rows = _batch(table, params.length)
    ids = _ids(table["doc_id"])
    edges = np.zeros(len(data) + 1, np.int32)

    def cover(first: np.ndarray, last: np.ndarray) -> None:
        np.add.at(edges, first, 1)
        np.add.at(edges, last + params.length, -1)

    order = np.lexsort((ids[rows], passages.hashes))  # copies within the batch
    hashes = passages.hashes[order]
    least = ids[rows[order]][np.searchsorted(hashes, hashes)]
    again = order[least < ids[rows[order]]]
    cover(passages.low[again], passages.high[again])
    if replies.num_rows:
        keys = _join(replies["hashes"], "<u8")
        by_key = np.argsort(keys, kind="stable")
        keys = keys[by_key]
        starts, stops, lows = (
            _join(replies[c], kind)[by_key].astype(np.int64) for c, kind in (("starts", "<u4"), ("stops", "<u4"), ("lows", "<i8"))
        )
        own, run = _expand(np.searchsorted(keys, passages.hashes), np.searchsorted(keys, passages.hashes, "right"))
        smaller = lows[run] < ids[rows[own]]
        own, run = own[smaller], run[smaller]
        cover(passages.low[own] + starts[run], passages.low[own] + stops[run] - 1)
    gone = np.cumsum(edges[:-1], out=edges[:-1]) > 0
    for i in range(len(ids)):
        own, lost = data[offsets[i] : offsets[i + 1]], gone[offsets[i] : offsets[i + 1]]
        kept = own[~lost].tobytes() if lost.any() else own.tobytes()
        row = {
            "doc_id": table["doc_id"][i].as_py(),
            "n_bytes": len(own),
            "n_removed": int(lost.sum()),
            "n_spans": int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum()),
            "kept_sha256": hashlib.sha256(kept).hexdigest(),
        }
        yield row | ({"text": kept.decode("utf-8", "ignore"), "others": table["others"][i].as_py()} if with_text else {})


def remove_repeated_passages(
    documents: DataFrame, params: PassageParams = PassageParams(), with_text: bool = False
) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, on request, text and others.

    ``text`` is what is left, without characters that lost some of their bytes.
    ``others`` holds the row's further columns, which need no join so.
    """
    total = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    batches, shards = max(1, -(-total // params.batch_bytes)), max(1, -(-total // params.shard_bytes))
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).alias("batch")
    dealt = [batch, F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    others = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text"))).alias("others")
    dealt = documents.select(*dealt, *[others] * with_text)
    by_batch = dealt.groupBy("batch")

    told = by_batch.applyInArrow(
        lambda table: _tell_anchors(table, params, shards), "shard long, batch long, codes binary, several binary"
    )
    shared = told.groupBy("shard").applyInArrow(_reply_shared, "shard long, batch long, codes binary")
    sent = by_batch.cogroup(shared.groupBy("batch")).applyInArrow(
        lambda table, replies: _send_passages(table, replies, params, shards),
        "shard long, batch long, text binary, sizes binary, hashes binary, lows binary",
    )
    owners = sent.groupBy("shard").applyInArrow(
        lambda table: _reply_owners(table, params.length), "batch long, hashes binary, starts binary, stops binary, lows binary"
    )
    columns = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    returned = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    if with_text:
        returned = returned.add("text", "string").add(dealt.schema["others"])

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        more = [("text", pa.string()), ("others", table.schema.field("others").type)] if with_text else []
        return pa.Table.from_pylist(list(_remove(table, replies, params, with_text)), pa.schema(columns + more))

    return by_batch.cogroup(owners.groupBy("batch")).applyInArrow(remove, returned)
