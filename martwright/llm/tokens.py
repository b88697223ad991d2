"""Token ids of whole documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from martwright.llm.memory import release_memory
from martwright.llm.words import text_blocks, text_bytes

_MOST_WORDS = 600_000  # remembered per Python worker
_MARK = b"\x01"  # between words that are encoded together; words that hold it are encoded alone
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x0A]] = True
_SENTENCE_MARKS = ".,;:!?"
_SIDES = np.array([2 if chr(b) in _SENTENCE_MARKS else b < 128 and chr(b).isalnum() for b in range(256)], np.uint8)


class WordEncoder:
    """Encodes texts by their different words and remembers the ids of words it has seen.

    It fits tokenizers that drop white space and never join characters across
    it. Then a text's ids are those of its space-separated parts in a row. If the
    tokenizer also parts sentence marks from letters and digits, so does this.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        mark = self._tokenizer.encode(_MARK.decode(), add_special_tokens=False).ids
        self._mark_id = mark[0] if len(mark) == 1 else None
        self._sides = _SIDES if self._parts_marks() else np.zeros(256, np.uint8)
        self._forget()

    def _parts_marks(self) -> bool:
        """Whether a sentence mark beside a letter or digit has the same ids as apart from it."""
        others = [chr(b) for b in range(128) if _SIDES[b] == 1]
        pairs = [pair for mark in _SENTENCE_MARKS for other in others for pair in ((mark, other), (other, mark))]
        ids = [found.ids for found in self._tokenizer.encode_batch_fast([s for a, b in pairs for s in (a + b, a, b)], add_special_tokens=False)]
        return all(ids[i] == ids[i + 1] + ids[i + 2] for i in range(0, len(ids), 3))

    def _forget(self) -> None:
        self._number: dict[bytes, int] = {}  # of each word: its ids are pool[starts[number] : starts[number + 1]]
        self._pool, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with ``end_id`` after it, and where each text's begin. Nulls are empty."""
        data, offsets = text_bytes(texts)
        inside = ~_BLANK[data]
        begins = inside.copy()
        sides = self._sides[data]
        begins[1:] &= ~inside[:-1] | (sides[1:] * sides[:-1] == 2)
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        kept = np.append(0, np.cumsum(inside))
        bounds = pa.py_buffer(np.append(kept[starts], kept[-1]))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(data[inside])])
        coded = words.dictionary_encode()
        numbers = self._numbers(coded.dictionary)[coded.indices.to_numpy()]

        lengths = np.diff(self._starts)[numbers]
        ends = np.append(0, np.cumsum(lengths))
        from_pool = np.arange(ends[-1]) + np.repeat(self._starts[numbers] - ends[:-1], lengths)
        first = ends[np.searchsorted(starts, offsets)]
        return np.insert(self._pool[from_pool], first[1:], end_id), first + np.arange(len(first))

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Numbers of the words, new ones included."""
        if len(self._number) > _MOST_WORDS:
            self._forget()
        data, bounds = text_bytes(words)
        data, bounds = data.tobytes(), bounds.tolist()
        spelled = [data[a:b] for a, b in zip(bounds, bounds[1:])]
        new = [word for word in spelled if word not in self._number]
        marked = [word for word in new if self._mark_id is None or _MARK in word]
        joined = [word for word in new if self._mark_id is not None and _MARK not in word]
        self._number.update(zip(joined + marked, range(len(self._number), len(self._number) + len(new)), strict=True))

        lines = [b" ".join(part for word in joined[i : i + 1000] for part in (word, _MARK)) for i in range(0, len(joined), 1000)]
        found = self._tokenizer.encode_batch_fast([line.decode() for line in lines + marked], add_special_tokens=False)
        ids = [np.array(encoded.ids, np.uint32) for encoded in found]
        together = np.concatenate([np.zeros(0, np.uint32), *ids[: len(lines)]])
        marks = np.flatnonzero(together == self._mark_id) if lines else np.zeros(0, np.int64)
        sizes = np.append(np.diff(np.append(-1, marks)) - 1, [len(own) for own in ids[len(lines) :]]).astype(np.int64)
        self._pool = np.concatenate([self._pool, np.delete(together, marks), *ids[len(lines) :]])
        self._starts = np.append(self._starts, self._starts[-1] + np.cumsum(sizes))
        return np.fromiter(map(self._number.__getitem__, spelled), np.int64, len(spelled))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """Pieces of at most ``longest`` tokens of every document, with ``end_id`` after its last token.

    Returns doc_id, piece (from 0), start (the document's tokens before it),
    length and ids_crc32. A null text is empty, so its only token is ``end_id``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for low, high in text_blocks(batch["text"]):
                ids, first = encoder.encode(batch["text"][low:high], end_id)
                sizes = np.diff(first)
                counts = -(-sizes // longest)
                text = np.repeat(np.arange(high - low), counts)
                pieces = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = pieces * longest
                lengths = np.minimum(sizes[text] - starts, longest)
                begins = first[text] + starts
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), (begins + lengths).tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].take(pa.array(text + low)),
                        "piece": pa.array(pieces.astype(np.int32)),
                        "start": pa.array(starts),
                        "length": pa.array(lengths),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )
        release_memory()

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(run, schema)
