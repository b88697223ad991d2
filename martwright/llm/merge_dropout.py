"""Varied subword segmentations of texts by seeded merge dropout, and their exact decoding.

Pieces come from a merge-type SentencePiece model without text normalisation.
An agenda holds the possible merges of neighbouring pieces, best score first.
The new words of a batch go through their agendas together, one merge each at a
time, as array operations; very long words take theirs alone, with a heap.
Each merge taken from it is skipped with some probability, decided by a hash of
the seed, the row's doc_id and text, the word's place in the text and the merge's
turn. So a seed always gives the same segmentation, and another seed gives
another one.

No piece reaches over the start of a word, so texts are cut before their spaces
and words are segmented alone. Every place in a text draws anew, so a word varies
as often as it occurs. Only segmentations without a skipped merge are remembered.

Characters outside the vocabulary, and the mark that stands for a space, are
written as bytes, so decoding gives back every text exactly.

Odd rows: a null text is empty and has no ids. Rows with equal doc_id and text
have equal ids; copies of a text under other doc_ids vary. An empty table gives
no rows. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from martwright.llm.words import mix, text_blocks

_SPACE_MARK = "▁"
_WORD = re.compile(" +[^ ]*|[^ ]+")
_MOST_WORDS = 400_000  # remembered per Python worker
_LONG_WORD = 200
_SLOT_BITS = 20
_NEVER = 1 << 62  # in place of a merge's rank: there is none


@dataclass(frozen=True)
class DropoutParams:
    """``dropout`` is the share of merges that are skipped; 0 gives the model's own segmentation."""

    dropout: float = 0.1
    seed: int = 0


def _slot(pairs: np.ndarray) -> np.ndarray:
    """The first slot to look for each pair of pieces."""
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


class MergeDropout:
    """Segments and decodes texts with one model and one seed."""

    def __init__(self, model: str, params: DropoutParams = DropoutParams()):
        pieces = SentencePieceProcessor(model_file=model)
        self._params = params
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._bytes_ids = [0] * 256
        self._decoded: list[bytes] = []
        for i in range(len(pieces)):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self._bytes_ids[int(piece[3:5], 16)] = i
                self._decoded.append(bytes([int(piece[3:5], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i):
                self._decoded.append(b"")
            else:
                plain = piece.replace(_SPACE_MARK, " ")
                self._ids[plain], self._scores[plain] = i, pieces.get_score(i)
                self._decoded.append(plain.encode())
        self._known: dict[str, bytes] = {}
        self._index_merges()

    def _index_merges(self) -> None:
        """All pairs of pieces that make a piece, with their places in order of score, in a hash table with open slots."""
        best_first = sorted(self._ids, key=lambda piece: -self._scores[piece])
        order = {piece: rank for rank, piece in enumerate(best_first)}
        merges = [
            (self._ids[piece[:cut]] << 32 | self._ids[piece[cut:]], order[piece])
            for piece in self._ids
            for cut in range(1, len(piece))
            if piece[:cut] in self._ids and piece[cut:] in self._ids
        ]
        merges.append((-2, _NEVER >> 32))  # stands at the end for all pairs that make nothing
        self._merge_keys, self._merge_ranks = np.array(merges, np.int64).T.copy()
        self._of_rank = np.array([self._ids[piece] for piece in best_first], np.int64)
        self._slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        left, at = np.arange(len(merges) - 1), _slot(self._merge_keys[:-1])
        while len(left):
            free = left[self._slots[at[left]] < 0]
            self._slots[at[free]] = free
            left = left[self._slots[at[left]] != left]
            at[left] = (at[left] + 1) % len(self._slots)
        self._of_char = -1 - np.arange(0x110000)  # below 0: not a piece
        singles = [(ord(piece), own) for piece, own in self._ids.items() if len(piece) == 1]
        if singles:
            codes, own = np.array(singles).T
            self._of_char[codes] = own

    def _rank(self, pairs: np.ndarray) -> np.ndarray:
        """Places in order of score of what the pairs of pieces make."""
        at = _slot(pairs)
        found = self._slots[at]
        other = np.flatnonzero((self._merge_keys[found] != pairs) & (found >= 0))
        while len(other):  # the slot is taken by another pair, so look at the next one
            at[other] = (at[other] + 1) % len(self._slots)
            found[other] = self._slots[at[other]]
            other = other[(self._merge_keys[found[other]] != pairs[other]) & (found[other] >= 0)]
        return self._merge_ranks[found]

    def _skips(self, keys: np.ndarray, turn: int) -> np.ndarray:
        """Whether the merge that comes up at this turn is skipped, for each word's key."""
        return mix(keys ^ mix(np.array([turn + 1], np.uint64))) < np.uint64(self._params.dropout * (2**64 - 2**12))

    def _varied(self, keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Words that may skip a merge: without a skip, a word has fewer merges than characters."""
        varied, left, turn = np.zeros(len(keys), bool), np.arange(len(keys)), 0
        while self._params.dropout and len(left := left[sizes[left] > turn + 1]):
            skips = self._skips(keys[left], turn)
            varied[left[skips]] = True
            left, turn = left[~skips], turn + 1
        return varied

    def segment(self, word: str, key: int | None = None) -> list[str]:
        """Pieces of one word, which may begin with spaces. Without a key, no merge is skipped."""
        scores, turn = self._scores, -1
        ends = list(range(1, len(word) + 1))  # by start of a piece: its end, or 0 once merged away
        before = list(range(-1, len(word) - 1))
        agenda = [(-scores[word[i : i + 2]], i, i + 1, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in scores]
        heapq.heapify(agenda)
        while agenda:
            _, low, middle, high = heapq.heappop(agenda)
            if ends[low] != middle or middle >= len(word) or ends[middle] != high:
                continue  # one of the two pieces has changed
            turn += 1
            if key is not None and self._skips(np.array([key], np.uint64), turn)[0]:
                continue
            ends[low], ends[middle] = high, 0
            if high < len(word):
                before[high] = low
                if word[low : ends[high]] in scores:
                    heapq.heappush(agenda, (-scores[word[low : ends[high]]], low, high, ends[high]))
            left = before[low]
            if left >= 0 and word[left:high] in scores:
                heapq.heappush(agenda, (-scores[word[left:high]], left, low, high))
        found, low = [], 0
        while low < len(word):
            found.append(word[low : ends[low]])
            low = ends[low]
        return found

    def _word_ids(self, key: int | None, word: str) -> bytes:
        ids = []
        for piece in self.segment(word, key):
            own = self._ids.get(piece)
            ids += [own] if own is not None else [self._bytes_ids[b] for b in piece.encode("utf-8", "surrogatepass")]
        return np.array(ids, "<i4").tobytes()

    def _segment_together(self, keys: list[tuple[int | None, str]]) -> list[bytes]:
        """Ids of many words with their keys, all or none of them None. Every round takes the best merge from each word's agenda."""
        hashes, words = zip(*keys, strict=True)
        hashes = None if hashes[0] is None else np.array(hashes, np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        pieces = self._of_char[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        owners = own = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        low = np.arange(len(own))

        def find(spots: np.ndarray) -> np.ndarray:
            """Rank and place of merging the pieces at the spots with their successors, which are in the same word."""
            left, right = pieces[spots], pieces[spots + 1]
            return self._rank(np.where((left < 0) | (right < 0), -1, left << 32 | right)) << 32 | low[spots]

        ranks = np.full(len(own), _NEVER)
        inner = np.flatnonzero(own[1:] == own[:-1])
        ranks[inner] = find(inner)
        ids = np.full(len(own), _NEVER)  # by place: the piece that begins there in the end
        turn = 0
        while len(own):
            ends = np.flatnonzero(np.append(own[1:] != own[:-1], True)) + 1
            begins = np.append(0, ends[:-1])
            best = np.minimum.reduceat(ranks, begins)
            going = best < _NEVER
            taken = np.flatnonzero(ranks == np.repeat(np.where(going, best, -1), ends - begins))
            skipped = np.zeros(len(taken), bool) if hashes is None else self._skips(hashes[own[taken]], turn)
            turn += 1
            ranks[taken[skipped]] = _NEVER
            taken = taken[~skipped]
            pieces[taken] = self._of_rank[ranks[taken] >> 32]
            stays = np.repeat(going, ends - begins)
            over = np.flatnonzero(~stays)  # nothing left on the agenda
            ids[low[over]] = pieces[over]
            stays[taken + 1] = False
            spots = (np.cumsum(stays) - 1)[taken]
            stays = np.flatnonzero(stays)
            own, pieces, low, ranks = own[stays], pieces[stays], low[stays], ranks[stays]
            ranks[spots] = _NEVER
            around = np.concatenate([spots, spots[spots > 0] - 1])
            around = around[around + 1 < len(own)]
            around = around[own[around] == own[around + 1]]
            ranks[around] = find(around)
        kept = np.flatnonzero(ids != _NEVER)
        owners, ids = self._with_bytes(owners[kept], ids[kept])
        whole = ids.astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owners, minlength=len(keys)))).tolist()
        return [whole[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def _with_bytes(self, owners: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words with characters outside the vocabulary spelled as bytes."""
        odd = np.flatnonzero(ids < 0)
        if not len(odd):
            return owners, ids
        spelled = [[self._bytes_ids[b] for b in chr(-1 - i).encode("utf-8", "surrogatepass")] for i in ids[odd].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[odd] = [len(own) for own in spelled]
        owners, longer = np.repeat(owners, sizes), np.repeat(ids, sizes)
        longer[longer < 0] = [i for own in spelled for i in own]
        return owners, longer

    def _segment_all(self, keys: list[tuple[int | None, str]]) -> list[bytes]:
        """Ids of many words with their keys; very long words are segmented alone."""
        short = [key for key in keys if len(key[1]) <= _LONG_WORD]
        together = self._segment_together(short) if short else []
        if len(short) == len(keys):
            return together
        together = iter(together)
        return [next(together) if len(key[1]) <= _LONG_WORD else self._word_ids(*key) for key in keys]

    def encode(self, texts: list[str], names: list | None = None) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers. Equal texts vary by their names."""
        split = [_WORD.findall(" " + text) if text else [] for text in texts]
        words = list(chain.from_iterable(split))
        seeds = [
            xxhash.xxh64_intdigest(f"{name} {text}".encode("utf-8", "surrogatepass"), self._params.seed)
            for name, text in zip(names or [None] * len(texts), texts, strict=True)
        ]
        counts = np.array([len(own) for own in split], np.int64)
        ends = np.cumsum(counts)
        places = np.arange(len(words)) - np.repeat(ends - counts, counts)
        keys = mix(np.repeat(np.array(seeds, np.uint64), counts) ^ mix(places.astype(np.uint64) + np.uint64(1)))
        varied = self._varied(keys, np.fromiter(map(len, words), np.int64, len(words)))
        if len(self._known) > _MOST_WORDS:
            self._known.clear()
        new = list(set(compress(words, (~varied).tolist())).difference(self._known))
        self._known.update(zip(new, self._segment_all([(None, word) for word in new]), strict=True))
        found = list(map(self._known.get, words))
        spots = np.flatnonzero(varied)
        other = self._segment_all(list(zip(keys[spots].tolist(), compress(words, varied.tolist()), strict=True)))
        for i, ids in zip(spots.tolist(), other, strict=True):
            found[i] = ids
        return [b"".join(found[end - count : end]) for end, count in zip(ends.tolist(), counts.tolist(), strict=True)]

    def decode(self, ids: bytes) -> str:
        """The text that the ids stand for."""
        return b"".join(map(self._decoded.__getitem__, np.frombuffer(ids, "<i4").tolist()))[1:].decode("utf-8", "surrogatepass")


@lru_cache(maxsize=1)
def _processor(model: str, params: DropoutParams) -> MergeDropout:
    return MergeDropout(model, params)


def encode_documents(documents: DataFrame, model: str, params: DropoutParams = DropoutParams()) -> DataFrame:
    """One row per document: doc_id, ids, and whether decoding them gave back the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model, params)
        for batch in batches:
            for low, high in text_blocks(batch["text"]):
                texts = [text or "" for text in batch["text"][low:high].to_pylist()]
                encoded = processor.encode(texts, batch["doc_id"][low:high].to_pylist())
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
                ids = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][low:high],
                        "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids),
                        "lossless": pa.array([processor.decode(i) == t for i, t in zip(encoded, texts, strict=True)]),
                    }
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, lossless boolean")
