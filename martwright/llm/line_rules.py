"""Line-first cleaning: drop lines that fail a rule, then reject texts that lost too much.

Each line that holds a word is judged alone:

* punctuation: it carries at least ``decoration`` marks of ``#*$%&<>!`` per word,
  or it is long and has no sentence mark at all;
* navigation: it holds several ``|``, one for every few words;
* boilerplate: it is a short line with a stock phrase of web pages.

A text is rejected if the failed lines held more than ``most_lost`` of its word
characters. Before that, basic counts of the whole text can fail it: too few
words, or too many words inside word windows that the text repeats.

Odd rows: a null text has no lines and no words, so it fails the basic counts.
Lines end at line feeds only. Equal texts give equal results. Other columns are
ignored, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.words import SPACE, begin_of_runs, hash_lines, hash_runs, hash_words, mix, text_blocks, text_bytes

# Stock phrases of web pages, in lower case.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here to",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "we use cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; the defaults keep ordinary prose in any language."""

    decoration: float = 0.5
    long_line_words: int = 60
    bars: int = 3
    words_per_bar: int = 4
    boilerplate_words: int = 25
    most_lost: float = 0.5
    least_words: int = 20
    window: int = 8
    most_repeated_percent: int = 30


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters.encode())] = 1
    return table


_SYMBOLS, _DECORATION, _SENTENCE, _BARS = _marks("#*$%&|<>"), _marks("#*$%&<>!"), _marks(".,;:?!"), _marks("|")
# First bytes of UTF-8 characters that are not white space.
_WORD_CHARS = np.array([not SPACE[b] and b & 0xC0 != 0x80 for b in range(256)], np.uint8)
_PHRASES = re.compile(b"|".join(re.escape(phrase.encode()) for phrase in BOILERPLATE))


def _sums(table: np.ndarray, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marked bytes from each start to the next."""
    return np.add.reduceat(table[data], starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)


def _per_text(line_values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(line_values))[first])


def repeated_words(hashes: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Per text, how many words lie in a window of ``window`` words that the text holds more than once."""
    count = len(hashes) - window + 1
    if count <= 0:
        return np.zeros(len(first) - 1, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[:count] == text[window - 1 :]
    places = np.flatnonzero(inside)
    keys = mix(hash_runs(hashes, window)[places] + text[places].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(places), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, places[again], 1)
    np.add.at(edges, places[again] + window, -1)
    return _per_text(np.cumsum(edges[:-1]) > 0, first)


def judge(texts: pa.Array, rules: LineRules) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts and verdicts per text; the lines' starts, with one more at the end; and which lines fail."""
    data, offsets = text_bytes(texts)
    words = hash_words(data, offsets)
    starts, line_hashes = hash_lines(data, offsets)
    first = np.searchsorted(starts, offsets)
    word_starts = begin_of_runs((~SPACE[data]).view(np.uint8), offsets)
    line_words = np.diff(np.append(np.searchsorted(word_starts, starts), len(word_starts)))
    line_chars = _sums(_WORD_CHARS, data, starts)

    bars = _sums(_BARS, data, starts)
    fails = _sums(_DECORATION, data, starts) >= np.maximum(2, rules.decoration * line_words)
    fails |= (line_words >= rules.long_line_words) & (_sums(_SENTENCE, data, starts) == 0)
    fails |= (bars >= rules.bars) & (bars * rules.words_per_bar >= line_words)
    lowered = data.tobytes().lower()
    phrases = np.array([found.start() for found in _PHRASES.finditer(lowered)], np.int64)
    stock = np.zeros(len(starts), bool)
    stock[np.searchsorted(starts, phrases, "right") - 1] = True
    fails |= stock & (line_words <= rules.boilerplate_words)
    fails &= line_words > 0

    line_text = np.repeat(np.arange(len(texts)), np.diff(first))
    worded = np.flatnonzero(line_words > 0)
    order = worded[np.lexsort((worded, line_hashes[worded], line_text[worded]))]
    copies = np.zeros(len(starts), bool)
    copies[order[1:]] = (line_hashes[order[1:]] == line_hashes[order[:-1]]) & (line_text[order[1:]] == line_text[order[:-1]])

    counts = {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(line_chars, first),
        "n_symbols": _per_text(_sums(_SYMBOLS, data, starts), first),
        "n_dup_lines": _per_text(copies, first),
        "n_repeat_words": repeated_words(words.hashes, words.first, rules.window),
        "lost_chars": _per_text(line_chars * fails, first),
    }
    counts["base_failed"] = (counts["n_words"] < rules.least_words) | (
        100 * counts["n_repeat_words"] > rules.most_repeated_percent * counts["n_words"]
    )
    counts["kept"] = ~counts["base_failed"] & (counts["lost_chars"] <= rules.most_lost * counts["word_chars"])
    return counts, np.append(starts, len(data)), fails


def _cleaned(texts: pa.Array, starts: np.ndarray, fails: np.ndarray) -> pa.Array:
    """The texts without their failed lines; a text that loses its last line also loses the line feed before it."""
    data, offsets = text_bytes(texts)
    first = np.searchsorted(starts[:-1], offsets)
    cleaned = []
    for i in range(len(texts)):
        lines = range(first[i], first[i + 1])
        whole = data[offsets[i] : offsets[i + 1]].tobytes()
        if fails[first[i] : first[i + 1]].any():
            ends = np.append(starts[first[i] + 1 : first[i + 1]], offsets[i + 1])
            kept = b"".join(data[starts[k] : ends[k - first[i]]].tobytes() for k in lines if not fails[k])
            whole = kept.removesuffix(b"\n") if fails[first[i + 1] - 1] else kept
        cleaned.append(whole.decode("utf-8", "replace"))
    return pa.array(cleaned, pa.large_string())


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lost_chars long, base_failed boolean, kept boolean"
)


def clean_lines(documents: DataFrame, rules: LineRules = LineRules(), with_text: bool = False) -> DataFrame:
    """One row per document: doc_id, the counts, both verdicts and, on request, the cleaned text as ``text``."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_blocks(batch["text"]):
                texts = batch["text"][low:high]
                counts, starts, fails = judge(texts, rules)
                columns = {"doc_id": batch["doc_id"][low:high]} | {name: pa.array(v) for name, v in counts.items()}
                if with_text:
                    columns["text"] = _cleaned(texts, starts, fails).cast(pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {kind}, {COLUMNS}" + (", text string" if with_text else "")
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def keep_clean(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The rows of ``documents`` that are kept, with all their columns and the failed lines cut from ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for low, high in text_blocks(batch["text"]):
                part = batch.slice(low, high - low)
                counts, starts, fails = judge(part["text"], rules)
                text = _cleaned(part["text"], starts, fails).cast(part["text"].type)
                yield part.set_column(place, part.schema.field(place), text).filter(pa.array(counts["kept"]))

    return documents.mapInArrow(run, documents.schema)
