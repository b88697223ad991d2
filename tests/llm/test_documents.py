"""Document operators against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm.line_rules import clean_lines
from martwright.llm.merge_dropout import DropoutParams, MergeDropout, encode_documents
from martwright.llm.passage_dedup import PassageParams, remove_repeated_passages
from martwright.llm.quality_model import fit_quality, score_quality
from martwright.llm.similarity_join import JoinParams, similar_texts
from martwright.llm.suffix_array import common_prefixes, sort_suffixes
from martwright.llm.tokens import token_pieces
from martwright.llm.packing import PackingParams, pack_pieces
from martwright.llm.toxicity import fit_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, node long, label string, score string"


def made_up_texts():
    """Invented prose with exact copies, near copies, shared passages, repeats and odd rows."""
    chance = np.random.default_rng(1)
    vocabulary = ["".join(chance.choice(list("abcdeé"), 4)) for _ in range(300)]
    texts = [" ".join(chance.choice(vocabulary, n)) + ".\n" for n in chance.integers(1, 90, 60)]
    texts += texts[:5] + [texts[3]] * 20
    for text in [t for t in texts if len(t) > 300][:10]:
        words = text.split(" ")
        words[7] = "edited"
        texts += [" ".join(words), "Intro line.\n" + text[50:250] + " other end"]
    texts += [None, "", " \n\t", "a", "one two three", "One TWO three", "x" * 5000, "same line\nsame line\n | a | b | c\n", "▁ \U0001f600\n"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in made_up_texts()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_counts_equal_a_plain_count(documents, nothing):
    found = {row["doc_id"]: row for row in clean_lines(documents, with_text=True).collect()}
    for i, text in made_up_texts():
        text = text or ""
        words = WORD.findall(text)
        windows = {}
        for k in range(len(words) - 7):
            windows.setdefault(tuple(words[k : k + 8]), []).append(k)
        repeated = {k + j for ks in windows.values() if len(ks) > 1 for k in ks for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert clean_lines(nothing).count() == 0


def test_failed_lines_are_cut_and_lossy_texts_rejected(spark):
    prose = "This is a plain sentence with quite a few words in it, and it goes on for a while to be long enough.\n"
    more = "Another line follows here; it shares no run of eight words with the first, and says little else besides.\n"
    rows = [(1, prose + "Home | News | Sport | About\n" + more), (2, "Home | News | Sport | About us all\n" * 9 + prose)]
    found = {r["doc_id"]: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string"), with_text=True).collect()}
    assert found[1]["kept"] and found[1]["text"] == prose + more
    assert not found[2]["kept"]


def test_components_equal_brute_force(documents, nothing, scratch_dir):
    sets = {}
    for i, text in made_up_texts():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(component)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if before == component:
            break
    params = JoinParams(words=4, percent=85, shard_signatures=500)
    rows = similar_texts(documents, f"{scratch_dir}/a", params).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), component[i]) for i in sets}
    assert similar_texts(nothing, f"{scratch_dir}/b", params).count() == 0


def test_removed_passages_equal_brute_force(documents, nothing):
    texts = {i: (text or "").encode() for i, text in made_up_texts()}
    first = {}
    for i, text in texts.items():
        for k in range(len(text) - 49):
            first.setdefault(text[k : k + 50], i)
    found = remove_repeated_passages(documents, PassageParams(batch_bytes=9_000, shard_bytes=4_000))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = bytes(b for b, lost in zip(text, gone, strict=True) if not lost)
        spans = sum(1 for k in range(len(text)) if gone[k] and (k == 0 or not gone[k - 1]))
        row = rows[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(text), gone.sum(), spans)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("letters", [b"a", b"ab", bytes(range(256))])
def test_suffixes_are_in_order(letters):
    text = np.frombuffer(letters, np.uint8)[np.random.default_rng(2).integers(0, len(letters), 800)]
    text = np.concatenate([text, text[100:400]])
    order = sort_suffixes(text, 50)
    starts = [text[i : i + 50].tobytes() for i in order]
    assert sorted(order.tolist()) == list(range(len(text))) and starts == sorted(starts)
    prefixes = [len(os.path.commonprefix([a, b])) for a, b in zip(starts, starts[1:], strict=False)]
    assert common_prefixes(text, order, 50)[1:].tolist() == prefixes


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(documents, nothing, scratch_dir):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    rows = token_pieces(documents, path, end_id=1, longest=64).collect()
    for i, text in made_up_texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        cuts = [ids[k : k + 64] for k in range(0, len(ids), 64)]
        assert own == [(k, 64 * k, len(cut), zlib.crc32(cut.tobytes())) for k, cut in enumerate(cuts)]

    sizes = {k: r["length"] for k, r in enumerate(rows)}
    pieces = documents.sparkSession.createDataFrame(list(sizes.items()), "item long, length long")
    params = PackingParams(capacity=64, part_rows=100)
    packed = pack_pieces(pieces, f"{scratch_dir}/a", params).collect()
    assert sorted(r["item"] for r in packed) == sorted(sizes)
    sequences = {}
    for row in sorted(packed, key=lambda r: r["offset"]):
        assert sequences.get(row["sequence_id"], 0) == row["offset"]
        sequences[row["sequence_id"]] = row["offset"] + sizes[row["item"]]
    assert max(sequences.values()) <= 64 and len(sequences) <= 1.05 * sum(sizes.values()) / 64 + 1
    assert pack_pieces(pieces.limit(0), f"{scratch_dir}/b", params).count() == 0
    assert token_pieces(nothing, path, 1, 64).count() == 0


def test_dropout_varies_by_seed_and_decodes_exactly(documents, nothing):
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    rows = encode_documents(documents, model).collect()
    assert len(rows) == len(made_up_texts()) and all(r["lossless"] for r in rows)
    text = made_up_texts()[10][1] * 3
    plain, one, other = (MergeDropout(model, DropoutParams(d, seed)) for d, seed in ((0, 0), (0.1, 1), (0.1, 2)))
    assert one.encode([text]) == one.encode([text]) != other.encode([text])
    from sentencepiece import SentencePieceProcessor

    assert np.frombuffer(plain.encode([text])[0], "<i4").tolist() == SentencePieceProcessor(model_file=model).encode(text)
    assert one._segment_together([(0, "abcdéabcd")]) == [one._word_ids(0, "abcdéabcd")]
    assert encode_documents(nothing, model).count() == 0


def test_dropout_draws_anew_at_every_place(spark):
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    text = " ".join(["the"] * 5000)
    table = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    found = Counter((r["doc_id"], tuple(r["ids"])) for r in encode_documents(table, model).collect())
    counts = sorted(found.values())
    assert counts == [1, 1, 2] and len({hash(ids) for _, ids in found}) == 3
    decoded = MergeDropout(model)._decoded
    pieces = [decoded[i] for i in found.most_common(1)[0][0][1]]
    forms = Counter(b"|".join(pieces).replace(b"| ", b"\n ").split(b"\n"))
    # The last merge, of " t" and "he", is skipped one time in ten; earlier skips give the rarer forms.
    assert len(forms) > 4 and 0.85 < forms[b" the"] / 5000 < 0.91


def test_words_segmented_together_equal_those_segmented_alone():
    processor = MergeDropout(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", DropoutParams(0.3, 5))
    chance = np.random.default_rng(8)
    letters = [*"etaoinshrdlu  ", "é", "ß", "\u2581", "\U0001f600", "\ud800"]  # made-up words, some with a broken character
    words = ["".join(chance.choice(letters, n)) for n in chance.integers(1, 30, 500)]
    for keys in (range(1, 501), [None] * 500):
        keyed = list(zip(keys, words, strict=True))
        assert processor._segment_together(keyed) == [processor._word_ids(*own) for own in keyed]
    ids, scores = processor._ids, processor._scores
    made = processor._rank(np.array([ids["t"] << 32 | ids["h"], ids["h"] << 32 | ids["e"], ids["th"] << 32 | ids["th"], -1]))
    assert made[0] < made[2] and made[1] < made[2] and made[2] == made[3]  # the last two make no piece
    assert (made[0] < made[1]) == (scores["th"] > scores["he"])


def test_long_texts_and_space_marks_have_the_models_own_ids():
    from sentencepiece import SentencePieceProcessor

    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    plain, varied, own = MergeDropout(model, DropoutParams(0)), MergeDropout(model), SentencePieceProcessor(model_file=model)
    texts = ["one  two three " * 200, "x" * 3000 + " y", " " * 900 + "a b" + " " * 900]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in plain.encode(texts)] == own.encode(texts)
    marked = ["▁", "a▁b \ue000▁\ue000 c", "▁ ▁▁ \ue000" * 300]
    assert [varied.decode(ids) for ids in varied.encode(texts + marked)] == texts + marked
    assert np.frombuffer(plain.encode(["a▁"])[0], "<i4").tolist()[-3:] == [own.piece_to_id(f"<0x{b:02X}>") for b in "▁".encode()]


@pytest.mark.parametrize(
    ("fit", "score", "label", "mark"),
    [(fit_toxicity, score_toxicity, "toxic", "nastyword"), (fit_quality, score_quality, "quality", "fine, indeed.")],
)
def test_classifiers_find_the_mark_on_held_out_texts(spark, documents, nothing, fit, score, label, mark):
    chance = np.random.default_rng(4)
    texts = [" ".join("".join(chance.choice(list("abcdefg"), 5)) for _ in range(30)) for _ in range(400)]
    rows = [(i, f"{t} {mark} {t[:20]}" if i % 2 else t, i % 2) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    model = fit(table, table.where("doc_id < 300").select("doc_id", label))
    held_out = score(table.where("doc_id >= 300"), model).collect()
    assert sum((r["score"] > 0.5) == r["doc_id"] % 2 for r in held_out) >= 95
    odd = score(documents, model).collect()
    assert len(odd) == len(made_up_texts()) and all(0 <= r["score"] <= 1 for r in odd)
    assert score(nothing, fit(nothing, table.select("doc_id", label).limit(0))).count() == 0
