"""Archives, neighbours and chats: exact round trips and brute force on small made-up rows."""

import hashlib

import numpy as np
import pytest

from martwright.llm.chat import ChatParams, chat_digests, escape, format_chats, unescape
from martwright.llm.multi_index import IndexParams, build_index, search, usable_vectors
from martwright.llm.warc import WarcParams, read_archives, record_summaries, write_archives


def test_archives_give_back_every_payload(spark, scratch_dir):
    copy = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a/ü b\r\n", copy), (2, None, copy), (7, "http://c", copy), (3, "u", None), (4, "u", ""), (5, "u", "small"), (6, "u", "small"), (8, "u", "z" * 300_001)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    archives = write_archives(table, f"{scratch_dir}/a", WarcParams(chunk_bytes=1000, file_bytes=500))
    chunks = read_archives(archives, chunk_bytes=1000)
    payloads = {}
    for row in sorted(chunks.collect(), key=lambda r: (r["record_id"], r["chunk"])):
        assert len(row["data"]) <= 1000
        payloads[row["record_id"]] = payloads.get(row["record_id"], b"") + bytes(row["data"])
        if row["record_type"] == "response":
            assert row["digest_so_far"] == hashlib.sha1(payloads[row["record_id"]]).hexdigest()
    found = {r["page_id"]: r for r in record_summaries(chunks).collect()}
    for page_id, _, html in pages:
        html, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(html), hashlib.sha1(html).hexdigest())
        revisit = page_id in (1, 2)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 7) if revisit else ("response", None))
        assert payloads[page_id] == (b"" if revisit else html)
    assert read_archives(write_archives(table.limit(0), f"{scratch_dir}/b")).count() == 0


def test_neighbours_equal_brute_force(spark, scratch_dir):
    chance = np.random.default_rng(5)
    points = chance.normal(size=(1500, 12)).astype(np.float32)
    points[100:400] = points[100]  # copies: ties go to smaller ids
    points[400:800] = points[400] + chance.normal(size=(400, 12)).astype(np.float32) / 50
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 12), (9003, [float("nan")] * 12), (9004, [None] * 12), (9005, [1.0, 2.0])]
    vectors = usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    params = IndexParams(nearest=10, vectors_per_cell=50, first_walk=50, block_rows=300)
    found = search(vectors.where("vec_id % 20 = 0"), scratch_dir, build_index(vectors, scratch_dir, params), params)
    by_query = {}
    for row in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(row["query_id"], []).append(row["vec_id"])
    exact, hits = points.astype(float), 0
    for i in range(0, 1500, 20):
        scores = (exact * exact[i]).sum(1)
        best = [j for j in np.lexsort((np.arange(1500), -scores)) if j != i][:10]
        assert len(by_query[i]) == 10 and i not in by_query[i]
        hits += len(set(best) & set(by_query[i]))
    assert hits >= 0.9 * 75 * 10
    assert by_query[200] == list(range(100, 110))
    assert search(vectors.limit(0), scratch_dir, build_index(vectors.limit(0), f"{scratch_dir}/none")).count() == 0


# Made up for the test: texts that imitate the template's own control strings.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>\nhi", r"<\|end|>", r"<\\</s>", "<<SYS>>x<</SYS>>", "<", "plain\\", ""]


def test_escaping_is_reversible(spark):
    table = spark.createDataFrame([(t,) for t in TRICKY], "text string")
    for text, escaped, back in table.select("text", escape(table.text), unescape(escape(table.text))).collect():
        assert back == text
        assert not any(mark in escaped for mark in ("<|", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


@pytest.mark.parametrize("limits", [(1024, 256), (20, 10), (8, 40)])
def test_chats_read_back_and_each_target_counts_once(spark, limits):
    rows = [(1, 0, "system", "be nice")] + [(1, k + 1, ("user", "assistant")[k % 2], t * 3) for k, t in enumerate(TRICKY * 3)]
    rows += [(2, 0, None, None), (2, 0, "assistant", "twice"), (2, 0, "assistant", "twice"), (2, None, "a|b\n%7C", "x"), (3, 5, "assistant", "word " * 400)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, window string")
    windows = format_chats(table, ChatParams(*limits))
    found = {r["conv_id"]: r for r in chat_digests(windows).collect()}
    for chat in (1, 2, 3):
        turns = [(-1 if r[1] is None else r[1], r[2] or "", r[3] or "") for r in rows if r[0] == chat]
        turns.sort()
        spoken = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        targets = "".join(text for _, role, text in turns if role == "assistant")
        row = found[chat]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(targets))
        assert row["turns_sha256"] == hashlib.sha256(spoken.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(targets.encode()).hexdigest()
    first = windows.where("conv_id = 1").collect()
    assert all(r["text"].startswith("<|system|>\nbe nice<|end|>\n") for r in first) and (limits[0] > 1000) == (len(first) == 1)
    assert chat_digests(format_chats(table.limit(0))).count() == 0
