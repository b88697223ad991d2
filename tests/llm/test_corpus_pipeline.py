"""The corpus stages on small made-up documents with null and repeated ids, repeated rows and further columns."""

import os

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node long, others string"


def made_up_documents():
    """Prose of 60 words each; the quality label depends on a phrase."""
    chance = np.random.default_rng(5)
    vocabulary = ["".join(chance.choice(list("abcdefgh"), 5)) for _ in range(4000)]
    rows = []
    for i in range(120):
        words = list(chance.choice(vocabulary, 60))
        for place in (10, 25, 40, 55):
            words[place:place] = ["fine,", "indeed."] if i % 2 else ["junk", "trash"]
        rows.append((i, " ".join(words) + "."))
    good = rows[1][1]
    rows += [(1, good), (1, rows[3][1]), (None, rows[5][1].replace(" fine,", " so fine,", 1)), (None, rows[7][1] + " More words here."), (300, None), (301, "")]
    rows.append((302, "Home | News | Sport | About\n" + " ".join(chance.choice(vocabulary, 60)) + " fine, indeed."))
    return [(i, text, None if n % 5 == 0 else "en", "s", None, 0.5, n, "x") for n, (i, text) in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(120)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def texts_of(rows):
    return sorted((str(r["doc_id"]), r["text"]) for r in rows)


def test_quality_stage_keeps_whole_rows(spark, documents, data_dir):
    kept = corpus_pipeline.drop_low_quality(spark, documents, data_dir)
    assert kept.schema == documents.schema
    good = [tuple(row) for row in made_up_documents() if row[1] and "indeed." in row[1]]
    found = [tuple(row) for row in kept.collect()]
    assert set(found) <= set(good) and len(found) == len(set(found)) > 0.85 * len(good)


def test_line_stage_cuts_lines_in_place(spark, documents, data_dir):
    rows = corpus_pipeline.clean_by_lines(spark, documents, data_dir).collect()
    assert len(rows) == len(made_up_documents()) - 2  # those without a text go
    (cut,) = [row for row in rows if row["doc_id"] == 302]
    assert not cut["text"].startswith("Home") and cut["n_chars"] == len(cut["text"])


def test_one_row_of_each_group_stays(spark, documents, data_dir):
    rows = corpus_pipeline.drop_near_duplicates(spark, documents, data_dir).collect()
    texts = [row["text"] for row in rows]
    originals = {row[1] for row in made_up_documents()[:120]}
    assert len(texts) == len(set(texts)) == 120 + 3  # the groups, and the documents 300 to 302
    assert sum(text in originals for text in texts) >= 118  # of two groups the row without an id stays


def test_passages_go_where_an_id_is_greater(spark, data_dir):
    passage = "a passage that is well over fifty bytes long and stands in several documents"
    rows = [(1, f"{passage} one"), (2, f"two {passage}"), (None, f"none {passage}"), (2, f"again {passage}"), (3, passage), (4, None)]
    table = spark.createDataFrame([(*row, "en", "s", 1, 0.5, 1, "x") for row in rows], SCHEMA)
    left = corpus_pipeline.drop_repeated_passages(spark, table, data_dir)
    assert left.columns == table.columns
    assert texts_of(left.collect()) == [("1", f"{passage} one"), ("2", "again "), ("2", "two "), ("None", "none")]  # the space before it is shared with id 2


def test_all_stages_and_an_empty_table(spark, data_dir, documents):
    placed = corpus_pipeline.run(spark, data_dir).collect()
    assert len({row["doc_id"] for row in placed}) > 50 and all(row["length"] <= 4096 for row in placed)
    assert "TOKENIZER_DIR" in os.environ
    docs = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0
