"""Every stage keeps the documents' columns and drops what it has to, odd rows included."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline

#: Columns named like results of the operators.
SCHEMA = "doc_id long, text string, score double, n_words int, n_removed string, kept_text string, place int, n_chars int"
PASSAGE = " ".join(f"p{i}" for i in range(60))
#: Invented documents: repeated rows, copies without an id, a shared passage.
ROWS = [
    (5, "same  text", 0.5), (2, "same text", 0.6), (2, "same text", 0.6), (None, "same text", 0.7), (None, "no id", 0.1), (None, "no id", 0.1),
    (3, None, None), (4, "", 1.0), (7, f"start {PASSAGE}", 0.2), (8, f"{PASSAGE} end", 0.3),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, 1, "a", "b", 7, len(t or "")) for i, t, s in ROWS], SCHEMA)


def test_one_row_of_equal_texts_stays(spark, docs):
    kept = pipeline.drop_exact_copies(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows = Counter((r.doc_id, r.text, r.score, r.place) for r in kept.collect())
    assert rows == Counter([
        (2, "same text", 0.6, 7), (None, "no id", 0.1, 7), (3, None, None, 7), (7, f"start {PASSAGE}", 0.2, 7), (8, f"{PASSAGE} end", 0.3, 7),
    ])


def test_near_copies_leave_one(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(9, " ".join(words)), (1, " ".join([*words[:-1], "x"])), (None, "a b c d e f"), (4, "other words " * 9)]
    kept = pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, None, 4}


def test_repeated_passages_go_and_columns_stay(spark, docs):
    rows = {r.doc_id: r for r in pipeline.drop_repeated_passages(spark, docs.where("doc_id > 2 and doc_id <> 5"), "").collect()}
    assert (rows[7].text, rows[8].text, rows[8].n_chars) == (f"start {PASSAGE}", "end", 3)
    assert (rows[8].n_words, rows[8].n_removed, rows[8].kept_text, rows[3].text) == (1, "a", "b", None)


def test_toxic_documents_go_and_a_score_column_stays(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").selectExpr("doc_id", "text", "'own' as score")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    kept = pipeline.drop_toxic(spark, docs, sf_mid).collect()
    gone = {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept}
    assert {r.score for r in kept} == {"own"}
    assert sum(labels.get(i) == 1 for i in gone) > 25 and sum(labels.get(i) == 0 for i in gone) < 3


def test_an_empty_table_passes_every_stage(spark, sf_small, docs):
    rows = docs.limit(0)
    for _, stage in pipeline.STAGES:
        rows = stage(spark, docs.limit(0), sf_small)
        assert rows.count() == 0
