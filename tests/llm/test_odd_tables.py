"""Null and repeated ids, null columns and clashing column names. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chargeline.llm import bpe, fingerprints, licenses, main_text, near_texts, near_vectors, packing, quality, toxicity, warc
from chargeline.llm.tokens import default_ranks_path

CLASHES = ["band", "digest", "first", "component", "piece", "length", "_slot", "marks", "_range", "y", "score", "kept", "hour", "n"]
TEXTS = [(None, "no id here at all"), (None, None), (7, "a text that is kept twice as is"), (7, "a text that is kept twice as is"), (8, None), (2**60 + 1, "large id"), (9, "")]


def with_clashes(df):
    # One partition, so that null and large ids meet in one batch.
    return df.coalesce(1).withColumns({c: F.lit("x") for c in CLASHES})


@pytest.fixture(scope="module")
def odd_docs(spark):
    return with_clashes(spark.createDataFrame(TEXTS, "doc_id long, text string"))


@pytest.fixture(scope="module")
def odd_labels(spark):
    return with_clashes(spark.createDataFrame([(None, 1, 1), (7, None, None), (7, 1, 0), (7, 0, 1), (8, 1, None)], "doc_id long, quality int, toxic int"))


def ids(df, column="doc_id"):
    return sorted((r[0] for r in df.select(column).collect()), key=lambda v: (v is not None, v))


def test_every_document_comes_back_once(odd_docs, odd_labels):
    path, want = default_ranks_path(), sorted((i for i, _ in TEXTS), key=lambda v: (v is not None, v))
    assert ids(quality.quality_scores(odd_docs, odd_labels)) == want
    assert ids(toxicity.toxicity_scores(odd_docs, odd_labels)) == want
    assert ids(licenses.license_report(odd_docs)) == want
    assert ids(bpe.bpe_round_trip(odd_docs, path)) == want
    assert ids(packing.packed_documents(odd_docs, path)) == want
    assert ids(fingerprints.with_fingerprint(odd_docs, "text", "f")) == want


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = near_texts.near_duplicates(odd_docs).collect()
    assert {(r["doc_id"], r["class_id"]) for r in rows if r["doc_id"] is not None} == {(7, 7), (8, 8), (9, 8), (2**60 + 1, 2**60 + 1)}
    assert len(rows) == len(TEXTS)


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    same = "a text that is kept once however often it comes"
    rows = [(None, "clean words without any id"), (None, "more clean words of another kind"), (None, same), (9, same), (7, same), (7, same), (7, "other words under a repeated id")]
    docs = with_clashes(spark.createDataFrame(rows, "doc_id long, text string"))
    left = corpus_pipeline.keep_one_of_each(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], rows[1], rows[4], rows[6]], key=str)


def test_pages_and_vectors_with_odd_rows(spark):
    pages = [(None, None, None), (None, "u", "<p>a</p>"), (3, None, "<p>b</p>"), (3, None, "<p>b</p>"), (2**60 + 1, "u", "c" * 2000)]
    pages = with_clashes(spark.createDataFrame(pages, "page_id long, url string, html string"))
    want = [None, None, 3, 3, 2**60 + 1]
    assert ids(main_text.main_texts(pages), "page_id") == want
    assert ids(warc.archived_pages(pages), "page_id") == want
    vectors = [(None, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None), (2**60 + 1, [0.0, 1.0])]
    vectors = with_clashes(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    assert ids(near_vectors.near_vectors(vectors), "vec_id") == [None, 3, 3, 4, 2**60 + 1]


def test_stages_keep_the_columns_of_odd_tables(spark, odd_docs, odd_labels, tmp_path):
    odd_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd_docs.columns
    assert corpus_pipeline.pack(spark, docs, str(tmp_path)).count() == docs.count()
