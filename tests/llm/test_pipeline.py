"""The corpus pipeline keeps the columns of its documents and packs what is left."""

import os

import corpus_pipeline
from chargeline.llm.tables import read_table


def test_stages_filter_and_pack(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read_table(spark, folder, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, folder)
        assert docs.columns == columns and 0 < docs.count() < before
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
