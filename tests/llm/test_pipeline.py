"""The corpus pipeline as a whole.  All texts are made up for the tests."""

import os

import pytest

import corpus_pipeline
from wxframe.sources.tables import read_input


def test_all_stages_over_a_small_folder(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = corpus_pipeline.run(spark, data).toPandas()
    documents = {r["doc_id"] for r in read_input(spark, data, "documents").select("doc_id").collect()}
    assert set(pieces["doc_id"]) <= documents and len(pieces) > 50
    by_document = pieces.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert (by_document["length"] == by_document["doc_tokens"]).all()


@pytest.mark.parametrize("number", range(4))
def test_stages_keep_columns_of_any_name(spark, number):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = "The old lighthouse keeper wrote down every ship that passed the point on a clear evening in autumn."
    schema = "doc_id long, text string, n_chars int, row_key long, key string, doc int, kept boolean"
    docs = spark.createDataFrame([(1, text, len(text), 5, "a", 6, False), (2, None, None, 7, "b", 8, None)], schema)
    stage = corpus_pipeline.STAGES[number][1]
    out = stage(spark, docs, data)
    assert out.columns == docs.columns
    assert set(map(tuple, out.collect())) <= set(map(tuple, docs.collect()))
    assert stage(spark, docs.limit(0), data).collect() == []
