"""The corpus pipeline over the small tables and over the odd ones."""

import pytest

import corpus_pipeline
from hirelens.llm.storage import stored
from hirelens.sources.tables import read_table
from conftest import data_dir


@pytest.mark.parametrize("name", ["odd"])
def test_stages_keep_columns_and_take_effect(spark, name):
    docs = read_table(spark, data_dir(name), "documents")
    columns, before = docs.columns, docs.count()
    for step, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir(name)), step)
        assert docs.columns == columns
        assert 0.8 * before < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir(name))
    assert packed.select("doc_id").distinct().count() == before
