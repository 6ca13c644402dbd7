"""Stages of the corpus pipeline over the small tables."""

from corpus_pipeline import STAGES, run
from vectorloom.session import materialize, read_table


def test_stages(spark, sf001):
    docs = before = read_table(spark, sf001, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf001), name)
        assert docs.columns == before.columns
        assert 0 < docs.count()
    assert docs.select("doc_id").distinct().count() <= before.count()


def test_run(spark, sf001):
    tokens = run(spark, sf001)
    assert tokens.count() > 0 and tokens.where("size(token_ids) <> size(token_starts)").count() == 0
