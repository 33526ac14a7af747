"""The corpus pipeline over a small table folder, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
from lapak.llm import queries
from lapak.sources.tables import read_table


def test_pipeline_keeps_columns_and_encodes_the_mix(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, sf0001)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= 2 * before
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert sorted((r.doc_id, r.text) for r in coded.collect()) == sorted((r.doc_id, r.text) for r in docs.collect())


def test_run_on_odd_tables(spark, sf0001):
    odd = os.path.join(os.path.dirname(sf0001), "odd")
    assert corpus_pipeline.run(spark, odd).where("n_tokens > 0").count() > 0


def test_repeated_rows_leave_one_copy(spark):
    """Copies told by id and text: equal rows leave one, and another text under a copy's id stays."""
    text, other = " ".join(f"word{i}" for i in range(80)), " ".join(f"thing{i}" for i in range(80))
    rows = [(1, text), (1, text), (1, text), (2, text), (2, other), (None, text), (None, "no id at all"), (None, "no id at all"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = queries.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, text), (2, other), (None, "no id at all"), (3, None)], key=str)
