"""From raw documents to a tokenized training mix, stage by stage.

Each stage is written as Parquet and read again as the next one's input, so
a lost executor costs no more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapak.llm import queries
from lapak.session import publish
from lapak.sources.tables import read_table

STAGES = [
    ("quality classifier", queries.keep_good_documents),
    ("line dedup", queries.drop_repeated_passages),
    ("near-duplicate removal", queries.keep_one_of_each_group),
    ("source mixing", queries.mix),
    ("tokenization", queries.tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns doc_id, ids, n_tokens and text of the mix."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
