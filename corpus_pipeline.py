"""From raw documents to a training mix.

``STAGES`` names the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents that go on; all but the last keep the columns of
``documents``. A stage reads what its predecessor stored, so a lost executor
never costs more than the stage at hand. Documents with equal ``doc_id`` count
as one; those without an id pass the stages that judge documents by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.bit_filter import without_ids
from hirelake.llm.decontamination import contaminated, mark_contamination
from hirelake.llm.mixing import BUDGET_SHARE, WEIGHTS, mix_sources, numbered_domain
from hirelake.llm.near_duplicates import near_duplicates
from hirelake.llm.repeated_passages import drop_repeats
from hirelake.llm.toxicity import drop_toxic
from hirelake.operators.lineage import staged
from hirelake.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_ids(docs, near_duplicates(docs).where("not kept"))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has from the later ones."""
    return drop_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    found = mark_contamination(docs, read_table(spark, data_dir, "benchmark")).where(contaminated())
    return without_ids(docs, found)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select documents by source weights; ``epochs`` says how often each counts."""
    return mix_sources(docs, numbered_domain(), BUDGET_SHARE, WEIGHTS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
