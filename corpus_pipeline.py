"""From raw documents to token-id files, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and all documents that the one
before kept.  The first four return documents with the same columns; the last
writes token-id files and lists the documents in them.  Null and empty texts
go in the first stage, as they have no language; an empty table passes through
all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm import decontaminate, language_id, mixing, simhash_dedup
from clickpulse.llm.queries import written_tokens
from clickpulse.llm.texts import stored
from clickpulse.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language is certain, by a model trained on the labelled ones."""
    return language_id.drop_unidentified(docs, language_id.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that benchmark items contaminate."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    return mixing.repeat_to_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token-id files; one row per document in them."""
    return written_tokens(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_sources),
    ("token-id files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
