"""From raw documents to shards of a training corpus, in five stages.

Each stage works on everything that the one before kept. Its result is written
to the shared folder and read again, so that a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.llm.common import read_corpus_table, written
from stratus.llm.decontamination import drop_contaminated
from stratus.llm.languages import keep_languages
from stratus.llm.mixing import mix_documents
from stratus.llm.near_duplicates import keep_one_of_each_group
from stratus.llm.sharding import shard_documents


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose text is in one of the corpus's main languages."""
    return keep_languages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources come near their target shares."""
    return mix_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard of every document."""
    return shard_documents(docs)


STAGES = [
    ("identify_languages", identify_languages),
    ("remove_near_duplicates", remove_near_duplicates),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("deal_into_shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
