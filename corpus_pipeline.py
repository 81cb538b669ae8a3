"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes (spark, docs, folder), where ``folder`` has the tables
``labels`` and ``benchmark``, and works on all documents that the stage before
it kept.  All but the last return documents with their own columns.  ``run``
writes each stage's result as Parquet and hands the next one the written table,
so an interrupted executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stardw.llm import decontamination, mixing, neardup, quality, tokens
from stardw.llm.jobs import tokenizer_path
from stardw.llm.storage import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that look unlike the ones labelled as good."""
    return quality.Resampling(docs, spark.read.parquet(f"{folder}/labels.parquet")).keep(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates keep the document with the smallest id."""
    return neardup.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents until sources have their weights."""
    return mixing.repeated(mixing.mixture(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return each document's place in them."""
    return tokens.tokenized(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``{folder}/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
