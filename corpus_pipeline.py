"""Prepare a document corpus for training: filter, deduplicate, mix and encode.

Each stage takes the documents that the stage before it kept. ``run`` writes every stage's result to
the cluster's shared folder before the next one starts, so a lost executor costs one stage's work at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daymart.llm import bpe, mixing, near_duplicates, quality, repeats
from daymart.llm.texts import read_documents, with_position, written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, quality.fit(docs, quality.read_labels(spark, folder)))


def single_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def single_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return repeats.without_repeats(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share, and put the documents in training order."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; ``position`` rises in training order."""
    return bpe.encode(with_position(docs), bpe.load_ranks(), keep=("position",))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", single_documents),
    ("repeated passages", single_passages),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the corpus in ``folder``; returns the token ids.

    Files may be read in any order; sort by ``position`` for the training order.
    """
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
