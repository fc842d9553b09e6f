"""Prepares a corpus for training: drop toxic documents and near copies, mask secrets, pack into sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from veritable.llm import ngram_join, packing, secrets, toxicity
from veritable.session import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a model learned from the table of labels finds toxic."""
    model = toxicity.fit_on_labels(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials, other than examples that many sources copy."""
    return secrets.without_secrets(docs, repository=docs["source"], owner=docs["source"])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.packed(docs)


#: The stages in order. Each takes the documents that the one before it kept.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
