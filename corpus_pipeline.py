"""Prepare a corpus for training: filter, deduplicate, mix and pack its documents.

Each stage takes all documents that the stage before it kept, and its result is
written as Parquet and read again before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichkit.config import materialize
from enrichkit.llm.inputs import WORD_TOKENIZER, table, tokenizer_path
from enrichkit.llm.mixing import mixed_documents
from enrichkit.llm.near_duplicates import without_near_duplicates
from enrichkit.llm.packing import pack_documents
from enrichkit.llm.repeated_lines import without_repeated_lines
from enrichkit.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network, trained on the folder's labels, accepts."""
    return without_toxic(docs, table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents without runs of lines that occurred before."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequence and place of every piece of a document."""
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
