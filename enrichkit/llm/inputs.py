"""Input tables and settings that the operators of this package share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.sources.tables import scan_parquet, table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The whole Parquet table ``name`` of ``folder``."""
    return scan_parquet(spark, table_path(folder, name))


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unused(name: str, rows: DataFrame) -> str:
    """``name``, with underscores before it until ``rows`` has no such column."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = "_" + name
    return name


def text_digest() -> Column:
    """A digest that equal texts share; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def document_key(digest: Column | None = None) -> Column:
    """Names a document by id and text: never null, and in the order of ids, with null ids last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("long").alias("id"),
                    (text_digest() if digest is None else digest).alias("digest"))
