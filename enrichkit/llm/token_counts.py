"""Exact token counts of every prefix of a text, so that truncation needs no re-encoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm.inputs import WORD_TOKENIZER, table, tokenizer_path
from enrichkit.llm.word_bpe import composed, prefix_counter

TOKEN_LIMIT = 2048
# Characters whose counts are handed over at once; bounds the memory of a Python worker.
SLICE_CHARS = 2_000_000


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count the tokens of every prefix of every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a word-level byte-pair file, see
    :mod:`enrichkit.llm.word_bpe`.  Returns one row per input row, repeated
    ids included: ``doc_id``, ``n_bytes`` (UTF-8 length of the text) and
    ``prefix_tokens``, whose element k (from 0) is the number of tokens of the
    first k characters of the text's NFC form; the last is that of the whole
    text.  A null or empty text has the single element 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            found, start, held = [], 0, 0
            texts = batch.column(2)
            for row in range(batch.num_rows):
                found.append(counter.counts(composed(texts[row].as_py())))
                held += len(found[-1])
                if held >= SLICE_CHARS or row + 1 == batch.num_rows:
                    offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                    part = batch.slice(start, row + 1 - start)
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists],
                                                     ["doc_id", "n_bytes", "prefix_tokens"])
                    found, start, held = [], row + 1, 0

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, prefix_tokens array<int>")


def longest_prefix(prefix_tokens: str, budget: int) -> Column:
    """Length in characters of the longest prefix of at most ``budget`` tokens."""
    within = F.transform(prefix_tokens, lambda n, k: F.when(n <= budget, k))
    return F.array_max(within)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether they exceed the sequence length."""
    counted = prefix_token_counts(table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER))
    n_tokens = F.element_at("prefix_tokens", -1).cast("long")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"),
                          (n_tokens > TOKEN_LIMIT).alias("over_limit"))
