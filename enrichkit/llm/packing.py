"""Pack documents into training sequences of a fixed number of tokens.

Documents are dealt to partitions by a hash and packed there by best-fit
decreasing.  Dual-feasible functions give a lower bound on the sequences that
a partition needs.  Where a partition meets its bound, its packing is proven
optimal and only its emptiest sequence can still gain from other partitions;
where it doesn't, all its unfilled sequences are opened again.  The documents
of opened sequences are exchanged: dealt to fewer partitions anew and packed
again, until one partition holds what is left or nothing is saved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.config import materialize
from enrichkit.llm.inputs import WORD_TOKENIZER, table, tokenizer_path
from enrichkit.llm.word_bpe import word_encoder

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces that one partition packs, about; bounds the memory of a task.
PARTITION_PIECES = 10_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = "sequence_id long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Cut every document's token ids, closed by the end id, into pieces of at most ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = word_encoder(tokenizer), 4 * capacity
        end = np.array([END_ID], "<u4").tobytes()
        names = [c.split()[0] for c in PIECES.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py() or "") + end
                rows += [(doc_id, at // width, at // 4, len(part) // 4, zlib.crc32(part))
                         for at in range(0, len(ids), width) for part in [ids[at:at + width]]]
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that pieces of these lengths need at least.

    Two families of dual-feasible functions are tried on the distinct lengths.
    One drops pieces below a threshold and counts those that leave less than
    it as whole sequences; the other rounds to multiples of capacity / k.
    """
    size, count = np.unique(lengths, return_counts=True)
    best = -(-int(size @ count) // capacity)
    for least in size[size <= capacity // 2]:
        value = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        best = max(best, -(-int(value @ count) // capacity))
    for k in range(1, 20):
        parts = (k + 1) * size
        # In units of 1 / (k * capacity), so that all stays in whole numbers.
        value = np.where(parts % capacity == 0, size * k, parts // capacity * capacity)
        best = max(best, -(-int(value @ count) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, for lengths in falling order; and each sequence's fill."""
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set while some sequence has s tokens of space
    fill: list[int] = []
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        if fitting := spaces >> n:
            space = n + (fitting & -fitting).bit_length() - 1
            own = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            own, space = len(fill), capacity
            fill.append(0)
        sequence[i], offset[i] = own, fill[own]
        fill[own] += n
        if space > n:
            by_space[space - n].append(own)
            spaces |= 1 << (space - n)
    return sequence, offset, np.array(fill, np.int64)


def _pack(pieces: DataFrame, parts: int, round_no: int, capacity: int) -> DataFrame:
    """One round: deal ``pieces`` to ``parts`` partitions and pack each."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "ids_crc32", "doc_id", "piece"], ascending=[False, True, True, True])
        sequence, offset, fill = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        if len(fill) == lower_bound(rows["length"].to_numpy(), capacity):
            opened = np.arange(len(fill)) == fill.argmin()
        else:
            opened = np.ones(len(fill), bool)
        opened &= fill < capacity
        part = int(rows["part"].iloc[0])
        # Rounds, partitions and places within them share no numbers.
        return rows.drop(columns="part").assign(
            sequence_id=(round_no << 56) + (part << 28) + sequence, offset=offset, open=opened[sequence])

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(round_no)), F.lit(parts)))
    return dealt.groupBy("part").applyInPandas(pack, f"{PIECES}, {PLACES}, open boolean")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` tokens as found.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A
    document is its token ids and the end id; a null or empty text is the end
    id alone.  Only documents above the capacity are cut.  Rows that repeat an
    id are packed each for itself.  Returns one row per piece: ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity), "packing-pieces")
    # A full piece is a sequence of its own; its number is negative, so it meets no other.
    done = [pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    pool, round_no = pieces.where(F.col("length") < capacity), 0
    count = pool.count()
    while count:
        parts = -(-count // partition_pieces)
        packed = materialize(_pack(pool, parts, round_no, capacity), "packing-round")
        opened = packed.where("open")
        left, sequences = opened.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if parts == 1 or sequences < 2 or left == count:
            done.append(packed.drop("open"))
            break
        done.append(packed.where(~F.col("open")).drop("open"))
        pool, count, round_no = opened.select(*pieces.columns), left, round_no + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER))
