"""Store a corpus as token ids in as few bits as the vocabulary needs.

Documents are written in ascending order of their ids.  A stored row is a block
of whole documents: their ids, packed back to back in a fixed number of bits,
and where each document ends.  Since every id is equally wide, the place of any
id in a block is known without reading those before it, and numpy unpacks a
whole span at once.  Blocks of one part of the corpus count from its beginning;
the lengths of the parts give each block's place in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichkit.config import new_work_dir
from enrichkit.llm.inputs import WORD_TOKENIZER, document_key, table, tokenizer_path
from enrichkit.llm.word_bpe import word_encoder

END_ID = 2
# A block is closed once it holds so many ids; only a longer document makes a longer one.
BLOCK_IDS = 1 << 16
# Ids that are packed or unpacked at once; a multiple of 8, so that slices end at whole bytes.
SLICE = 1 << 19

BLOCK = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                   ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())])
BLOCK_DDL = ("part int, start long, n_ids long, bits int, doc_ids array<long>, ends array<long>, packed binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of every id, back to back, the highest bit first."""
    parts = (np.unpackbits(ids[at:at + SLICE].astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - bits:]
             for at in range(0, len(ids), SLICE))
    return b"".join(np.packbits(part).tobytes() for part in parts)


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; no other is read."""
    out = np.empty(stop - start, "<u4")
    for at in range(start, stop, SLICE):
        end = min(at + SLICE, stop)
        first, skip = divmod(at * bits, 8)
        held = np.unpackbits(np.frombuffer(packed, np.uint8, -(-end * bits // 8) - first, first))
        wide = np.zeros((end - at, 32), np.uint8)
        wide[:, 32 - bits:] = held[skip:skip + (end - at) * bits].reshape(-1, bits)
        out[at - start:end - start] = np.packbits(wide).view(">u4")
    return out


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text, close it with ``end_id`` and write all ids below ``path``, a new folder.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is the end id alone.  Documents go by ascending id, null ids
    last; those that share an id go by a digest of their texts.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        end, part, start = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        doc_ids, ends, held, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = [part, start, size, bits, doc_ids, ends, pack(ids, bits)]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, BLOCK)], schema=BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held += [encoder.ids(text.as_py() or ""), end]
                size += len(held[-2]) // 4 + 1
                doc_ids.append(doc_id)
                ends.append(size)
                if size >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, ends, held, size = start + size, [], [], [], 0
        if doc_ids:
            yield block()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", document_key().alias("key"))
               .repartitionByRange("key").sortWithinPartitions("key").select("doc_id", "text"))
    ordered.mapInArrow(blocks, BLOCK_DDL).write.parquet(path)


def token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks; ``start`` is the number of ids before a block in the whole corpus."""
    blocks = spark.read.parquet(path)
    # One row for each part that was written.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("length"))
    before = F.sum("length").over(Window.orderBy("part")) - F.col("length")
    return (blocks.join(parts.select("part", before.alias("before")), "part")
            .withColumn("start", F.col("start") + F.col("before")).drop("before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit numbers, the end id included.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n_ids, bits, doc_ids, ends, packed = (c[row].as_py() for c in batch.columns)
                ids, bounds = unpack(packed, bits, 0, n_ids), np.array([0, *ends])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)),
                     pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    blocks = token_blocks(spark, path).select("start", "n_ids", "bits", "doc_ids", "ends", "packed")
    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the whole corpus, as a training loader asks for them.

    Only the blocks that hold some of them are fetched.
    """
    found = (token_blocks(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))
             .select("start", "n_ids", "bits", "packed").orderBy("start"))
    parts = [unpack(bytes(r.packed), r.bits, max(start - r.start, 0), min(stop - r.start, r.n_ids))
             for r in found.toLocalIterator()]
    return np.concatenate([np.empty(0, "<u4"), *parts])


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids and return each one's place and checksum, read from the files."""
    path = new_work_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), path)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
