"""Remove every passage that occurs more than once, in whatever documents.

A passage is a window of 35 consecutive words.  Of each document, the
non-overlapping blocks of 18 words are the reference; any window holds one of
them whole.  They are probed with the 18-word windows at every position of all
documents, and hits are extended to all 35-word windows around them.  Those
windows that occur elsewhere again overlap to maximal repeats, which go.

Documents are dealt to groups.  Each group sends its hashes, without repeats and
a few bytes each, to buckets by hash value; a bucket answers each group with
those of its hashes that occur elsewhere.  So no task sees more of a frequent
passage than one hash from each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm.inputs import table
from enrichkit.llm.word_hashes import run_hashes, word_hashes, words_of

PASSAGE_WORDS = 35
# Size of a group of documents and of a bucket of hashes, about.
GROUP_BYTES, BUCKET_BYTES = 4_000_000, 8_000_000
# Bytes sent for a probe, which is only a candidate, and for a whole window.
PROBE, WHOLE = 5, 8
ANSWER = "grp int, bucket long, hits binary"


class Keys:
    """Splits hashes into a bucket number and a short key, sent with two flags."""

    def __init__(self, bits: int, width: int):
        self.bits, self.width = bits, width
        self.kept = min(8 * width - 2, 62 - bits)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.bits - self.kept)

    def send(self, group: int, hashes: np.ndarray, reference: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """One message for each bucket: the keys, whether one is a reference here, whether it occurs twice here."""
        keys, places, counts = np.unique(self.of(hashes), return_inverse=True, return_counts=True)
        flags = np.zeros(len(keys), np.uint64)
        flags[places[reference]] = 1
        flags |= (counts > 1).astype(np.uint64) << np.uint64(1)
        buckets = keys >> np.uint64(self.kept)
        own = ((keys & np.uint64(2 ** self.kept - 1)) << np.uint64(2)) | flags
        starts = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] + np.uint64(1)))
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            yield int(buckets[start]), group, self.packed(own[start:end])

    def packed(self, values: np.ndarray) -> bytes:
        return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :self.width]).tobytes()

    def unpacked(self, data: bytes) -> np.ndarray:
        out = np.zeros((len(data) // self.width, 8), np.uint8)
        out[:, :self.width] = np.frombuffer(data, np.uint8).reshape(-1, self.width)
        return out.reshape(-1).view(np.uint64)

    def answer(self, messages: pd.DataFrame) -> pd.DataFrame:
        """For each message of a bucket, those of its keys that are a reference somewhere and occur twice."""
        parts = [self.unpacked(m) for m in messages["keys"]]
        sent = np.concatenate(parts)
        keys, places, counts = np.unique(sent >> np.uint64(2), return_inverse=True, return_counts=True)
        flags = np.zeros(len(keys), np.uint64)
        np.bitwise_or.at(flags, places, sent & np.uint64(3))
        hit = ((flags & np.uint64(1)) > 0) & ((counts > 1) | (flags > 1))
        hits = [self.packed(part[own] >> np.uint64(2))
                for part, own in zip(parts, np.split(hit[places], np.cumsum([*map(len, parts)])[:-1]))]
        out = messages[["grp", "bucket"]].assign(hits=hits)
        return out[out["hits"].str.len() > 0]

    def hits(self, answers: pd.DataFrame) -> np.ndarray:
        """All keys that a group was answered, in order."""
        found = [self.unpacked(h) | np.uint64(b << self.kept) for b, h in zip(answers["bucket"], answers["hits"])]
        return np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)

    def hit(self, hashes: np.ndarray, hits: np.ndarray) -> np.ndarray:
        if not len(hits):
            return np.zeros(len(hashes), bool)
        own = self.of(hashes)
        return hits[np.minimum(np.searchsorted(hits, own), len(hits) - 1)] == own


def spread(marked: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` that starts at a marked one."""
    steps = np.zeros(size + 1, np.int64)
    starts = np.flatnonzero(marked)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, size), -1)
    return np.cumsum(steps[:-1]) > 0


def without_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Every document without the words that a repeated passage covers.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  All
    occurrences of a repeated passage go, the first included, also those within
    one document.  Returns one row per input row: ``doc_id, n_words,
    n_removed`` and ``text``, the words left, joined by one space.  A null text
    has no words.
    """
    block = (passage + 1) // 2
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    bits = max(1, int(size // BUCKET_BYTES).bit_length())
    probe, whole = Keys(bits, PROBE), Keys(bits, WHOLE)
    own = F.pmod(F.xxhash64("doc_id", F.octet_length(text), F.substring(text, 1, 100)), F.lit(groups)).cast("int")
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), own.alias("grp"))
            .repartition(groups, "grp"))
    message = "bucket long, grp int, keys binary"

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list] = {}
            for value, group in zip(batch.column(1), batch.column(2).to_pylist()):
                found.setdefault(group, []).append(run_hashes(word_hashes(words_of(value.as_py())), block))
            for group, runs in found.items():
                reference = np.concatenate([np.arange(len(r)) % block == 0 for r in runs])
                if len(reference):
                    yield messages(list(probe.send(group, np.concatenate(runs), reference)))

    def messages(sent: list[tuple]) -> pa.RecordBatch:
        buckets, groups_, keys = zip(*sent)
        return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(groups_, pa.int32()),
                                           pa.array(keys, pa.binary())], ["bucket", "grp", "keys"])

    def windows(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """The passages around each hit."""
        hits, found = probe.hits(answers), []
        for value in docs["text"] if len(hits) else ():
            hashes = word_hashes(words_of(value))
            near = probe.hit(run_hashes(hashes, block), hits)
            if near.any():
                runs = run_hashes(hashes, passage)
                # A passage that starts up to passage - block words before a hit holds it.
                around = spread(near[::-1], passage - block + 1, len(near))[::-1]
                found.append(runs[around[:len(runs)]])
        runs = np.concatenate(found) if found else np.zeros(0, np.uint64)
        sent = list(whole.send(int(docs["grp"].iloc[0]), runs, np.ones(len(runs), bool))) if len(runs) else []
        return pd.DataFrame(sent, columns=["bucket", "grp", "keys"])

    def remove(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        hits, out = whole.hits(answers), []
        for doc_id, value in zip(docs["doc_id"].astype(object), docs["text"]):
            words = words_of(value)
            gone = np.zeros(len(words), bool)
            if len(hits) and len(words) >= passage:
                gone = spread(whole.hit(run_hashes(word_hashes(words), passage), hits), passage, len(words))
            left = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            out.append((None if pd.isna(doc_id) else int(doc_id), len(words), int(gone.sum()), b" ".join(left).decode()))
        return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "text"]).astype({"doc_id": "Int64"})

    # All three passes read the same columns, so that they share one shuffle of the texts.
    near = rows.mapInArrow(probes, message).groupBy("bucket").applyInPandas(lambda sent: probe.answer(sent), ANSWER)
    repeated = (rows.groupBy("grp").cogroup(near.groupBy("grp")).applyInPandas(windows, message)
                .groupBy("bucket").applyInPandas(lambda sent: whole.answer(sent), ANSWER))
    return (rows.groupBy("grp").cogroup(repeated.groupBy("grp"))
            .applyInPandas(remove, "doc_id long, n_words long, n_removed long, text string"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words left after repeated passages are gone, as a digest."""
    left = without_repeated_passages(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
