"""Token counts and packing against the tokenizer library, on rows made up for the test."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from enrichkit.llm.inputs import WORD_TOKENIZER, tokenizer_path
from enrichkit.llm.packing import lower_bound, pack_documents
from enrichkit.llm.token_counts import longest_prefix, prefix_token_counts
from enrichkit.llm.word_bpe import PrefixCounter

TEXTS = ["", None, "can't 're 'll !'re we'd", "<|endoftext|>x!!<|endoftext|>'s", "İstanbul ΑΣ ñandú 한국어 日本語",
         "\x1c a\x1db\x85c　d", "x" * 90 + "!" * 9, "a b  c\n" * 2000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i % 6, t, "n/a") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")


def test_every_prefix_is_counted_exactly(docs, library):
    rows = prefix_token_counts(docs, tokenizer_path(WORD_TOKENIZER)).collect()
    want = []
    for i, text in enumerate(TEXTS):
        text = text or ""
        ends = range(len(text) + 1) if len(text) < 200 else [len(text)]
        want.append((i % 6, len(text.encode()), [len(library.encode(text[:k], add_special_tokens=False).ids) for k in ends]))
    got = [(r.doc_id, r.n_bytes, r.prefix_tokens if r.n_bytes < 400 else r.prefix_tokens[-1:]) for r in rows]
    assert sorted(got) == sorted(want)


def test_only_long_words_need_dynamic_programming(library):
    counter = PrefixCounter(tokenizer_path(WORD_TOKENIZER))
    for text, needed in (("Words, can't 12 ñandú", False), ("unusually" * 9, True)):
        want = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counter.counts(text).tolist() == want
        assert bool(counter.fits) == needed


def test_longest_prefix_within_a_budget(docs, library):
    counted = prefix_token_counts(docs.where("doc_id = 1").where("text like 'a b%'"), tokenizer_path(WORD_TOKENIZER))
    end = counted.select(longest_prefix("prefix_tokens", 5)).first()[0]
    text = TEXTS[-1]
    assert len(library.encode(text[:end], add_special_tokens=False).ids) <= 5
    assert len(library.encode(text[:end + 1], add_special_tokens=False).ids) > 5


def test_packing_holds_every_id_once_without_gaps(docs, library):
    rows = pack_documents(docs, tokenizer_path(WORD_TOKENIZER), capacity=64, partition_pieces=3).toPandas()
    want = []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        want += [(i % 6, k // 64, k, len(ids[k:k + 64]), zlib.crc32(np.array(ids[k:k + 64], "<u4").tobytes()))
                 for k in range(0, len(ids), 64)]
    assert sorted(rows[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(want)
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id")["length"]
    assert (filled.cumsum() - rows["length"] == rows["offset"]).all() and filled.sum().max() <= 64


def test_lower_bound_counts_pieces_that_cannot_share():
    assert lower_bound(np.array([6, 6, 6]), 10) == 3
    assert lower_bound(np.array([5, 5, 5, 5]), 10) == 2


def test_empty_table(docs):
    assert pack_documents(docs.limit(0), tokenizer_path(WORD_TOKENIZER)).count() == 0
    assert prefix_token_counts(docs.limit(0), tokenizer_path(WORD_TOKENIZER)).count() == 0
