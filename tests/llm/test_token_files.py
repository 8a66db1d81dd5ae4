"""Packed token files against the tokenizer library, on rows made up for the test."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from enrichkit.llm import token_files
from enrichkit.llm.inputs import WORD_TOKENIZER, tokenizer_path
from enrichkit.llm.token_files import END_ID, pack, read_documents, read_span, unpack, write_token_files


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_any_span_is_unpacked(bits, monkeypatch):
    monkeypatch.setattr(token_files, "SLICE", 16)
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 101).astype("<u4")
    packed = pack(ids, bits)
    assert len(packed) == -(-101 * bits // 8)
    for start, stop in [(0, 101), (0, 0), (5, 6), (13, 97), (100, 101)]:
        assert unpack(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_documents_and_spans_come_back(spark, scratch):
    texts = ["the end", None, "", "x" * 50 + " ñ 한국어 <|endoftext|>", "word " * 70_000, "tie", "a tie", "tie"]
    ids = [7, 3, None, -2, 5, 4, 4, 4]
    rows = [(i, t, "n/a", 0) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, packed string, start int")
    write_token_files(docs, tokenizer_path(WORD_TOKENIZER), f"{scratch}/tokens")
    got = sorted(read_documents(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    encoded = {t: np.array(library.encode(t or "", add_special_tokens=False).ids + [END_ID], "<u4") for t in texts}
    assert [r.doc_id for r in got] == [-2, 3, 4, 4, 4, 5, 7, None]
    assert sorted((r.doc_id or 0, bytes(r.ids)) for r in got) == sorted((i or 0, encoded[t].tobytes()) for i, t in zip(ids, texts))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    corpus = np.frombuffer(b"".join(bytes(r.ids) for r in got), "<u4")
    for start, stop in [(0, 3), (40, 70_100), (len(corpus) - 2, len(corpus)), (9, 9)]:
        assert read_span(spark, f"{scratch}/tokens", start, stop).tolist() == corpus[start:stop].tolist()


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path(WORD_TOKENIZER), f"{scratch}/none")
    assert read_documents(spark, f"{scratch}/none").count() == 0
