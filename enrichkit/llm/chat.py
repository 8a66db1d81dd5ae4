"""Assemble conversations for training at the level of tokens.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``.  Role and text are encoded
separately and the two markers are reserved ids, spliced between them, so no
text can ever produce a marker.  Markers spelled out in a text are escaped with
a backslash after the ``<``, so the decoded string is unambiguous too, and
:func:`read_back` restores every text.  Only assistants' texts are trained on.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, END = "<|im_start|>", "<|im_end|>"
# A marker with any number of backslashes gets one more, and loses it when read back.
MARKER = re.compile(r"<(\\*\|im_(?:start|end)\|>)")
ESCAPED = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")


def escape(text: str) -> str:
    return MARKER.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1", text)


class Template:
    """Encodes and decodes turns; the markers take the two ids after the vocabulary."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # special strings in a text are ordinary text
        self.start = self.tokenizer.get_vocab_size()
        self.end = self.start + 1
        self.line = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def turns(self, roles: list[str], texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids and loss mask of each turn."""
        # A line break ends the role, so one inside it is escaped.
        heads = [escape(r.replace("\\", "\\\\").replace("\n", "\\n")) + "\n" for r in roles]
        encoded = self.tokenizer.encode_batch(heads + [escape(t) for t in texts], add_special_tokens=False)
        ids, masks = [], []
        for role, head, text in zip(roles, encoded, encoded[len(heads):]):
            head, text = head.ids, text.ids
            ids.append(np.array([self.start, *head, *text, self.end, *self.line], np.int32))
            # The mask rises where the text starts and falls where it ends.
            steps = np.zeros(len(ids[-1]) + 1, np.int8)
            if role == "assistant":
                steps[1 + len(head)] += 1
                steps[1 + len(head) + len(text)] -= 1
            masks.append(np.cumsum(steps[:-1], dtype=np.int8))
        return ids, masks

    def decode(self, ids: np.ndarray) -> str:
        """The formatted string; reserved ids become markers."""
        out, start = [], 0
        for at in np.flatnonzero(ids >= self.start):
            out += [self._text(ids[start:at]), START if ids[at] == self.start else END]
            start = at + 1
        return "".join(out) + self._text(ids[start:])

    def _text(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False) if len(ids) else ""


@functools.lru_cache(maxsize=2)
def template(path: str) -> Template:
    return Template(path)


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids and loss mask of every turn.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``tokenizer`` is the path of a lossless byte-level file.  A null role or
    text is empty.  Returns one row per input row: ``conv_id, turn, role_order,
    ids, loss_mask``; the rows of a conversation, put in a row by ``turn`` and
    then ``role_order`` (which breaks ties by role and text), are its sequence;
    null turns come last.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                roles, texts = part.column(2).to_pylist(), part.column(3).to_pylist()
                ids, masks = template(tokenizer).turns(roles, texts)
                offsets = pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([f"{r}\n{t}" for r, t in zip(roles, texts)]),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(masks)))],
                    ["conv_id", "turn", "role_order", "ids", "loss_mask"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return rows.mapInArrow(assemble, "conv_id long, turn long, role_order string, ids array<int>, loss_mask array<tinyint>")


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of each conversation, restored from its token ids and loss mask alone.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line break, text and line
    break of each turn), ``loss_chars, loss_sha256`` (all text under the mask)
    and ``formatted_chars``.  Conversations are read turn by turn from sorted
    partitions, so a long one is never held at once.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, current, state, done = template(tokenizer), object(), None, []
        close = lambda: done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
        for batch in batches:
            done = []
            for conv_id, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if conv_id != current:
                    if state:
                        close()
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                string = chat.decode(ids)
                role, text = string.removesuffix(f"{END}\n").removeprefix(START).split("\n", 1)
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
                loss = unescape(chat.decode(ids[mask == 1]))
                state[0] += 1
                state[1].update(f"{role}\n{unescape(text)}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(string)
            if done:
                yield _rows(done, names)
        if state:
            done = []
            close()
            yield _rows(done, names)

    rows = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role_order")
            .select("conv_id", "ids", "loss_mask"))
    return rows.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
