"""Word-level byte-pair encoding, computed once per distinct word and then looked up.

It serves tokenizer files whose model drops white space, lower-cases and marks
the end of each word with ``</w>``.  White space then separates a text into
chunks that are encoded independently, so a text's ids are those of its chunks
in a row.  Chunks and words repeat a lot; both are kept in tables of bounded
size.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

END = "</w>"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Within a chunk, which has no white space.
PIECES = regex.compile("|".join(CONTRACTIONS) + r"|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
# Characters that are in NFC form and lower-case one to one.
SIMPLE = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# The pieces of such characters in lower case; the plain module finds them in half the time.
SIMPLE_PIECES = re.compile("|".join(CONTRACTIONS) + "|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
# str.split() also splits at these four, which the tokenizer takes as ordinary characters.
SEPARATORS = re.compile("[\x1c-\x1f]")
CHUNK = re.compile("[^\t-\r \x85\xa0  -     　]+")

# Byte-level vocabularies spell printable bytes as themselves and the others from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SPELLING = {b: chr(b) for b in PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

TABLE_SIZE = 400_000
# Chunks vary more than words, for punctuation sticks to them.
CHUNK_TABLE_SIZE = 1_000_000
# Words up to this length share what is known of their common prefixes.
SHARED = 40


def chunks(text: str) -> list[str]:
    """The parts of ``text`` between white space."""
    return CHUNK.findall(text) if SEPARATORS.search(text) else text.split()


def spelled(piece: str) -> str:
    """A piece of text in the characters of a byte-level vocabulary."""
    return piece if piece.isascii() and piece.isprintable() else "".join(
        BYTE_SPELLING[b] for b in piece.encode("utf-8", "replace"))


class Table(dict):
    """A dict that computes missing entries and holds ``size`` of them at most.

    When half of them are new, those before are set aside, and the next time
    forgotten unless they were asked for in between.  So common entries stay.
    """

    def __init__(self, make, size: int = TABLE_SIZE):
        super().__init__()
        self.make, self.half, self.before = make, size // 2, {}

    def __missing__(self, key):
        if len(self) >= self.half:
            self.before = dict(self)
            self.clear()
        value = self.before.pop(key, None)
        self[key] = value = self.make(key) if value is None else value
        return value


class WordEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.pieces = Table(self._piece)
        self.chunks = Table(self._chunk, CHUNK_TABLE_SIZE)

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, chunks(text)))

    def _piece(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(spelled(piece))]).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if SIMPLE.fullmatch(chunk) and "<|" not in chunk:
            return b"".join(map(self.pieces.__getitem__, SIMPLE_PIECES.findall(chunk.lower())))
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()


class PrefixCounter:
    """Exact token counts of every prefix of a text.

    The prefixes of a usual word are encoded one by one and looked up from then
    on.  For a long word that would take time in proportion to the square of
    its length, so its prefixes are counted by dynamic programming.  A
    byte-pair encoding is right exactly if each two neighbouring tokens, put
    together and encoded anew, come out as the same two.  So the last token of
    each prefix of a word is the one token that fits the last token of the
    shorter prefix before it, and the prefix has one token more than that.
    A prefix that ends a text closes with the end-of-word mark; its last token
    is chosen the same way among the tokens that carry the mark.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocabulary = set(spec["model"]["vocab"])
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.rank = {tuple(m): i for i, m in enumerate(merges)}
        self.model = Tokenizer.from_file(path).model
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.fits = Table(self._fits)
        self.closed = Table(lambda prefix: len(self.model.tokenize(prefix)))
        self.pieces = Table(self._piece)
        self.chunks = Table(lambda chunk: array("I", self._chunk(chunk)).tobytes())

    def counts(self, text: str) -> np.ndarray:
        """Element k is the number of tokens of the first k characters (0 to all) of ``text``.

        ``text`` must be in NFC form.
        """
        parts = chunks(text)
        inside = np.frombuffer(b"".join(map(self.chunks.__getitem__, parts)), "<u4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        ends = np.cumsum(sizes)
        totals = inside[ends - 1].astype(np.int64)
        places = np.flatnonzero(~white(codes)) + 1
        done = np.zeros(len(codes) + 1, np.int64)
        done[places[ends - 1]] = totals
        np.cumsum(done, out=done)
        out = done.astype(np.int32)
        out[places] = done[places - 1] + inside
        return out

    def _encode(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging, for two tokens' worth of symbols."""
        while len(symbols) > 1:
            first, at = min((self.rank.get(p, len(self.rank)), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if first == len(self.rank):
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbouring tokens stay as they are; the first token of a word follows ""."""
        left, right = pair
        body = right.removesuffix(END)
        symbols = [*left, *body[:-1], body[-1] + right[len(body):]]
        return self._encode(symbols) == ([left, right] if left else [right])

    def _last(self, word: str, mark: str, before, end: int | None = None) -> tuple[str, int]:
        """Last token and number of tokens of ``word[:end]``; ``before(i)`` is the same of ``word[:i]``."""
        end = len(word) if end is None else end
        for start in range(end - 1, -1, -1):
            token = word[start:end] + mark
            if token in self.vocabulary:
                last, count = before(start)
                if self.fits[last, token]:
                    return token, count + 1
        return "", 0

    def _piece(self, piece: str) -> list[int]:
        """Counts of each prefix of one word."""
        if len(piece) == 3 and piece in CONTRACTIONS:  # its first two characters are no contraction
            return [*self.pieces[piece[0]], self.pieces[piece[0]][0] + self.pieces[piece[1]][0], self._word(piece)[-1]]
        return self._word(piece)

    def _word(self, piece: str) -> list[int]:
        word = spelled(piece)
        ends = range(1, len(word) + 1)
        if len(word) > len(piece):
            ends = np.cumsum([len(c.encode("utf-8", "replace")) for c in piece]).tolist()
        if len(word) <= SHARED:
            return [self.closed[word[:end]] for end in ends]
        states = [("", 0)]
        for end in range(1, len(word) + 1):
            states.append(self._last(word, "", states.__getitem__, end))
        return [self._last(word, END, states.__getitem__, end)[1] for end in ends]

    def _joined(self, pieces: list[str]) -> list[int]:
        """Counts of each prefix of pieces in a row."""
        out = []
        for piece in pieces:
            before = out[-1] if out else 0
            out += [before + n for n in self.pieces[piece]] if before else self.pieces[piece]
        return out

    def _plain(self, chunk: str) -> list[int]:
        """Counts of each prefix of a chunk in which no special token is recognised."""
        if SIMPLE.fullmatch(chunk):
            return self._joined(SIMPLE_PIECES.findall(chunk.lower()))
        lower = [c.lower() for c in chunk]
        out = self._joined(PIECES.findall("".join(lower)))
        if len(out) > len(chunk):  # a few characters have two in lower case
            out = [out[i - 1] for i in np.cumsum([len(c) for c in lower])]
        return out

    def _chunk(self, chunk: str) -> list[int]:
        out, before = [], 0
        while found := self.special.search(chunk):
            inside = self._plain(chunk[:found.end()])
            out += [before + n for n in inside[:-1]]
            before += (inside[found.start() - 1] if found.start() else 0) + 1
            out.append(before)
            chunk = chunk[found.end():]
        return out + [before + n for n in self._plain(chunk)] if out else self._plain(chunk)


def white(codes: np.ndarray) -> np.ndarray:
    """Which code points are white space to the tokenizer."""
    found = (codes == 32) | ((codes >= 9) & (codes <= 13))
    if codes.size and codes.max() > 127:
        for c in np.unique(codes[codes > 127]):
            if not CHUNK.match(chr(c)):
                found |= codes == c
    return found


def composed(text: str | None) -> str:
    """The text in NFC form, which the tokenizer reads; a null text is empty."""
    return "" if not text else text if text.isascii() else unicodedata.normalize("NFC", text)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


@functools.lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)
