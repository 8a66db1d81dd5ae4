"""Document fingerprints that follow insertions and deletions of paragraphs.

Each paragraph (a line) is hashed to a wide vector, and a document's fingerprint
is the sum of its paragraphs' vectors, each lane modulo a power of two.  So the
order of paragraphs doesn't matter, adding or removing one adds or subtracts
its vector, and equal sets of paragraphs have equal fingerprints.  A vector has
two parts:

- identity: lanes of 32 random bits of the paragraph's hash, which make
  different documents differ;
- likeness: for each pair of neighbouring words of the paragraph, one random
  bit in each lane.  The lanes of similar texts deviate from their mean in the
  same directions, so two fingerprints tell how many word pairs they share.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY_LANES = 4
# Each hash fills 64 likeness lanes, two in each sum.
LIKENESS_HASHES = 2
LOW = 0xFFFFFFFF


def _features() -> Column:
    """A text's hashes: odd ones of its paragraphs, even ones of their word pairs."""
    clear = lambda h: F.shiftleft(F.shiftright(h, 1), 1)

    def of_paragraph(paragraph: Column) -> Column:
        # The words are an element of an array here, so that they are split once and not again for each word.
        pairs = F.transform(F.array(F.split(paragraph, " ")), lambda words: F.transform(
            words, lambda word, i: clear(F.xxhash64(word, F.get(words, i - 1)))))
        return F.concat(F.array(clear(F.xxhash64(paragraph)).bitwiseOR(F.lit(1))), F.flatten(pairs))

    return F.flatten(F.transform(F.split("_text", "\n"), of_paragraph))


def fingerprints(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The fingerprint of all texts of each key: columns ``keys`` and ``vector``.

    Rows with equal keys are parts of one document, and their paragraphs add up.
    A null text is empty; an empty text is one empty paragraph.  ``vector``
    holds the number of word pairs, the identity lanes and the likeness lanes,
    two in each element.
    """
    features = (rows.select(*keys, F.coalesce(text, F.lit("")).alias("_text"))
                .select(*keys, F.explode(_features()).alias("_h")))
    paragraph = F.col("_h").bitwiseAND(F.lit(1)) == 1
    sums = [F.count_if(~paragraph)]
    for i in range(IDENTITY_LANES):
        sums.append(F.sum(F.when(paragraph, F.xxhash64("_h", F.lit(i)).bitwiseAND(F.lit(LOW))).otherwise(0))
                    .bitwiseAND(F.lit(LOW)))
    for i in range(LIKENESS_HASHES):
        features = features.withColumn(f"_h{i}", F.when(~paragraph, F.xxhash64("_h", F.lit(-1 - i))).otherwise(0))
        sums += [F.sum(F.shiftright(f"_h{i}", bit).bitwiseAND(F.lit(1 << 32 | 1))) for bit in range(32)]
    return features.groupBy(*keys).agg(F.array(*sums).alias("vector"))


def combined(a: str, b: str, sign: int = 1) -> Column:
    """The fingerprint of two documents' paragraphs together, or, with ``sign`` -1, of those of ``a`` without ``b``'s."""
    return F.transform(F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b")), lambda x, i: F.when(
        i.between(1, IDENTITY_LANES), (x["a"] + sign * x["b"]).bitwiseAND(F.lit(LOW)))
        .otherwise(x["a"] + sign * x["b"]))


def as_text(vector: str) -> Column:
    """A fingerprint as hexadecimal digits, likeness lanes modulo 2 ** 16."""
    short = lambda x: F.shiftright(x, 16).bitwiseAND(F.lit(0xFFFF << 16)).bitwiseOR(x.bitwiseAND(F.lit(0xFFFF)))
    return F.array_join(F.transform(vector, lambda x, i: F.lpad(F.hex(
        F.when(i <= IDENTITY_LANES, x).otherwise(short(x))), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprints are, from 0 to 1: about twice the shared word pairs over all of both.

    Equal fingerprints have likeness 1.
    """
    lanes = F.arrays_zip(*(F.slice(v, IDENTITY_LANES + 2, 32 * LIKENESS_HASHES).alias(n) for v, n in ((a, "a"), (b, "b"))))
    # A lane's deviation from its mean: ones minus zeros.
    low = lambda x, v: 2 * x.bitwiseAND(F.lit(LOW)) - F.get(v, F.lit(0))
    high = lambda x, v: 2 * F.shiftright(x, 32) - F.get(v, F.lit(0))
    shared = lambda x: (low(x["a"], a) * low(x["b"], b) + high(x["a"], a) * high(x["b"], b)).cast("double")
    whole = lambda x: reduce(lambda s, t: s + t, (
        (f(x[n], v) * f(x[n], v)).cast("double") for f in (low, high) for n, v in (("a", a), ("b", b))))
    total = lambda f: F.aggregate(lanes, F.lit(0.0), lambda s, x: s + f(x))
    alike = F.coalesce(F.try_divide(2 * total(shared), total(whole)), F.lit(0.0))
    return F.when(F.col(a) == F.col(b), F.lit(1.0)).otherwise(F.least(F.greatest(alike, F.lit(0.0)), F.lit(1.0)))
