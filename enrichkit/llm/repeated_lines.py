"""Delete runs of lines that repeat an earlier run, by winnowing.

A run counts from three lines, one word at least among them, or from 50 words,
whichever comes first.

Lines are hashed, and of every three consecutive lines the one with the smallest
hash is selected as a fingerprint.  Two equal runs of three or more lines select
equal fingerprints, so only documents that share one are looked at further.
From each shared fingerprint the run is extended both ways, as long as the
three lines at each step occurred earlier; those lines go.  One or two lines that
hold 50 words are a fingerprint of their own.  Everything runs on Spark's own
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.config import materialize
from enrichkit.llm.inputs import WORD, document_key, table, unused

RUN_LINES, RUN_WORDS = 3, 50
# Tasks that the occurrences of one run are dealt to, at most.
SHARES = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often lambdas inside read it."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_lines(docs: DataFrame, run: int = RUN_LINES, words: int = RUN_WORDS) -> DataFrame:
    """The lines to delete: one row ``key, gone`` (positions from 0) for each document that has any.

    A line goes if it lies in consecutive lines that occurred before, in a
    document with a smaller id or earlier in the same one without overlap, and
    that are ``run`` lines with a word among them or hold ``words`` words.  So
    the first occurrence of every run stays.
    """
    split = F.split("text", "\n")
    hashes = F.transform(split, lambda line: F.xxhash64(line))
    counts = F.transform(split, lambda line: F.regexp_count(line, F.lit(WORD)))

    def starts(lines: Column, size: int) -> Column:
        """Where ``size`` consecutive lines can start."""
        return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda at: at <= F.size(lines) - size)

    def run_hash(lines: Column, start: Column, size: int) -> Column:
        return F.xxhash64(*(F.get(lines, start + i) for i in range(size)))

    def held(found: Column, start: Column, size: int) -> Column:
        """How many words ``size`` lines hold."""
        return sum((F.get(found, start + i) for i in range(1, size)), F.get(found, start))

    def long_runs(lines: Column, found: Column, size: int) -> Column:
        """A fingerprint for each ``size`` consecutive lines that hold enough words."""
        return F.transform(F.filter(starts(lines, size), lambda at: held(found, at, size) >= words), lambda at: F.struct(
            run_hash(lines, at, size).alias("hash"), F.lit(size).alias("size"),
            F.array(F.struct(at.alias("at"), run_hash(lines, at, size).alias("run"))).alias("runs")))

    def selected(lines: Column, runs: Column) -> Column:
        """A fingerprint for the smallest hash in each window, with all runs that hold that line."""
        smallest = F.transform(starts(lines, run), lambda start: F.array_min(F.array(*(
            F.struct(F.get(lines, start + i).alias("hash"), (start + i).alias("at")) for i in range(run))))["at"])
        around = lambda at: F.sequence(F.greatest(at - (run - 1), F.lit(0)), F.least(at, F.size(lines) - run))
        return F.transform(F.array_distinct(smallest), lambda at: F.struct(
            F.get(lines, at).alias("hash"), F.lit(run).alias("size"),
            F.transform(around(at), lambda start: F.struct(start.alias("at"), F.get(runs, start).alias("run"))).alias("runs")))

    def fingerprints(lines: Column, found: Column) -> Column:
        # Blank lines alone are no run.
        runs = F.transform(starts(lines, run), lambda at: F.when(held(found, at, run) > 0, run_hash(lines, at, run)))
        return F.concat(_let(runs, lambda runs: selected(lines, runs)),
                        *(long_runs(lines, found, size) for size in range(1, run)))

    marks = (docs.where(F.col("text").isNotNull())
             .select(document_key().alias("key"), _let(hashes, lambda lines: _let(
                 counts, lambda found: fingerprints(lines, found))).alias("marks"))
             .select("key", F.explode("marks").alias("mark")).select("key", "mark.*"))
    marks = materialize(marks, "lines-marks")
    shared = marks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    # Extend: all runs that hold a shared fingerprint.  A common run is dealt to several tasks by document.
    runs = (marks.join(shared, "hash").select("key", "size", F.explode("runs").alias("r"))
            .select("key", "size", "r.at", "r.run").where(F.col("run").isNotNull()).distinct()
            .withColumn("share", F.pmod(F.xxhash64("key"), F.lit(SHARES)).cast("int")))
    runs = materialize(runs, "lines-runs")
    first = (runs.groupBy("run", "share").agg(F.min(F.struct("key", "at")).alias("first"), F.count("*").alias("n"))
             .groupBy("run").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_list("share").alias("shares"))
             .where("n > 1").select("run", "first", F.explode("shares").alias("share")))
    later = runs.join(first, ["run", "share"]).where(
        (F.col("key") != F.col("first.key")) | (F.col("at") >= F.col("first.at") + F.col("size")))
    return (later.select("key", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("line"))
            .groupBy("key").agg(F.collect_set("line").alias("gone")))


def without_repeated_lines(docs: DataFrame, run: int = RUN_LINES, words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with the lines deleted from ``text`` that repeat an earlier run of ``run`` lines or ``words`` words.

    All rows and columns stay; ``n_chars``, if there, follows the new text.  A
    document of repeated lines alone becomes empty, a null text stays null, and
    rows that repeat both id and text are treated as one document.
    """
    own, key, gone = (unused(name, docs) for name in ("own", "key", "gone"))
    found = repeated_lines(docs, run, words).select(F.col("key").alias(key), F.col("gone").alias(gone))
    left = _let(F.split("text", "\n"), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda at: F.get(lines, at)))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    joined = docs.withColumn(own, document_key()).join(found, F.col(own) == F.col(key), "left")
    cleaned = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.when(F.col(gone).isNull(), F.col("n_chars")).otherwise(F.length("text"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated runs of lines."""
    return without_repeated_lines(table(spark, folder, "documents"))
