"""Generators and projections over nested records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_records(df: DataFrame, column: str, position: str | None = None) -> DataFrame:
    """One row per element of array ``column``, other columns repeated.

    A NULL or empty array gives no row; a NULL *element* still gives one.
    With ``position`` set, the 0-based element index is kept in that column.
    """
    others = [c for c in df.columns if c != column]
    if position is None:
        return df.select(*others, F.explode(column).alias(column))
    return df.select(*others, F.posexplode(column).alias(position, column))


def flatten_fields(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Project struct leaves (``a.b.c``) to top-level columns named by their last key.

    Unlisted fields are dropped.  A path missing from the schema is an
    analysis error; two leaves with one name are rejected up front.
    """
    names = [p.split(".")[-1] for p in paths]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"leaf names would collide: {dupes}")
    return df.select(*[F.col(p).alias(n) for p, n in zip(paths, names)])


def replace_column(df: DataFrame, name: str, expr) -> DataFrame:
    """Overwrite ``name`` in place with a derived value."""
    return df.withColumn(name, expr)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*names)


def parse_json(df: DataFrame, column: str, schema=None, work_dir: str | None = None,
               options: dict | None = None) -> DataFrame:
    """Replace JSON text in ``column`` by its parsed value.

    With ``schema`` (the default way) the documents are parsed with that fixed
    layout.  Without one, the layout is inferred: the documents are first
    landed as JSON lines below ``work_dir`` (raw line breaks in a document
    are only white space, so each document fits on one line) and read back
    with Spark's JSON schema inference.
    """
    if schema is None:
        if work_dir is None:
            raise ValueError("inferring a schema needs a work_dir to land the documents")
        df.select(F.regexp_replace(F.col(column), r"[\r\n]+", " ").alias("value")) \
            .write.mode("overwrite").text(work_dir)
        schema = df.sparkSession.read.json(work_dir).schema
    return df.withColumn(column, F.from_json(F.col(column), schema, options or {}))
