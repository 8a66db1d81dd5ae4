"""Typed transaction files in CSV or JSON-lines form, read with a fixed schema."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 with an offset; the fraction of a second is optional.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Columns that a CSV file may have; those after them are ignored.
MOST_COLUMNS = 32

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("txn_time", T.TimestampType()),
])


def scan_csv(spark: SparkSession, path: str, schema: T.StructType = TRANSACTION_SCHEMA,
             **options: str) -> DataFrame:
    """Read CSV files whose header lines name their columns, in any order, with a fixed schema.

    Every file's own header says which field is which; other columns are
    ignored, and a file without one of the schema's columns fails the read.
    Text is kept as it is: outer spaces, line breaks inside quotes, doubled
    quotes standing for one.  An empty field is NULL, an empty pair of quotes is
    empty text.  A value that doesn't fit its type fails the read; for
    line-level quarantine of dirty files use :mod:`enrichkit.plans.raw_files`.
    Since a quoted field may hold line breaks, a file is read whole by one task.
    """
    # Fields are read by place as text.  No field can equal the mark for NULL.
    opts = {"header": "false", "multiLine": "true", "escape": '"', "nullValue": f"\0{uuid.uuid4().hex}",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "timestampFormat": TIME_FORMAT}
    opts.update(options)
    places = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(MOST_COLUMNS)])
    fields = spark.read.schema(places).options(**opts).csv(path).select(F.col("_metadata.file_path").alias("file"), "*")
    names = schema.fieldNames()

    def by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, place = None, {}
        for batch in batches:
            # Rows of a file come together and in order, the header first.
            starts = [0, *(pc.indices_nonzero(pc.not_equal(batch.column(0)[1:], batch.column(0)[:-1])).to_numpy() + 1), batch.num_rows]
            for start, stop in zip(starts, starts[1:]):
                if start < stop and batch.column(0)[start].as_py() != file:
                    file = batch.column(0)[start].as_py()
                    header = [c[start].as_py() or "" for c in batch.columns[1:]]
                    place = {name.strip().lower(): i + 1 for i, name in enumerate(header)}
                    if missing := [name for name in names if name.lower() not in place]:
                        raise ValueError(f"{file} has no column {', '.join(missing)}")
                    start += 1
                yield pa.RecordBatch.from_arrays([batch.column(place[n.lower()])[start:stop] for n in names], names)

    texts = fields.mapInArrow(by_header, ", ".join(f"`{n}` string" for n in names))
    return texts.select(*[_typed(f, opts["timestampFormat"]) for f in schema.fields])


def _typed(field: T.StructField, time_format: str) -> Column:
    """The text of a field in its type; text that doesn't fit ends the job."""
    text = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return text
    value = (F.try_to_timestamp(text, F.lit(time_format)) if isinstance(field.dataType, T.TimestampType)
             else text.try_cast(field.dataType))
    wrong = F.raise_error(F.concat(F.lit(f"no {field.dataType.simpleString()} in column {field.name}: "), text))
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(wrong.cast(field.dataType)).alias(field.name)


def scan_json(spark: SparkSession, path: str, schema: T.StructType = TRANSACTION_SCHEMA,
              **options: str) -> DataFrame:
    """Read JSON-lines files with a fixed schema (no inference)."""
    opts = {"mode": "FAILFAST", "timestampFormat": TIME_FORMAT}
    opts.update(options)
    return spark.read.schema(schema).options(**opts).json(path)
