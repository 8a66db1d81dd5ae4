"""Timestamp parsing and UTC calendar helpers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrichkit.functions.util import as_col

ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
SPACED = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
MICROS_PER_DAY = 86_400_000_000


def parse_utc_seconds(col) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ`` or ``YYYY-MM-DD HH:MM:SS`` (both UTC).

    Anything else, including impossible calendar dates, gives NULL.
    """
    c = as_col(col)
    iso = (F.when(c.rlike(ISO_Z), c)
           .when(c.rlike(SPACED), F.concat(F.regexp_replace(c, " ", "T"), F.lit("Z"))))
    return F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(as_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
