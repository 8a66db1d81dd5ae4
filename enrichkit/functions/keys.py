"""Join-key expressions.

Profile usernames from the web API carry digits (``quietotter1234``) while the
fact tables spell the same person without them, so the join key is the
profile username with every ASCII digit removed.  Fact-side usernames are
never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrichkit.functions.util import as_col


def strip_digits(col) -> Column:
    """Remove every ASCII digit 0-9; case, spaces and non-ASCII digits stay.

    ``a1b22 -> ab``, ``123 -> ''``, NULL stays NULL.
    """
    return F.regexp_replace(as_col(col), "[0-9]", "")


def has_ascii_digit(col) -> Column:
    return as_col(col).rlike("[0-9]")


def loose_key(col) -> Column:
    """Key compared case- and edge-space-insensitively (for audits only)."""
    trimmed = F.regexp_replace(as_col(col), r"^\s+|\s+$", "")
    return F.lower(trimmed)
