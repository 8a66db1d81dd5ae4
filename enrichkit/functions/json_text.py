"""Strict JSON handling on the JVM.

Spark's JSON reader is lenient by default (single quotes, NaN/Infinity and
trailing text after the first value are accepted).  The bodies and lines we
read are only "valid" when they are exactly one JSON object, so parsing uses
strict options and a check that the text ends where the object ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichkit.functions.util import as_col

CORRUPT = "_corrupt_record"

STRICT = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_strict(col, schema: T.StructType) -> Column:
    """``from_json`` with strict options; the result carries ``_corrupt_record``."""
    return F.from_json(as_col(col), with_corrupt(schema), STRICT)


LAST = '{"last":true}'
JSON_SPACE = " \t\n\r"


def object_shaped(col) -> Column:
    """The text is one JSON object and nothing else (outer JSON white space aside).

    The reader stops after the first value, so the text is read as the first
    element of an array that a mark follows: only if the array ends in that
    mark, as its second element, was there exactly one value.
    """
    trimmed = F.btrim(as_col(col), F.lit(JSON_SPACE))
    marked = F.from_json(F.concat(F.lit("["), trimmed, F.lit(f",{LAST}]")), "array<string>", STRICT)
    return (trimmed.startswith("{") & trimmed.endswith("}")
            & F.coalesce((F.size(marked) == 2) & (F.get(marked, F.lit(1)) == LAST), F.lit(False)))


# A number that the JSON reader would spell anew when it is asked for text: 38015.50, 1e5, -0.
RESPELLED = r"[:,\[][ \t\r\n]*+(?:-?[0-9]++[.eE]|-0)"
# A string, or a number outside of strings.
SCALAR = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"|(-?[0-9][0-9.eE+-]*+)'


def exact_numbers(col) -> Column:
    """JSON text in which numbers are strings if some would lose their spelling, so that text fields keep it.

    Damaged text can become sound this way, so its validity is judged on the original.
    """
    c = as_col(col)
    return F.when(c.rlike(RESPELLED), F.regexp_replace(c, SCALAR, '"$1$2"')).otherwise(c)


def without_strings_at(col, keys: Sequence[str]) -> Column:
    """JSON text in which strings at any of ``keys`` are null, for fields that must be numbers.

    Quotes inside a string are escaped, so only real keys can match.
    """
    c, key = as_col(col), rf'"({"|".join(keys)})"([ \t\r\n]*+:[ \t\r\n]*+)"'
    return F.when(c.rlike(key), F.regexp_replace(c, key + r'[^"\\]*+(?:\\.[^"\\]*+)*+"', '"$1"$2null')).otherwise(c)
