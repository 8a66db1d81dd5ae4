"""Exact money arithmetic and narrowing to 32-bit integers.

The totals job sums amounts and narrows the sum to a 32-bit integer.  Sums
are taken on exact decimals (``DECIMAL(18,2)`` inputs sum to
``DECIMAL(28,2)``), so results never depend on row order or partitioning.
Narrowing has four behaviours, chosen by ``overflow``:

* ``"error"``  -- raise when the whole part is outside the int range;
* ``"null"``   -- NULL when it is outside;
* ``"wrap"``   -- reduce modulo 2^32 into ``-2^31 .. 2^31-1`` (what a
  non-ANSI cast does to exact numbers: ``3000000000 -> -1294967296``);
* ``"legacy"`` -- ``wrap`` for exact types, saturate floating values and map
  NaN to 0 (a non-ANSI cast of a double).

In every mode the fraction is cut toward zero (``10.9 -> 10``,
``-10.9 -> -10``) and NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichkit.functions.util import as_col

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1
TWO_32 = 2 ** 32
MONEY = T.DecimalType(28, 2)


def whole_part(col) -> Column:
    """Cut the fraction toward zero, keeping the exact type (decimal stays decimal)."""
    c = as_col(col)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))


def fits_int(whole: Column) -> Column:
    return (whole >= F.lit(INT_MIN)) & (whole <= F.lit(INT_MAX))


def wrap_int32(whole: Column) -> Column:
    """Reduce an exact whole number modulo 2^32 into the signed 32-bit range."""
    m = F.pmod(whole, F.lit(TWO_32))
    return F.when(m > F.lit(INT_MAX), m - F.lit(TWO_32)).otherwise(m).cast("int")


def truncate_to_int(col, overflow: str = "error", floating: bool = False) -> Column:
    """Narrow a number to ``INT``, truncating toward zero.

    ``floating`` says the input is DOUBLE/FLOAT (only matters for
    ``"legacy"``, which saturates floating values instead of wrapping).
    """
    c = as_col(col)
    if overflow == "legacy" and floating:
        return (F.when(c.isNull(), F.lit(None).cast("int"))
                .when(F.isnan(c), F.lit(0))
                .when(c >= F.lit(float(INT_MAX)), F.lit(INT_MAX))
                .when(c <= F.lit(float(INT_MIN)), F.lit(INT_MIN))
                .otherwise(whole_part(c).cast("int")))
    if floating:
        c = F.when(~F.isnan(c), c)
    whole = whole_part(c)
    if overflow in ("wrap", "legacy"):
        return wrap_int32(whole)
    if overflow == "null":
        return F.when(fits_int(whole), whole.cast("int"))
    if overflow == "error":
        return (F.when(whole.isNull() | fits_int(whole), whole.cast("int"))
                .otherwise(F.raise_error(F.concat(
                    F.lit("value out of 32-bit range: "), whole.cast("string")))
                    .cast("int")))
    raise ValueError(f"unknown overflow mode {overflow!r}")


def exact_sum(col) -> Column:
    """Sum of non-NULL values as an exact ``DECIMAL(28,2)``; NULL when none."""
    return F.sum(as_col(col).cast(T.DecimalType(18, 2))).cast(MONEY)
