"""Text rendering helpers for report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1_000_000


def fixed6(total: Column, count: Column) -> Column:
    """``total / count`` printed with exactly six decimals, exactly rounded.

    The quotient of the exact integer sum and the count is rounded half away
    from zero at the sixth decimal, using only integer and DECIMAL(38, 0)
    arithmetic, so no binary floating point error reaches the text.  Null when
    the count is zero or null.
    """
    a = F.abs(total.cast("decimal(38,0)"))
    n = count.cast("decimal(38,0)")
    rest = a % n
    whole = ((a - rest) / n).cast("decimal(38,0)")
    num = rest * (2 * _SCALE) + n
    den = n * 2
    frac = ((num - num % den) / den).cast("decimal(38,0)")
    carry = frac >= _SCALE
    whole = F.when(carry, whole + 1).otherwise(whole)
    frac = F.when(carry, frac - _SCALE).otherwise(frac)
    sign = F.when(total < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.concat(
        sign,
        whole.cast("string"),
        F.lit("."),
        F.lpad(frac.cast("bigint").cast("string"), 6, "0"),
    )
    return F.when(count > 0, text)


def list_text(values: Column) -> Column:
    """Render an array as ``[1, 2, 3]``."""
    return F.concat(F.lit("["), F.array_join(values.cast("array<string>"), ", "), F.lit("]"))
