"""Numbers read from text columns.

Durations and counts are exported as text ("37", "37.0", sometimes junk).  A
value is read as a number and cut towards zero to whole units; text that is
not a number becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Decimal numbers as exports write them, with the whole part on its own where there is no exponent.
WHOLE = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
DECIMAL = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def whole_number(c: str | Column) -> Column:
    """Text read as a decimal number and truncated to a long; null when not a number.

    Suffixes and hexadecimal forms that a plain cast accepts (``12d``, ``0x1p3``) are not numbers
    here, and whole numbers keep every digit.
    """
    text = _col(c).cast("string")
    return (F.when(text.rlike(WHOLE), F.regexp_extract(text, WHOLE, 1).try_cast("bigint"))
            .when(text.rlike(DECIMAL), text.try_cast("double").try_cast("bigint")))


def zero_filled(c: str | Column) -> Column:
    """Like :func:`whole_number`, with null and non-numbers counted as 0."""
    return F.coalesce(whole_number(c), F.lit(0).cast("bigint"))


def flag(condition: Column) -> Column:
    """A 0/1 integer flag; a null condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")
