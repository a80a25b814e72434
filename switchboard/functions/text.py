"""Text expressions with the conventions of the exported call data.

The call data keeps three kinds of "missing": SQL null, the empty string and,
once values are pasted together, the two letters ``NA``.  These helpers keep
them apart instead of letting ``concat_ws`` silently skip nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA_TEXT = "NA"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def paste(*cols: str | Column, sep: str) -> Column:
    """Join values with ``sep``, writing a null part as ``NA``; never null."""
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit(NA_TEXT)) for c in cols])


def leg_label(method: str | Column = "initiationmethod", reason: str | Column = "disconnectreason") -> Column:
    """How a leg began and ended: ``<method> : <disconnect reason>``."""
    return paste(method, reason, sep=" : ")


def remove_all(c: Column, pattern: str) -> Column:
    """Remove every match of a regular expression."""
    return F.regexp_replace(c, pattern, "")


def remove_first(c: Column, pattern: str) -> Column:
    """Remove only the leftmost match of a regular expression."""
    return F.regexp_replace(c, r"\A((?s:.*?))(?:" + pattern + ")", "$1")


def trim_whitespace(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs and newlines too)."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)\s+\z", ""), r"(?U)\A\s+", "")


def blank_to_null(c: Column, null_words: tuple[str, ...] = (NA_TEXT,)) -> Column:
    """Trim ASCII white space; an empty result or one of ``null_words`` becomes null."""
    trimmed = F.btrim(c, F.lit(" \t\n\x0b\f\r"))
    return F.when((trimmed == "") | trimmed.isin(*null_words), F.lit(None).cast("string")).otherwise(trimmed)
