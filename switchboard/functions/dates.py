"""Calendar and clock expressions over ISO timestamp text.

Times are kept as exported text (``YYYY-MM-DDTHH:MM:SSZ``).  Nothing here
depends on the session time zone: dates and clock times are cut from the text,
and elapsed seconds are computed from days since the epoch plus seconds of the
day, so a job gives the same answer wherever it runs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchboard.functions.numbers import whole_number


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_of_text(c: str | Column) -> Column:
    """The date of the first ten characters (``YYYY-MM-DD``); null if not a real date."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def date_from_parts(c: str | Column) -> Column:
    """A date from characters 1-4, 6-7 and 9-10 read as year, month and day.

    Separators and trailing text are ignored, so ``2024/02/29 x`` is a date and
    ``31/01/2026`` is not.  Null when the parts do not form a real date.
    """
    text = _col(c)
    year = whole_number(F.substring(text, 1, 4))
    month = whole_number(F.substring(text, 6, 2))
    day = whole_number(F.substring(text, 9, 2))
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(in_range, F.try_to_date(iso, "yyyy-MM-dd"))


def is_real_date(c: str | Column) -> Column:
    """True when :func:`date_from_parts` finds a real date."""
    return date_from_parts(c).isNotNull()


def week_of_year_monday(d: Column) -> Column:
    """``YYYY-WW`` where weeks start on Monday and days before the first Monday are week 00."""
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")
    return F.when(d.isNotNull(), F.concat(F.date_format(d, "yyyy"), F.lit("-"), F.lpad(week.cast("string"), 2, "0")))


def clock_text(c: str | Column) -> Column:
    """Characters 12 to 19 of a timestamp text: its ``HH:MM:SS`` time of day."""
    return F.substring(_col(c), 12, 8)


def clock_seconds(clock: Column) -> Column:
    """Seconds since midnight of ``HH:MM:SS`` text; null unless it is a valid time."""
    ok = clock.rlike(r"^\d{2}:\d{2}:\d{2}$")
    h = F.substring(clock, 1, 2).try_cast("int")
    m = F.substring(clock, 4, 2).try_cast("int")
    s = F.substring(clock, 7, 2).try_cast("int")
    valid = ok & (h < 24) & (m < 60) & (s < 62)
    return F.when(valid, (h * 3600 + m * 60 + s).cast("bigint"))


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01T00:00:00 of a UTC timestamp text (first 19 characters)."""
    text = _col(c)
    day = date_of_text(text)
    secs = clock_seconds(clock_text(text))
    days = F.datediff(day, F.lit(_dt.date(1970, 1, 1)))
    return F.when(day.isNotNull() & secs.isNotNull(), days.cast("bigint") * 86400 + secs)


def as_date(value: _dt.date | str) -> _dt.date:
    """A parameter given as a date or ``YYYY-MM-DD`` text."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)
