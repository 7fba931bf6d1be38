"""Date-text parsing and day arithmetic.

Shortage lists spell dates several ways. Only two shapes are accepted, and the text must be
exactly that shape with nothing around it; impossible calendar dates parse to NULL rather
than raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: eight digits (yyyyMMdd) and month/day/year with 1-2 digit month and day.
COMPACT_SHAPE = r"^[0-9]{8}\z"
SLASHED_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Reference day for ages when the caller does not give one.
DEFAULT_AS_OF = "2026-02-08"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_compact_date(c: Column | str) -> Column:
    return _col(c).rlike(COMPACT_SHAPE)


def is_slashed_date(c: Column | str) -> Column:
    return _col(c).rlike(SLASHED_SHAPE)


def has_date_shape(c: Column | str) -> Column:
    """True when the text has one of the two accepted shapes (calendar validity not checked)."""
    return is_compact_date(c) | is_slashed_date(c)


def parse_date(c: Column | str) -> Column:
    """Parse ``yyyyMMdd`` or ``M/d/yyyy`` text to a date; anything else, or an impossible date, is NULL."""
    c = _col(c)
    return (
        F.when(is_compact_date(c), F.try_to_date(c, "yyyyMMdd"))
        .when(is_slashed_date(c), F.try_to_date(c, "M/d/yyyy"))
        .otherwise(F.lit(None).cast("date"))
    )


def as_of_date(as_of: str | _dt.date | None) -> Column:
    """A date literal for the reference day (default :data:`DEFAULT_AS_OF`)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()
    return F.to_date(F.lit(as_of))


def days_since(c: Column | str, as_of: str | _dt.date | None = None) -> Column:
    """Whole days from a date column to the reference day, as bigint."""
    return F.datediff(as_of_date(as_of), _col(c)).cast("bigint")
