"""Grouping on case- and accent-insensitive text.

Texts that differ only by case or accents form one group. The group is keyed on a folded
copy of the text (a plain string, so the aggregate stays hash-based and partial
aggregation runs map-side) and shows its smallest original spelling by code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsupply.functions.text import fold


def folded_key(name: str) -> str:
    return f"__rx_fold_{name}"


def group_folded(
    df: DataFrame,
    folded: list[str],
    exact: list[str] | None = None,
    aggs: list[Column] | None = None,
) -> DataFrame:
    """Group by folded ``folded`` columns and exact ``exact`` columns, then aggregate.

    Output columns: the exact keys, each folded column as its smallest spelling, then
    ``aggs``. NULL is a group value of its own.
    """
    exact = exact or []
    aggs = aggs or []
    keyed = df.select("*", *[fold(c).alias(folded_key(c)) for c in folded])
    keys = exact + [folded_key(c) for c in folded]
    shown = [F.min(c).alias(c) for c in folded]
    out = keyed.groupBy(*keys).agg(*(shown + aggs)) if (shown or aggs) else keyed.select(*keys).distinct()
    return out.drop(*[folded_key(c) for c in folded])


def count_distinct_folded(c: str) -> Column:
    """Exact count of distinct non-NULL values of ``c``, ignoring case and accents."""
    return F.count_distinct(fold(c))
