"""Keep-first and key-cleaning operators.

"First" is always defined by an explicit source ordinal, never by physical row order.
``row_number() ... == 1`` is planned by Spark as a ``WindowGroupLimit`` that keeps only the
first row per key inside each map task before the shuffle, so a repeated key costs one row
per task rather than all of its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsupply.functions.text import clean_key

_RN = "__rx_rn"


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column | str]) -> DataFrame:
    """One row per ``keys``: the first by ``order_by`` (which should break all ties)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def with_clean_key(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add the cleaned key ``target`` from ``source`` (NULL when the key is unusable)."""
    return df.withColumn(target, clean_key(source))
