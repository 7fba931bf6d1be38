"""Frequency tables: value counts, keep-top-groups and zero-filled crosstabs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str | Column, n: int | None = None, name: str = "value") -> DataFrame:
    """``(value, row_count)`` of non-NULL values, most frequent first (ties by value); top ``n``.

    The top-n is an ordered limit, planned as a per-task top-k before a single merge.
    """
    col = F.col(column) if isinstance(column, str) else column
    counts = df.where(col.isNotNull()).groupBy(col.alias(name)).agg(F.count(F.lit(1)).alias("row_count"))
    if n is None:
        return counts
    return counts.orderBy(F.col("row_count").desc(), F.col(name)).limit(n)


def top_values_per_group(counts: DataFrame, group: str, measure: str, value: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``measure`` within each ``group`` (ties by ``value``).

    A plain ``row_number() <= n`` filter, which Spark applies inside each task before the
    shuffle, so a group's full list of values never lands in one task.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(value))
    return counts.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n).drop("__rank")


def keep_top_groups(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the ``n`` most frequent non-NULL keys.

    The chosen keys (at most ``n`` rows) are broadcast to a semi join.
    """
    top = value_counts(df, key, n, name=key).select(key)
    return df.join(F.broadcast(top), key, "left_semi")


def crosstab(df: DataFrame, row: str, col: str, row_order: DataFrame | None = None) -> DataFrame:
    """Long-form count matrix: every ``row`` value by every ``col`` value seen, 0 where absent.

    The list of column values is a scalar subquery (one array), expanded per row value; no
    join pairs data rows with each other.
    """
    pairs = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = pairs.groupBy(row, col).agg(F.count(F.lit(1)).alias("row_count"))
    rows = row_order if row_order is not None else pairs.select(row).distinct()
    columns = pairs.select(F.array_sort(F.collect_set(col)).alias("values")).scalar()
    grid = rows.select(row, F.explode(columns).alias(col))
    return grid.join(counts, [row, col], "left").select(
        row, col, F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
