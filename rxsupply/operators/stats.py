"""Distribution summaries computed from pre-aggregated histograms.

Exact quantiles normally need every value of a group in one task. Integer measures such as
day counts have a bounded number of distinct values, so the values are first counted per
distinct value (a map-side-combined aggregate), and quantiles, mean and variance are read
off that histogram. Sums are taken as decimals, so mean and variance are exact before the
final conversion to double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_V = "__rx_v"
_N = "__rx_n"
_END = "__rx_end"
_TOTAL = "__rx_total"


def histogram(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """Counts per distinct non-NULL ``value`` (within ``by`` groups)."""
    by = by or []
    return df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias(_V)).agg(F.count(F.lit(1)).alias(_N))


def describe_histogram(hist: DataFrame, by: list[str] | None = None, quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, linearly interpolated quantiles and max per group.

    ``hist`` comes from :func:`histogram`. Quantile ``q`` sits at 0-based rank
    ``h = (n - 1) * q`` and interpolates between the order statistics at ``floor(h)`` and
    ``ceil(h)``, as pandas and NumPy do by default.
    """
    by = by or []
    w_run = Window.partitionBy(*by).orderBy(_V).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*by)
    cum = hist.select(
        *by,
        _V,
        _N,
        F.sum(_N).over(w_run).alias(_END),
        F.sum(_N).over(w_all).alias(_TOTAL),
    )
    n = F.first(_TOTAL)
    dec = "decimal(38,0)"
    s1 = F.sum(F.col(_V).cast(dec) * F.col(_N).cast(dec))
    s2 = F.sum(F.col(_V).cast(dec) * F.col(_V).cast(dec) * F.col(_N).cast(dec))
    aggs = [
        n.alias("count"),
        s1.alias("__s1"),
        s2.alias("__s2"),
        F.min(_V).alias("min"),
        F.max(_V).alias("max"),
    ]
    names = []
    for q in quantiles:
        h = (F.col(_TOTAL) - 1) * F.lit(q)
        lo_rank = F.floor(h)
        hi_rank = F.ceil(h)
        tag = f"{int(round(q * 100))}"
        aggs.append(F.min(F.when(F.col(_END) > lo_rank, F.col(_V))).alias(f"__lo{tag}"))
        aggs.append(F.min(F.when(F.col(_END) > hi_rank, F.col(_V))).alias(f"__hi{tag}"))
        aggs.append(F.first(h - lo_rank).alias(f"__fr{tag}"))
        names.append(tag)
    agg = cum.groupBy(*by).agg(*aggs)
    # Sums are exact integers; only the final divisions are floating point.
    cnt = F.col("count").cast("decimal(38,0)")
    mean = F.try_divide(F.col("__s1").cast("double"), cnt.cast("double"))
    spread = (cnt * F.col("__s2") - F.col("__s1") * F.col("__s1")).cast("double")
    var = F.try_divide(spread, (cnt * (cnt - F.lit(1))).cast("double"))
    std = F.when(F.col("count") >= 2, F.sqrt(var))
    qcols = []
    for tag in names:
        lo = F.col(f"__lo{tag}").cast("double")
        hi = F.col(f"__hi{tag}").cast("double")
        qcols.append((lo + F.col(f"__fr{tag}") * (hi - lo)).alias(f"p{tag}"))
    return agg.select(
        *by,
        F.col("count").cast("bigint").alias("count"),
        mean.alias("mean"),
        std.alias("std"),
        F.col("min").cast("double").alias("min"),
        *qcols,
        F.col("max").cast("double").alias("max"),
    )


def rank_quantiles(hist: DataFrame, by: list[str], quantiles) -> DataFrame:
    """Nearest-rank quantiles per group from a histogram: the value at rank ``ceil(q * n)``.

    The share of group rows at or below the returned value is at least ``q`` and the value is
    taken by the group. One output row per (group, quantile).
    """
    w_run = Window.partitionBy(*by).orderBy(_V).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*by)
    cum = hist.select(*by, _V, F.sum(_N).over(w_run).alias(_END), F.sum(_N).over(w_all).alias(_TOTAL))
    qs = F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("quantile")
    expanded = cum.select(*by, _V, _END, _TOTAL, qs)
    target = F.greatest(F.ceil(F.col("quantile") * F.col(_TOTAL)), F.lit(1))
    return expanded.where(F.col(_END) >= target).groupBy(*by, "quantile").agg(F.min(_V).alias("value"))
