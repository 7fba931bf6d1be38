"""Approximate queries against exact brute-force answers and their stated error bounds."""

import os

from pyspark.sql import functions as F

from rxsupply import jobs
from rxsupply.functions.text import fold


def test_portfolio_sketches_are_within_tolerance(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = {r["labeler_name"]: (r["approx_products"], r["approx_packages"]) for r in jobs.approx_labeler_portfolios(spark, d).collect()}
    prods = jobs.products(spark, d).where(F.col("labeler_name").isNotNull())
    pk = jobs.packages(spark, d)
    exact_p = prods.groupBy(fold("labeler_name").alias("k")).agg(F.min("labeler_name").alias("name"), F.count_distinct("product_ndc").alias("n"))
    exact_k = pk.join(prods.select("product_ndc", fold("labeler_name").alias("k")), "product_ndc").groupBy("k").agg(F.count_distinct("package_ndc").alias("m"))
    exact = {r["name"]: (r["n"], r["m"] or 0) for r in exact_p.join(exact_k, "k", "left").collect()}
    assert set(got) == set(exact)
    errors = []
    for name, (n, m) in exact.items():
        a, b = got[name]
        errors.append(abs(a - n) / max(n, 1))
        errors.append(abs(b - m) / max(m, 1))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_duration_quantiles_have_small_rank_error(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    e = jobs.enriched(spark, d, ids=False).where(
        F.col("status").isNotNull() & F.col("initial_posting_date_dt").isNotNull() & F.col("update_date_dt").isNotNull()
    )
    days = {}
    for r in e.select("status", F.datediff("update_date_dt", "initial_posting_date_dt").alias("d")).collect():
        days.setdefault(r["status"], []).append(r["d"])
    got = jobs.approx_duration_quantiles(spark, d).collect()
    assert {r["status"] for r in got} == set(days)
    for r in got:
        values = sorted(days[r["status"]])
        n = len(values)
        assert r["days"] in values
        lo = sum(v < r["days"] for v in values) / n
        hi = sum(v <= r["days"] for v in values) / n
        assert lo - 0.01 <= r["quantile"] <= hi + 0.01 or abs(hi - r["quantile"]) <= 0.01
