"""Shortage analyses over the enriched table: risk by company, duration, packaging, routes.

Ages are whole days from the posting date to a reference day ``as_of`` (default
2026-02-08). Averages and percentages are rounded half away from zero with exact integer
arithmetic. Every top-n list ends its ordering on a unique key so results are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply.functions.classify import drug_type, package_type, route_group
from rxsupply.functions.dates import days_since
from rxsupply.functions.numeric import percent, rounded_ratio
from rxsupply.functions.text import fold
from rxsupply.operators.grouping import count_distinct_folded, group_folded
from rxsupply.operators.components import connected_components
from rxsupply.plans.views import (
    current_manufacturer_risk,
    current_package_shortages,
    is_current,
    multi_package_shortages,
)


def top_manufacturers(e: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies with the most distinct packages in current shortage."""
    return current_manufacturer_risk(e).orderBy(
        F.col("current_affected_packages").desc(), F.col("company_name").asc()
    ).limit(n)


def brand_vs_generic(e: DataFrame, as_of=None) -> DataFrame:
    """Current dated shortages by drug type: rows, companies and average age in days."""
    rows = e.where(is_current() & F.col("initial_posting_date_dt").isNotNull()).select(
        drug_type("brand_name").alias("drug_type"),
        "company_name",
        days_since("initial_posting_date_dt", as_of).alias("days"),
    )
    return (
        rows.groupBy("drug_type")
        .agg(
            F.count(F.lit(1)).alias("shortage_count"),
            count_distinct_folded("company_name").alias("manufacturers_affected"),
            rounded_ratio(F.sum("days"), F.count("days"), 0).alias("avg_days_in_shortage"),
        )
        .orderBy(F.col("shortage_count").desc(), F.col("drug_type"))
    )


def top_multi_package_products(e: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` products (per notice name and company) touching the most packages."""
    return (
        multi_package_shortages(e)
        .orderBy(
            F.col("affected_packages").desc(),
            F.col("product_ndc").asc_nulls_first(),
            F.col("generic_name").asc_nulls_first(),
            F.col("manufacturer").asc_nulls_first(),
        )
        .limit(n)
        .select("generic_name", "manufacturer", "affected_packages", "product_ndc")
    )


def product_type_duration(e: DataFrame, as_of=None) -> DataFrame:
    """Per product type: current dated shortages, companies, average and longest age."""
    rows = e.where(
        is_current() & F.col("product_type").isNotNull() & F.col("initial_posting_date_dt").isNotNull()
    ).select("product_type", "company_name", days_since("initial_posting_date_dt", as_of).alias("days"))
    grouped = group_folded(
        rows,
        folded=["product_type"],
        aggs=[
            F.count(F.lit(1)).alias("current_shortages"),
            count_distinct_folded("company_name").alias("manufacturers"),
            rounded_ratio(F.sum("days"), F.count("days"), 0).alias("avg_days_active"),
            F.max("days").alias("longest_active_days"),
        ],
    )
    return grouped.select(
        "product_type", "current_shortages", "manufacturers", "avg_days_active", "longest_active_days"
    ).orderBy(F.col("current_shortages").desc(), F.col("product_type"))


def _current_package_rows(e: DataFrame) -> DataFrame:
    return e.where(is_current() & F.col("package_description").isNotNull()).select(
        package_type("package_description").alias("package_type"), "company_name"
    )


def package_type_distribution(e: DataFrame) -> DataFrame:
    """Current shortages by package container class, with company counts."""
    return (
        _current_package_rows(e)
        .groupBy("package_type")
        .agg(
            F.count(F.lit(1)).alias("shortage_count"),
            count_distinct_folded("company_name").alias("manufacturers"),
        )
        .orderBy(F.col("shortage_count").desc(), F.col("package_type"))
    )


def package_type_counts(e: DataFrame) -> DataFrame:
    """Current shortages by package container class, counts only."""
    return (
        _current_package_rows(e)
        .groupBy("package_type")
        .agg(F.count(F.lit(1)).alias("shortage_count"))
        .orderBy(F.col("shortage_count").desc(), F.col("package_type"))
    )


def _current_route_rows(e: DataFrame) -> DataFrame:
    return e.where(is_current() & F.col("route").isNotNull()).select(
        route_group("route").alias("administration_route"), "product_ndc"
    )


def route_distribution(e: DataFrame) -> DataFrame:
    """Current shortages by route class (whole route list, not split), with product counts."""
    return (
        _current_route_rows(e)
        .groupBy("administration_route")
        .agg(
            F.count(F.lit(1)).alias("shortage_count"),
            F.count_distinct("product_ndc").alias("products_affected"),
        )
        .orderBy(F.col("shortage_count").desc(), F.col("administration_route"))
    )


def route_counts(e: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` route classes with the most current shortages."""
    return (
        _current_route_rows(e)
        .groupBy("administration_route")
        .agg(F.count(F.lit(1)).alias("shortage_count"))
        .orderBy(F.col("shortage_count").desc(), F.col("administration_route"))
        .limit(n)
    )


def match_rate(e: DataFrame) -> DataFrame:
    """Total, matched and unmatched shortage rows with their share of the total (one scan)."""
    totals = e.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("product_ndc").alias("matched"),
    ).select("total", "matched", (F.col("total") - F.col("matched")).alias("unmatched"))
    stacked = totals.select(
        F.col("total"),
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("i"), F.lit("Total Shortage Records").alias("metric"), F.col("total").alias("count")),
                F.struct(F.lit(1).alias("i"), F.lit("Matched with NDC Data").alias("metric"), F.col("matched").alias("count")),
                F.struct(F.lit(2).alias("i"), F.lit("Unmatched (No NDC Found)").alias("metric"), F.col("unmatched").alias("count")),
            )
        ).alias("m"),
    )
    return stacked.select(
        F.col("m.metric").alias("metric"),
        F.col("m.count").cast("bigint").alias("count"),
        percent(F.col("m.count"), F.col("total"), 2).alias("percentage"),
        F.col("m.i").alias("i"),
    ).orderBy("i").drop("i")


def marketing_category_impact(e: DataFrame) -> DataFrame:
    """Current shortages by marketing category, with company and product counts."""
    rows = e.where(is_current() & F.col("marketing_category").isNotNull())
    grouped = group_folded(
        rows,
        folded=["marketing_category"],
        aggs=[
            F.count(F.lit(1)).alias("shortage_count"),
            count_distinct_folded("company_name").alias("manufacturers"),
            F.count_distinct("product_ndc").alias("products"),
        ],
    )
    return grouped.select("marketing_category", "shortage_count", "manufacturers", "products").orderBy(
        F.col("shortage_count").desc(), F.col("marketing_category")
    )


def longest_running_shortages(e: DataFrame, as_of=None, n: int = 50) -> DataFrame:
    """The ``n`` oldest current, matched, dated shortages with product detail."""
    rows = e.where(
        is_current() & F.col("product_ndc").isNotNull() & F.col("initial_posting_date_dt").isNotNull()
    ).select(
        "shortage_id",
        F.col("company_name").alias("manufacturer"),
        F.col("shortage_generic_name").alias("generic_name"),
        "brand_name",
        F.col("manufacturer").alias("ndc_labeler"),
        F.col("shortage_dosage_form").alias("dosage_form"),
        F.col("route").alias("administration_route"),
        "package_description",
        "product_type",
        F.col("initial_posting_date").alias("posted_date"),
        days_since("initial_posting_date_dt", as_of).alias("days_active"),
    )
    return rows.orderBy(F.col("days_active").desc(), F.col("shortage_id")).limit(n)


def portfolio_vs_risk(e: DataFrame, products: DataFrame, min_portfolio: int = 5, n: int = 20) -> DataFrame:
    """Per company: products in current shortage against the directory portfolio of its labelers.

    The portfolio is every directory product of every labeler that appears on the company's
    current shortage rows. Rather than joining each shortage row to a whole portfolio
    (which fans out to rows times portfolio size), products are counted once per labeler
    and summed over the company's distinct labelers; this is exact because each product
    has exactly one labeler.
    """
    current = e.where(is_current() & F.col("company_name").isNotNull()).select(
        "company_name",
        fold("company_name").alias("company_key"),
        "product_ndc",
        fold("manufacturer").alias("labeler_key"),
    )
    shortages = current.groupBy("company_key").agg(
        F.min("company_name").alias("company_name"),
        F.count_distinct("product_ndc").alias("products_with_shortages"),
    )
    labelers = current.where(F.col("labeler_key").isNotNull()).select("company_key", "labeler_key").distinct()
    per_labeler = (
        products.where(F.col("labeler_name").isNotNull())
        .groupBy(fold("labeler_name").alias("labeler_key"))
        .agg(F.count_distinct("product_ndc").alias("labeler_products"))
    )
    portfolio = (
        labelers.join(per_labeler, "labeler_key", "inner")
        .groupBy("company_key")
        .agg(F.sum("labeler_products").alias("total_ndc_portfolio"))
    )
    joined = shortages.join(portfolio, "company_key", "left").select(
        "company_name",
        "products_with_shortages",
        F.coalesce(F.col("total_ndc_portfolio"), F.lit(0)).cast("bigint").alias("total_ndc_portfolio"),
    )
    return (
        joined.where(F.col("total_ndc_portfolio") >= min_portfolio)
        .select(
            "company_name",
            "products_with_shortages",
            "total_ndc_portfolio",
            percent("products_with_shortages", "total_ndc_portfolio", 2).alias("shortage_rate_percent"),
        )
        .orderBy(F.col("products_with_shortages").desc(), F.col("company_name"))
        .limit(n)
    )


def monthly_new_shortages(e: DataFrame) -> DataFrame:
    """New postings per calendar month, how many are still current, and how many companies."""
    rows = e.where(F.col("initial_posting_date_dt").isNotNull())
    return (
        rows.groupBy(F.trunc("initial_posting_date_dt", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("new_notices"),
            F.count_if(is_current()).alias("current_notices"),
            count_distinct_folded("company_name").alias("companies"),
        )
        .orderBy("month")
    )


def company_labeler_mismatch(e: DataFrame) -> DataFrame:
    """Matched rows whose notice company differs (ignoring case and accents) from the labeler."""
    rows = e.where(
        F.col("company_name").isNotNull()
        & F.col("manufacturer").isNotNull()
        & (fold("company_name") != fold("manufacturer"))
    )
    return (
        rows.groupBy("company_name", "manufacturer")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("product_ndc").alias("products"))
        .orderBy(F.col("rows").desc(), "company_name", "manufacturer")
    )


def current_shortage_contacts(e: DataFrame, shortages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Contacts to call for each package in current shortage, per company spelling group.

    A contact belongs to the package of the base shortage row its ``shortage_id`` names.
    """
    contact_packages = contacts.join(shortages.select("shortage_id", "package_ndc"), "shortage_id", "inner").select(
        "package_ndc", "contact_info"
    )
    current = current_package_shortages(e).select("package_ndc", "company_name").distinct()
    return current.join(contact_packages, "package_ndc", "inner").select(
        "package_ndc", "company_name", "contact_info"
    ).distinct()


def company_alias_clusters(e: DataFrame) -> DataFrame:
    """Cluster folded company and labeler names linked through matched shortage rows."""
    names = e.select(fold("company_name").alias("company"), fold("manufacturer").alias("labeler"))
    nodes = names.select(F.col("company").alias("node")).unionByName(names.select(F.col("labeler").alias("node")))
    edges = names.where(F.col("company").isNotNull() & F.col("labeler").isNotNull()).select(
        F.col("company").alias("src"), F.col("labeler").alias("dst")
    ).distinct()
    return connected_components(nodes.where(F.col("node").isNotNull()).distinct(), edges).select(
        F.col("node").alias("name_key"), F.col("component").alias("cluster_key")
    )


# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
PORTFOLIO_SKETCH_RSD = 0.01


def approx_labeler_portfolios(products: DataFrame, packages: DataFrame, rsd: float = PORTFOLIO_SKETCH_RSD) -> DataFrame:
    """Sketch-estimated distinct products and packages per labeler (case/accent-insensitive).

    Sketches merge map-side, so a labeler holding a large share of the directory costs no
    more than any other group.
    """
    labelled = products.where(F.col("labeler_name").isNotNull()).select(
        "product_ndc", "labeler_name", fold("labeler_name").alias("labeler_key")
    )
    product_counts = labelled.groupBy("labeler_key").agg(
        F.min("labeler_name").alias("labeler_name"),
        F.approx_count_distinct("product_ndc", rsd).alias("approx_products"),
    )
    package_counts = (
        packages.select("package_ndc", "product_ndc")
        .join(labelled.select("product_ndc", "labeler_key"), "product_ndc", "inner")
        .groupBy("labeler_key")
        .agg(F.approx_count_distinct("package_ndc", rsd).alias("approx_packages"))
    )
    return product_counts.join(package_counts, "labeler_key", "left").select(
        "labeler_name",
        F.col("approx_products").cast("bigint"),
        F.coalesce(F.col("approx_packages"), F.lit(0)).cast("bigint").alias("approx_packages"),
    )


DURATION_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_duration_quantiles(e: DataFrame, quantiles=DURATION_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per status, approximate quantiles of days from posting to update (mergeable sketches)."""
    rows = e.where(
        F.col("status").isNotNull() & F.col("initial_posting_date_dt").isNotNull() & F.col("update_date_dt").isNotNull()
    ).select("status", F.datediff("update_date_dt", "initial_posting_date_dt").cast("bigint").alias("days"))
    qs = [float(q) for q in quantiles]
    per_status = rows.groupBy("status").agg(F.percentile_approx("days", qs, accuracy).alias("values"))
    return per_status.select(
        "status",
        F.posexplode("values").alias("i", "days"),
    ).select(
        "status",
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("days").cast("bigint"),
    )


def therapeutic_area_exposure(notices: DataFrame, packages: DataFrame) -> DataFrame:
    """Current shortages by therapeutic area, with company, package and product counts.

    A notice listing several areas counts once in each; areas group ignoring case and accents.
    """
    from rxsupply.functions.classify import fold_status
    from rxsupply.functions.text import clean_key, empty_to_null

    rows = notices.select(
        clean_key("package_ndc").alias("package_ndc"),
        empty_to_null("company_name").alias("company_name"),
        fold_status(empty_to_null("status")).alias("status"),
        F.explode("therapeutic_category").alias("therapeutic_area"),
    ).where(F.col("package_ndc").isNotNull() & is_current() & F.col("therapeutic_area").isNotNull())
    matched = rows.join(packages.select("package_ndc", "product_ndc"), "package_ndc", "left")
    grouped = group_folded(
        matched,
        folded=["therapeutic_area"],
        aggs=[
            F.count(F.lit(1)).alias("current_shortages"),
            count_distinct_folded("company_name").alias("companies"),
            F.count_distinct("package_ndc").alias("packages"),
            F.count_distinct("product_ndc").alias("products"),
        ],
    )
    return grouped.select("therapeutic_area", "current_shortages", "companies", "packages", "products").orderBy(
        F.col("current_shortages").desc(), "therapeutic_area"
    )


def reason_breakdown(current_state: DataFrame) -> DataFrame:
    """Notices whose newest version is current, by stated shortage reason and availability."""
    from rxsupply.functions.classify import fold_status

    rows = current_state.where(fold_status("status") == F.lit("Current"))
    return (
        rows.groupBy("shortage_reason", "availability")
        .agg(F.count(F.lit(1)).alias("notices"), count_distinct_folded("company_name").alias("companies"))
        .orderBy(F.col("notices").desc(), "shortage_reason", "availability")
    )


def discontinuation_calendar(current_state: DataFrame) -> DataFrame:
    """Notices whose newest version is To Be Discontinued, by month of the discontinuation date.

    The date parses by the same two accepted shapes as other dates; notices without a usable
    date fall in the NULL month. Counts: notices, distinct companies and distinct packages.
    """
    from rxsupply.functions.classify import STATUS_TO_BE_DISCONTINUED, fold_status
    from rxsupply.functions.dates import parse_date

    rows = current_state.where(fold_status("status") == F.lit(STATUS_TO_BE_DISCONTINUED))
    return (
        rows.groupBy(F.trunc(parse_date("discontinued_date"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("notices"),
            count_distinct_folded("company_name").alias("companies"),
            F.count_distinct("package_ndc").alias("packages"),
        )
        .orderBy(F.col("month").asc_nulls_last())
    )
