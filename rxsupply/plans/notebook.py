"""Exploratory profiles over the uncleaned tables and their plain notice-to-package join.

These mirror an analyst's first look at the data: missing-value shares, frequency tables,
a company-by-status matrix and a duration distribution. Text compares exactly here (case,
accents and spaces count) and NULL keys are left out of frequency tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply.functions.dates import parse_date
from rxsupply.functions.text import list_text
from rxsupply.operators.dedupe import keep_first
from rxsupply.operators.frequencies import crosstab, keep_top_groups, top_values_per_group, value_counts
from rxsupply.operators.stats import describe_histogram, histogram
from rxsupply.plans.enrich import enrich_with_packaging
from rxsupply.plans.normalize import PRODUCTS_WIDE_COLUMNS
from rxsupply.session import checkpoint_root

PROFILE_COLUMNS = [c for c in PRODUCTS_WIDE_COLUMNS if c != "record_no"]


def null_fractions(df: DataFrame, columns: list[str]) -> DataFrame:
    """Share of NULL values per column, from one aggregate; empty strings and lists are values."""
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    stacked = agg.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])).alias("n"),
    )
    return stacked.select(
        F.col("n.column_name").alias("column_name"),
        F.try_divide(F.col("n.nulls").cast("double"), F.col("__rows").cast("double")).alias("null_fraction"),
    )


def product_null_profile(products_wide: DataFrame) -> DataFrame:
    return null_fractions(products_wide, PROFILE_COLUMNS)


def packages_per_product(packages_wide: DataFrame, n: int = 5) -> DataFrame:
    """Products with the most package rows in the uncleaned package table."""
    return value_counts(packages_wide, "product_ndc", n, name="product_ndc").withColumnRenamed("row_count", "package_rows")


def match_flag_counts(joined: DataFrame) -> DataFrame:
    return joined.groupBy(F.col("product_ndc").isNotNull().alias("matched")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def shortage_frequencies(joined: DataFrame, n: int = 10) -> DataFrame:
    """All statuses with counts, and the top ``n`` categories, dosage forms and companies.

    The three top-n columns are stacked into ``(column_name, value)`` pairs in one scan and
    ranked with a plain ``rank <= n`` filter, which Spark applies inside each task before
    the shuffle, so no column's full list of values lands in one task.
    """
    statuses = value_counts(joined, "status").select(F.lit("status").alias("column_name"), "value", "row_count")
    stacked = joined.select(
        F.explode(
            F.array(
                F.struct(F.lit("therapeutic_category").alias("column_name"), list_text("therapeutic_category").alias("value")),
                F.struct(F.lit("dosage_form").alias("column_name"), F.col("dosage_form").alias("value")),
                F.struct(F.lit("company_name").alias("column_name"), F.col("company_name").alias("value")),
            )
        ).alias("s")
    ).select("s.column_name", "s.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    top = top_values_per_group(counts, "column_name", "row_count", "value", n)
    return statuses.unionByName(top)


def manufacturer_status_matrix(joined: DataFrame, n: int = 10) -> DataFrame:
    """Row counts for each of the ``n`` busiest companies by each status seen among them (0-filled)."""
    rows = keep_top_groups(joined, "company_name", n)
    companies = value_counts(joined, "company_name", n, name="company_name").select("company_name")
    return crosstab(rows, "company_name", "status", row_order=companies)


def duration_summary(joined: DataFrame) -> DataFrame:
    """Distribution of days from posting to last update (both dates must parse)."""
    days = joined.select(
        F.datediff(parse_date("update_date"), parse_date("initial_posting_date")).cast("bigint").alias("days")
    )
    # A global aggregate always yields one row; on empty input the count is 0 and the rest NULL.
    summary = describe_histogram(histogram(days, "days"))
    return summary.select(
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def package_shortage_view(shortages_wide: DataFrame, packages_wide: DataFrame, only_current: bool = False) -> DataFrame:
    """Distinct rows of the join's package-level columns.

    Each side is made distinct before the join. Its rows then differ, so the pairs of keys that
    both sides list often are neither sorted nor held.
    """
    rows = shortages_wide.where(F.col("status") == "Current") if only_current else shortages_wide
    notices = rows.select("package_ndc", "generic_name", "company_name", "status").distinct()
    packages = packages_wide.select("package_ndc", "product_ndc", "description").join(notices, "package_ndc", "left_semi").distinct()
    rows = enrich_with_packaging(notices, packages)
    return rows.select("generic_name", "company_name", "status", "description", "product_ndc", "package_ndc")


def _most_packages(groups: DataFrame, n: int) -> DataFrame:
    return groups.orderBy(F.col("affected_packages").desc(), F.col("product_ndc"), F.col("generic_name")).limit(n)


def affected_packages(shortages_wide: DataFrame, packages_wide: DataFrame) -> DataFrame:
    """``product_ndc, generic_name, affected_packages`` where a product has two or more packages in shortage under a name.

    Two packages in common are one more than a product's most widely named package, so pairs of
    product and name are looked for among its other packages only. That one is counted
    afterwards: a blank key shared by many products and names doesn't pair them all.
    """
    named = shortages_wide.where(F.col("package_ndc").isNotNull() & F.col("generic_name").isNotNull()).select("package_ndc", "generic_name").distinct()
    names = named.groupBy("package_ndc").agg(F.count(F.lit(1)).alias("names"))
    listed = packages_wide.where(F.col("product_ndc").isNotNull()).select("product_ndc", "package_ndc").join(names, "package_ndc").distinct()
    widest = listed.groupBy("product_ndc").agg(F.max_by("package_ndc", F.struct("names", "package_ndc")).alias("widest"))
    others = listed.join(widest, "product_ndc").where(F.col("package_ndc") != F.col("widest"))
    pairs = others.join(named, "package_ndc").groupBy("product_ndc", "generic_name", "widest").agg(F.count(F.lit(1)).alias("others"))
    last = named.select(F.col("package_ndc").alias("widest"), "generic_name", F.lit(1).alias("last"))
    return (
        pairs.join(last, ["widest", "generic_name"], "left")
        .select("product_ndc", "generic_name", (F.col("others") + F.coalesce("last", F.lit(0))).alias("affected_packages"))
        .where(F.col("affected_packages") > 1)
    )


def multi_package_rows(shortages_wide: DataFrame, packages_wide: DataFrame, n: int = 10) -> DataFrame:
    """The join's rows that decide :func:`multi_package_products`.

    These are the chosen products and names only, with the first named company's notice per
    package and name and the first listing per package and product.
    """
    checkpoint_root(shortages_wide.sparkSession)
    top = F.broadcast(_most_packages(affected_packages(shortages_wide, packages_wide), n).checkpoint())
    notices = shortages_wide.join(top, "generic_name", "left_semi")
    packages = packages_wide.join(top, "product_ndc", "left_semi")
    return enrich_with_packaging(
        keep_first(notices, ["package_ndc", "generic_name"], [F.col("company_name").isNull(), F.col("record_no")]),
        keep_first(packages, ["package_ndc", "product_ndc"], [F.col("record_no"), F.col("position")]),
    )


def multi_package_products(joined: DataFrame, n: int = 10) -> DataFrame:
    """Products (per exact generic name) touching most packages, with their first named company."""
    rows = joined.where(F.col("product_ndc").isNotNull() & F.col("generic_name").isNotNull())
    order = F.when(
        F.col("company_name").isNotNull(),
        F.struct("notice_record_no", "package_record_no", "package_position"),
    )
    grouped = rows.groupBy("product_ndc", "generic_name").agg(
        F.min_by("company_name", order).alias("company_name"),
        F.count_distinct("package_ndc").alias("affected_packages"),
    )
    return _most_packages(grouped.where(F.col("affected_packages") > 1), n)


def exposure_rows(shortages_wide: DataFrame, packages_wide: DataFrame, n: int = 10) -> DataFrame:
    """The join's rows that decide :func:`manufacturer_exposure`, without further notice columns.

    Notices alone say which companies have the most packages; only theirs are joined.
    """
    named = shortages_wide.where(F.col("company_name").isNotNull()).select("company_name", "package_ndc").distinct()
    packages = named.groupBy("company_name").agg(F.count("package_ndc").alias("affected_packages"))
    top = packages.orderBy(F.col("affected_packages").desc(), F.col("company_name")).limit(n)
    return enrich_with_packaging(named.join(F.broadcast(top), "company_name", "left_semi"), packages_wide.select("package_ndc", "product_ndc"))


def manufacturer_exposure(joined: DataFrame, n: int = 10) -> DataFrame:
    """Companies (exact text) with the most distinct packages in shortage, any status."""
    return (
        joined.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            F.count_distinct("package_ndc").alias("affected_packages"),
            F.count_distinct("product_ndc").alias("affected_products"),
        )
        .orderBy(F.col("affected_packages").desc(), F.col("company_name"))
        .limit(n)
    )
