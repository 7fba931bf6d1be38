"""The four named views over the enriched shortage table.

Company, generic-name and other free-text groups ignore case and accents and show their
smallest spelling; NDC codes always compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsupply.functions.classify import STATUS_CURRENT
from rxsupply.operators.grouping import group_folded
from rxsupply.sources import published

VIEW_NAMES = (
    "current_package_shortages",
    "multi_package_shortages",
    "manufacturer_risk_analysis",
    "current_manufacturer_risk",
)


def is_current(status: str = "status"):
    return F.col(status) == F.lit(STATUS_CURRENT)


def current_package_shortages(e: DataFrame) -> DataFrame:
    """Distinct current package-level rows with product and package context."""
    rows = e.where(is_current()).select(
        F.col("shortage_generic_name").alias("generic_name"),
        "company_name",
        "status",
        "product_ndc",
        "package_ndc",
        "package_description",
        "therapeutic_category",
        "initial_posting_date",
        "update_date",
    )
    text = [
        "generic_name",
        "company_name",
        "status",
        "package_description",
        "therapeutic_category",
        "initial_posting_date",
        "update_date",
    ]
    out = group_folded(rows, folded=text, exact=["product_ndc", "package_ndc"])
    return out.select(
        "generic_name",
        "company_name",
        "status",
        "product_ndc",
        "package_ndc",
        "package_description",
        "therapeutic_category",
        "initial_posting_date",
        "update_date",
    )


def multi_package_shortages(e: DataFrame) -> DataFrame:
    """Products whose shortages (any status) touch more than one package, per notice name and company."""
    rows = e.where(F.col("product_ndc").isNotNull()).select(
        "product_ndc",
        F.col("shortage_generic_name").alias("generic_name"),
        F.col("company_name").alias("manufacturer"),
        "package_ndc",
    )
    grouped = group_folded(
        rows,
        folded=["generic_name", "manufacturer"],
        exact=["product_ndc"],
        aggs=[F.count_distinct("package_ndc").alias("affected_packages")],
    )
    return grouped.where(F.col("affected_packages") > 1).select(
        "product_ndc", "generic_name", "manufacturer", "affected_packages"
    )


def manufacturer_risk_analysis(e: DataFrame) -> DataFrame:
    """Per company: distinct packages and products overall, and packages currently short."""
    rows = e.where(F.col("company_name").isNotNull())
    grouped = group_folded(
        rows,
        folded=["company_name"],
        aggs=[
            F.count_distinct("package_ndc").alias("affected_packages"),
            F.count_distinct("product_ndc").alias("affected_products"),
            F.count_distinct(F.when(is_current(), F.col("package_ndc"))).alias("current_shortage_packages"),
        ],
    )
    return grouped.select("company_name", "affected_packages", "affected_products", "current_shortage_packages")


def current_manufacturer_risk(e: DataFrame) -> DataFrame:
    """Per company: distinct packages (unmatched included) and matched products in current shortage."""
    rows = e.where(is_current() & F.col("company_name").isNotNull())
    grouped = group_folded(
        rows,
        folded=["company_name"],
        aggs=[
            F.count_distinct("package_ndc").alias("current_affected_packages"),
            F.count_distinct("product_ndc").alias("current_affected_products"),
        ],
    )
    return grouped.select("company_name", "current_affected_packages", "current_affected_products")


def view_tables(e: DataFrame) -> dict[str, DataFrame]:
    """The four views by name."""
    return {
        "current_package_shortages": current_package_shortages(e),
        "multi_package_shortages": multi_package_shortages(e),
        "manufacturer_risk_analysis": manufacturer_risk_analysis(e),
        "current_manufacturer_risk": current_manufacturer_risk(e),
    }


def register_views(spark: SparkSession, root: str, database: str = "default") -> None:
    """Create or replace the four named views over the enriched table published under ``root``.

    Their results are stored, since the table only changes when it is published again. The names
    are the catalog's, so later sessions read them too.
    """
    e = published.read_published(spark, root, "shortages_with_ndc")
    published.publish(spark, view_tables(e), root, database=database)
