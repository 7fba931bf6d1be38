"""Enrichment: each shortage row joined to its package and that package's product.

The shortage side is preserved (left joins), so the enriched table has exactly one row
per shortage row. Both lookups are exact-text equi-joins; the package and product tables
come out of key deduplication already hash-partitioned on their keys, so Spark can reuse
that partitioning for the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply import schemas
from rxsupply.functions.classify import fold_status
from rxsupply.functions.dates import parse_date
from rxsupply.operators.frequencies import value_counts
from rxsupply.operators.numbering import number_rows

ENRICHED_COLUMNS = schemas.column_names(schemas.SHORTAGES_WITH_NDC)


def _package_side(packages: DataFrame) -> DataFrame:
    renamed = {"description": "package_description", "marketing_start_date": "package_marketing_start_date"}
    return packages.select("package_ndc", "product_ndc", *(F.col(c).alias(name) for c, name in renamed.items() if c in packages.columns))


def _product_side(products: DataFrame) -> DataFrame:
    return products.select(
        "product_ndc",
        F.col("generic_name").alias("ndc_generic_name"),
        F.col("labeler_name").alias("manufacturer"),
        "brand_name",
        "finished",
        "marketing_category",
        F.col("dosage_form").alias("ndc_dosage_form"),
        "route",
        "product_type",
        "application_number",
    )


NOTICE_COLUMNS = ("package_ndc", "generic_name", "company_name", "status", "therapeutic_category", "initial_posting_date", "update_date", "dosage_form", "reason")


def notice_side(shortages: DataFrame) -> DataFrame:
    """What the enriched table takes from the shortage list itself, row by row.

    Both lookups have unique keys, so they neither add nor drop rows: analyses of these columns
    alone give the same result without any join. A ``shortage_id`` or ``record_no`` present on
    the input is kept.
    """
    return shortages.select(
        *[c for c in ("shortage_id", "record_no") if c in shortages.columns],
        "package_ndc",
        F.col("generic_name").alias("shortage_generic_name"),
        "company_name",
        fold_status("status").alias("status"),
        "therapeutic_category",
        "initial_posting_date",
        "update_date",
        parse_date("initial_posting_date").alias("initial_posting_date_dt"),
        parse_date("update_date").alias("update_date_dt"),
        F.col("dosage_form").alias("shortage_dosage_form"),
        "reason",
    )


def matched_rows(shortages: DataFrame, packages: DataFrame) -> DataFrame:
    """The notice columns with the product code of the notice's package, NULL where there is none."""
    return notice_side(shortages).join(packages.select("package_ndc", "product_ndc"), "package_ndc", "left")


def enriched_rows(shortages: DataFrame, packages: DataFrame, products: DataFrame) -> DataFrame:
    """The enriched columns without renumbering, ids as :func:`notice_side` keeps them.

    Columns on packages are left out where ``packages`` has its keys only.
    """
    joined = notice_side(shortages).join(_package_side(packages), "package_ndc", "left").join(
        _product_side(products), "product_ndc", "left"
    )
    cols = [c for c in ENRICHED_COLUMNS if c in joined.columns]
    return joined.select(*cols, *(["record_no"] if "record_no" in joined.columns else []))


def numbered_notices(shortages: DataFrame) -> DataFrame:
    """The notices with the enriched table's ``shortage_id``: 1..N by package, ties by load order.

    Load ids follow record order, so cleaned rows that still carry ``record_no`` can be
    renumbered directly, without first computing their load ids.
    """
    order = "record_no" if "record_no" in shortages.columns else "shortage_id"
    rows = shortages.select(*NOTICE_COLUMNS, F.col(order).alias("__load_order"))
    return number_rows(rows, [F.col("package_ndc"), F.col("__load_order")], "shortage_id")


def enrich_shortages(shortages: DataFrame, packages: DataFrame, products: DataFrame) -> DataFrame:
    """``shortages_with_ndc``: enriched rows renumbered by :func:`numbered_notices`.

    Numbers depend on the notices alone and are given before the joins, so no directory text is
    sorted or checkpointed.
    """
    return enriched_rows(numbered_notices(shortages), packages, products)


def unmatched_shortages(e: DataFrame) -> DataFrame:
    """Enriched rows with no product: no package has their key, or the package has no product."""
    return e.where(F.col("product_ndc").isNull()).select(
        "shortage_id", "package_ndc", "shortage_generic_name", "company_name", "status"
    )


#: How the wide tables' columns are called in their join.
WIDE_NOTICE_COLUMNS = {
    "record_no": "notice_record_no",
    "package_ndc": "package_ndc",
    "generic_name": "generic_name",
    "company_name": "company_name",
    "status": "status",
    "therapeutic_category": "therapeutic_category",
    "dosage_form": "dosage_form",
    "initial_posting_date": "initial_posting_date",
    "update_date": "update_date",
}
WIDE_PACKAGE_COLUMNS = {
    "package_ndc": "package_ndc",
    "product_ndc": "product_ndc",
    "description": "description",
    "record_no": "package_record_no",
    "position": "package_position",
}

# A key's notices are joined to its packages in slices of about this many.
SLICE = 200
# Only the most frequent keys are sliced, so that their list stays small enough to broadcast.
SLICED_KEYS = 1000


def _present(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).alias(name) for c, name in names.items() if c in df.columns])


def enrich_with_packaging(shortages_wide: DataFrame, packages_wide: DataFrame) -> DataFrame:
    """Uncleaned notices left-joined to uncleaned package rows on exact key text.

    A key listed k times among package rows yields k rows; a NULL key matches nothing. Blank keys
    stand on many rows of both sides, whose pairs grow with the square of the tables: their
    notices are dealt into slices that are joined in tasks of their own. An analysis that needs
    fewer pairs passes fewer rows; columns that the inputs lack are left out.
    """
    s, p = _present(shortages_wide, WIDE_NOTICE_COLUMNS), _present(packages_wide, WIDE_PACKAGE_COLUMNS)
    counts = value_counts(s, "package_ndc", SLICED_KEYS, name="package_ndc").where(F.col("row_count") > SLICE)
    frequent = F.broadcast(counts.select("package_ndc", F.ceil(F.col("row_count") / SLICE).cast("int").alias("__slices")))
    slices = F.coalesce("__slices", F.lit(1))
    dealt = s.join(frequent, "package_ndc", "left").select(*s.columns, F.pmod(F.xxhash64(*s.columns), slices).cast("int").alias("__slice"))
    copied = p.join(frequent, "package_ndc", "left").select(*p.columns, F.explode(F.sequence(F.lit(0), slices - 1)).alias("__slice"))
    rows = dealt.join(copied, ["package_ndc", "__slice"], "left")
    return rows.select(*s.columns, *[c for c in p.columns if c != "package_ndc"])
