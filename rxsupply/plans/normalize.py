"""Normalization of landed directory and shortage records into the four base tables.

The directory arrives as nested product records (each with a list of packages), the
shortage list as flat notice records. Keys are cleaned (edge white space removed, NULL /
empty / ``nan`` dropped) and deduplicated keeping the first record in source order.
Repeated shortage notices are kept on purpose: each landed notice is one shortage row.

Also here are the uncleaned "wide" tables used by exploratory profiling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply import schemas
from rxsupply.functions.text import clean_key, empty_to_null, list_text
from rxsupply.operators.dedupe import keep_first
from rxsupply.operators.numbering import number_rows

ORDER = "record_no"


# ---------------------------------------------------------------- products


def normalize_ndc_products(ndc: DataFrame) -> DataFrame:
    """``raw_ndc``: one row per cleaned product key, copied from its first record.

    Text columns turn exactly-empty strings into NULL; the route list is rendered as list
    text (``['ORAL', 'TOPICAL']``).
    """
    keyed = ndc.select(
        clean_key("product_ndc").alias("product_ndc"),
        F.col(ORDER),
        *[
            empty_to_null(c).alias(c)
            for c in ("generic_name", "labeler_name", "brand_name")
        ],
        F.col("finished"),
        *[
            empty_to_null(c).alias(c)
            for c in ("marketing_category", "dosage_form")
        ],
        empty_to_null(list_text("route")).alias("route"),
        *[
            empty_to_null(c).alias(c)
            for c in ("product_type", "marketing_start_date", "application_number")
        ],
    ).where(F.col("product_ndc").isNotNull())
    first = keep_first(keyed, ["product_ndc"], [F.col(ORDER)])
    return first.select(*schemas.column_names(schemas.RAW_NDC))


# ---------------------------------------------------------------- packages


PACKAGE_DETAIL = ("description", "marketing_start_date")


def package_elements(ndc: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """Every packaging element of every directory record, with its parent and list position.

    ``posexplode`` (not the outer form) so a NULL or empty list yields no rows. The key and the
    named ``fields`` are exploded together and nothing else is read, so a record with very many
    packages costs no more than as many records with one.
    """
    names = ("package_ndc", *fields)
    elements = F.arrays_zip(*(F.col(f"packaging.{name}").alias(name) for name in names))
    rows = ndc.select(F.col(ORDER), F.col("product_ndc").alias("parent_product_ndc"), F.posexplode(elements).alias("position", "element"))
    return rows.select(ORDER, "position", "parent_product_ndc", *(F.col(f"element.{name}").alias(name) for name in names))


def normalize_ndc_packages(ndc: DataFrame, detail: bool = True) -> DataFrame:
    """``raw_ndc_packaging``: one row per cleaned package key, from its first element.

    Packages of repeated product records are included, so a package listed under two
    products belongs to the one whose record comes first. Without ``detail`` the table has its
    two keys only, and descriptions are not read.
    """
    fields = PACKAGE_DETAIL if detail else ()
    elements = package_elements(ndc, fields).select(
        clean_key("package_ndc").alias("package_ndc"),
        clean_key("parent_product_ndc").alias("product_ndc"),
        *(empty_to_null(name).alias(name) for name in fields),
        F.col(ORDER),
        F.col("position"),
    ).where(F.col("package_ndc").isNotNull())
    first = keep_first(elements, ["package_ndc"], [F.col(ORDER), F.col("position")])
    return first.select(*(c for c in schemas.column_names(schemas.RAW_NDC_PACKAGING) if c in first.columns))


# ---------------------------------------------------------------- shortages


def shortage_rows(notices: DataFrame) -> DataFrame:
    """Cleaned shortage rows in base-table shape, without ids; keeps ``record_no`` for ordering."""
    return notices.select(
        F.col(ORDER),
        clean_key("package_ndc").alias("package_ndc"),
        empty_to_null("generic_name").alias("generic_name"),
        empty_to_null("company_name").alias("company_name"),
        empty_to_null("status").alias("status"),
        empty_to_null(list_text("therapeutic_category")).alias("therapeutic_category"),
        empty_to_null("initial_posting_date").alias("initial_posting_date"),
        empty_to_null("update_date").alias("update_date"),
        empty_to_null("presentation").alias("dosage_form"),
        F.lit(None).cast("string").alias("reason"),
        F.col("contact_info"),
    ).where(F.col("package_ndc").isNotNull())


def numbered_shortages(notices: DataFrame) -> DataFrame:
    """Cleaned shortage rows with ``shortage_id`` = 1..N in record order (plus ``record_no``)."""
    return number_rows(shortage_rows(notices), [F.col(ORDER)], "shortage_id")


def normalize_shortages(notices: DataFrame) -> DataFrame:
    """``raw_drug_shortages``: every notice with a usable package key, numbered in load order.

    ``dosage_form`` carries the notice's presentation text and ``reason`` is always NULL,
    matching the base table's established meaning.
    """
    return numbered_shortages(notices).select(*schemas.column_names(schemas.RAW_DRUG_SHORTAGES))


# ---------------------------------------------------------------- contacts


def normalize_contacts(notices: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """``shortage_contacts``: distinct (package, contact) pairs, tied to the package's first shortage.

    ``shortage_id`` is the lowest load id among shortage rows of the contact's package (the
    base-table id, never the renumbered enriched id); ``contact_id`` numbers pairs by their
    first occurrence.
    """
    rows = numbered if numbered is not None else numbered_shortages(notices)
    pairs = (
        rows.where(F.col("contact_info").isNotNull() & (F.col("contact_info") != ""))
        .groupBy("package_ndc", "contact_info")
        .agg(F.min(ORDER).alias("first_record"))
    )
    first_id = rows.groupBy("package_ndc").agg(F.min("shortage_id").alias("shortage_id"))
    linked = pairs.join(first_id, "package_ndc", "inner")
    numbered_pairs = number_rows(linked, [F.col("first_record")], "contact_id")
    return numbered_pairs.select(*schemas.column_names(schemas.SHORTAGE_CONTACTS))


# ---------------------------------------------------------------- wide (uncleaned) tables

PRODUCTS_WIDE_COLUMNS = [
    "record_no",
    "product_ndc",
    "generic_name",
    "labeler_name",
    "brand_name",
    "finished",
    "marketing_category",
    "dosage_form",
    "route",
    "product_type",
    "marketing_start_date",
    "application_number",
    "listing_expiration_date",
    "marketing_end_date",
    "pharm_class",
    "dea_schedule",
]

SHORTAGES_WIDE_COLUMNS = [
    "record_no",
    "package_ndc",
    "generic_name",
    "company_name",
    "status",
    "presentation",
    "therapeutic_category",
    "initial_posting_date",
    "update_date",
    "contact_info",
    "availability",
    "shortage_reason",
    "update_type",
    "discontinued_date",
    "change_date",
    "resolved_note",
    "dosage_form",
]


def products_wide(ndc: DataFrame) -> DataFrame:
    """Fifteen directory columns per record (plus ``record_no``), uncleaned and undeduplicated."""
    return ndc.select(*PRODUCTS_WIDE_COLUMNS)


def packages_wide(ndc: DataFrame) -> DataFrame:
    """Every packaging element of records that have a product key, keys kept exactly as landed."""
    elements = package_elements(ndc.where(F.col("product_ndc").isNotNull()), (*PACKAGE_DETAIL, "marketing_end_date"))
    return elements.select(
        F.col(ORDER),
        F.col("position").cast("bigint").alias("position"),
        F.col("parent_product_ndc").alias("product_ndc"),
        "package_ndc",
        "description",
        "marketing_start_date",
        "marketing_end_date",
    )


def shortages_wide(notices: DataFrame) -> DataFrame:
    """Every shortage-list field per record, uncleaned; the category stays a list."""
    return notices.select(*SHORTAGES_WIDE_COLUMNS)
