"""Declared schemas of the landed sources and of the published tables.

Every read declares its schema (no inference), and every published table is projected onto
its declared column list so downstream readers always see the same columns and types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

PACKAGE_STRUCT = (
    "struct<package_ndc:string,description:string,marketing_start_date:string,marketing_end_date:string>"
)
INGREDIENT_STRUCT = "struct<name:string,strength:string>"

# Landed directory records, one per product record of the NDC directory.
NDC_DIRECTORY = (
    "record_no bigint, product_ndc string, generic_name string, labeler_name string, brand_name string, "
    "finished boolean, marketing_category string, dosage_form string, route array<string>, "
    "product_type string, marketing_start_date string, application_number string, "
    f"packaging array<{PACKAGE_STRUCT}>, listing_expiration_date string, marketing_end_date string, "
    "pharm_class array<string>, dea_schedule string, product_id string, spl_id string, "
    f"active_ingredients array<{INGREDIENT_STRUCT}>"
)

_NOTICE_FIELDS = (
    "package_ndc string, generic_name string, company_name string, status string, presentation string, "
    "therapeutic_category array<string>, initial_posting_date string, update_date string, "
    "contact_info string, availability string, shortage_reason string, update_type string, "
    "discontinued_date string, change_date string, resolved_note string, dosage_form string"
)

# Landed shortage-list records.
SHORTAGE_NOTICES = "record_no bigint, " + _NOTICE_FIELDS

# Daily revision feed of shortage records.
SHORTAGE_REVISIONS = "revision_id bigint, batch_id bigint, landed_at timestamp, " + _NOTICE_FIELDS

SOURCES = {
    "ndc_directory": NDC_DIRECTORY,
    "shortage_notices": SHORTAGE_NOTICES,
    "shortage_revisions": SHORTAGE_REVISIONS,
}

# Published base tables and the enriched table.
RAW_NDC = (
    "product_ndc string, generic_name string, labeler_name string, brand_name string, finished boolean, "
    "marketing_category string, dosage_form string, route string, product_type string, "
    "marketing_start_date string, application_number string"
)
RAW_NDC_PACKAGING = "package_ndc string, product_ndc string, description string, marketing_start_date string"
RAW_DRUG_SHORTAGES = (
    "shortage_id bigint, package_ndc string, generic_name string, company_name string, status string, "
    "therapeutic_category string, initial_posting_date string, update_date string, dosage_form string, "
    "reason string"
)
SHORTAGE_CONTACTS = "contact_id bigint, shortage_id bigint, contact_info string"
SHORTAGES_WITH_NDC = (
    "shortage_id bigint, package_ndc string, shortage_generic_name string, company_name string, "
    "status string, therapeutic_category string, initial_posting_date string, update_date string, "
    "initial_posting_date_dt date, update_date_dt date, shortage_dosage_form string, reason string, "
    "product_ndc string, package_description string, package_marketing_start_date string, "
    "ndc_generic_name string, manufacturer string, brand_name string, finished boolean, "
    "marketing_category string, ndc_dosage_form string, route string, product_type string, "
    "application_number string"
)

TABLES = {
    "raw_ndc": RAW_NDC,
    "raw_ndc_packaging": RAW_NDC_PACKAGING,
    "raw_drug_shortages": RAW_DRUG_SHORTAGES,
    "shortage_contacts": SHORTAGE_CONTACTS,
    "shortages_with_ndc": SHORTAGES_WITH_NDC,
}

# Primary keys, foreign keys and width limits of the published tables.
PRIMARY_KEYS = {
    "raw_ndc": "product_ndc",
    "raw_ndc_packaging": "package_ndc",
    "raw_drug_shortages": "shortage_id",
    "shortage_contacts": "contact_id",
}
# (child table, column, parent table, parent column, NULL allowed)
FOREIGN_KEYS = [
    ("raw_ndc_packaging", "product_ndc", "raw_ndc", "product_ndc", True),
    ("shortage_contacts", "shortage_id", "raw_drug_shortages", "shortage_id", False),
]
# Column width limits in characters; per-table overrides below.
WIDTH_LIMITS = {
    "product_ndc": 20,
    "package_ndc": 30,
    "status": 50,
    "marketing_category": 100,
    "product_type": 150,
    "application_number": 50,
    "marketing_start_date": 20,
    "package_marketing_start_date": 20,
    "initial_posting_date": 20,
    "update_date": 20,
}
WIDTH_OVERRIDES = {
    "shortages_with_ndc": {"product_type": 100, "company_name": 255},
}


def struct_type(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL column list (no session needed)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names


def width_limits(table: str) -> dict[str, int]:
    """Width limits that apply to the columns ``table`` holds."""
    cols = column_names(TABLES[table])
    limits = {c: n for c, n in WIDTH_LIMITS.items() if c in cols}
    for c, n in WIDTH_OVERRIDES.get(table, {}).items():
        if c in cols:
            limits[c] = n
    return limits
