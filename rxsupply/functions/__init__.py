"""Column functions: every name here returns a Spark ``Column`` made of built-in expressions."""

from rxsupply.functions.classify import (
    BRANDED,
    BRANDED_SHORT,
    GENERIC,
    STATUS_CURRENT,
    classify,
    drug_type,
    fold_status,
    package_type,
    package_type_short,
    route_group,
)
from rxsupply.functions.dates import (
    DEFAULT_AS_OF,
    as_of_date,
    days_since,
    has_date_shape,
    parse_date,
)
from rxsupply.functions.text import (
    clean_key,
    empty_to_null,
    fold,
    fold_literal,
    is_blank,
    list_text,
    strip_edges,
)

__all__ = [
    "BRANDED",
    "BRANDED_SHORT",
    "GENERIC",
    "STATUS_CURRENT",
    "DEFAULT_AS_OF",
    "as_of_date",
    "classify",
    "clean_key",
    "days_since",
    "drug_type",
    "empty_to_null",
    "fold",
    "fold_literal",
    "fold_status",
    "has_date_shape",
    "is_blank",
    "list_text",
    "package_type",
    "package_type_short",
    "parse_date",
    "route_group",
    "strip_edges",
]
