"""Business classifiers expressed as ordered rules over built-in string predicates.

Each rule list is data: the first matching rule wins, and anything unmatched gets the
default label. Matching is a case-insensitive substring test on the whole text, so a vial
packed in a carton is a ``Vial`` and any route list that mentions ORAL is ``Oral``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxsupply.functions.text import fold

# Package container classes, in match order: (substrings, label).
PACKAGE_TYPE_RULES = [
    (("bottle",), "Bottle"),
    (("vial",), "Vial"),
    (("blister",), "Blister Pack"),
    (("carton",), "Carton"),
    (("kit",), "Kit"),
]
PACKAGE_TYPE_DEFAULT = "Other/Unknown"

# The shorter dashboard classes: no kit class, shorter labels.
PACKAGE_TYPE_SHORT_RULES = [
    (("bottle",), "Bottle"),
    (("vial",), "Vial"),
    (("blister",), "Blister"),
    (("carton",), "Carton"),
]
PACKAGE_TYPE_SHORT_DEFAULT = "Other"

# Route-of-administration classes over the route list text, in match order.
ROUTE_GROUP_RULES = [
    (("oral",), "Oral"),
    (("intravenous", "iv"), "Intravenous"),
    (("injection",), "Injection"),
    (("topical",), "Topical"),
    (("inhalation",), "Inhalation"),
]
ROUTE_GROUP_DEFAULT = "Other"

# Drug-type labels: the analyses say "Branded Drug", the filtered dashboard says "Branded".
BRANDED = "Branded Drug"
BRANDED_SHORT = "Branded"
GENERIC = "Generic/Unbranded"

# Canonical status spellings; a status equal to one of these ignoring case and accents
# takes that spelling, anything else passes through unchanged.
STATUS_CURRENT = "Current"
STATUS_TO_BE_DISCONTINUED = "To Be Discontinued"
STATUS_RESOLVED = "Resolved"
KNOWN_STATUSES = (STATUS_CURRENT, STATUS_TO_BE_DISCONTINUED, STATUS_RESOLVED)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(c: Column | str, rules, default: str) -> Column:
    """First rule whose substring occurs in ``lower(c)`` gives the label; else ``default``."""
    text = F.lower(_col(c))
    expr = None
    for needles, label in rules:
        hit = None
        for needle in needles:
            test = text.contains(needle.lower())
            hit = test if hit is None else (hit | test)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def package_type(description: Column | str) -> Column:
    return classify(description, PACKAGE_TYPE_RULES, PACKAGE_TYPE_DEFAULT)


def package_type_short(description: Column | str) -> Column:
    return classify(description, PACKAGE_TYPE_SHORT_RULES, PACKAGE_TYPE_SHORT_DEFAULT)


def route_group(route_text: Column | str) -> Column:
    return classify(route_text, ROUTE_GROUP_RULES, ROUTE_GROUP_DEFAULT)


def drug_type(brand_name: Column | str, branded_label: str = BRANDED) -> Column:
    """Branded when the product has a non-empty brand name; otherwise generic.

    Rows without a directory match have no brand and therefore count as generic, and a
    brand that merely repeats the generic name still counts as branded.
    """
    b = _col(brand_name)
    return F.when(b.isNotNull() & (b != ""), F.lit(branded_label)).otherwise(F.lit(GENERIC))


def fold_status(status: Column | str) -> Column:
    """Canonical spelling for the three known statuses (case/accent-insensitive; spaces count)."""
    s = _col(status)
    key = fold(s)
    expr = None
    for name in KNOWN_STATUSES:
        hit = key == F.lit(name.lower())
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr.otherwise(s)
