"""Supply by active ingredient, alternatives, and daily changes. All rows are made up for the tests."""

import datetime as dt

import pytest

from rxsupply import schemas
from rxsupply.plans import revisions


def table(spark, ddl, rows):
    names = schemas.column_names(ddl)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)


@pytest.fixture(scope="module")
def directory(spark):
    products = [
        ("a", "Acme", ["Zinc", "zinc"], ["ORAL"]), ("b", "ACME", ["ZÍNC"], ["oral", "ORAL"]), ("c", "Bolt", ["Zinc"], ["ORAL"]),
        ("d", None, ["Zinc", "Iron"], ["ORAL"]), ("e", "Bolt", ["Iron", " "], ["ORAL"]), ("f", "Bolt", ["Gold"], None), ("a", "Later", ["Lead"], ["ORAL"]), ("g", "Solo", None, ["ORAL"]),
    ]
    rows = [{"record_no": i, "product_ndc": p, "labeler_name": who, "active_ingredients": names and [(n, "1 mg") for n in names], "route": route} for i, (p, who, names, route) in enumerate(products)]
    return table(spark, schemas.NDC_DIRECTORY, rows)


@pytest.fixture(scope="module")
def matched(spark):
    return spark.createDataFrame([("a", "Current"), ("a", "Current"), ("c", "Resolved"), ("d", "Current"), (None, "Current")], "product_ndc string, status string")


def test_daily_changes(spark):
    landed = [  # day of landing, day of update, status, company
        (1, 1, "Current", "Acme"), (2, 1, "CURRENT", "Acme"), (3, 3, "Resolved", "Acme"), (3, 4, "Current", "Acme"),
        (5, 5, "Resolved", "Acme"), (6, 2, "Current", "Late"), (7, 7, "resolved", "Bolt"),
    ]
    rows = [
        {"revision_id": i, "batch_id": at, "landed_at": dt.datetime(2025, 1, at), "package_ndc": "p ", "status": s, "company_name": who, "update_date": f"2025010{day}", "therapeutic_category": ["x", None]}
        for i, (at, day, s, who) in enumerate(landed)
    ]
    got = sorted(tuple(r)[0:1] + tuple(r)[3:] for r in revisions.daily_notice_changes(table(spark, schemas.SHORTAGE_REVISIONS, rows)).collect())
    assert got == [
        (dt.date(2025, 1, 1), "new", None, "Current", "Acme"), (dt.date(2025, 1, 3), "details", "Current", "Current", "Acme"),
        (dt.date(2025, 1, 5), "status", "Current", "Resolved", "Acme"), (dt.date(2025, 1, 7), "details", "Resolved", "Resolved", "Bolt"),
    ]
