"""Column functions on small hand-built rows, including awkward values."""

import datetime as dt

import pytest

from rxsupply.functions import (
    clean_key,
    days_since,
    drug_type,
    fold,
    fold_literal,
    fold_status,
    has_date_shape,
    is_blank,
    list_text,
    package_type,
    package_type_short,
    parse_date,
    route_group,
)


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_key_trims_every_kind_of_space_and_drops_null_tokens(spark):
    values = [" 0001-01\t", "", "NaN", None, " 0002-02\n", "nan ", "  ", "007"]
    got = [r[0] for r in one_col(spark, values).select(clean_key("v")).collect()]
    assert got == ["0001-01", None, None, None, "0002-02", None, None, "007"]


def test_fold_ignores_case_and_accents_but_keeps_spaces(spark):
    df = one_col(spark, ["Acme", "ACME", "Acmé", "Acme ", "Ärzte Ö"])
    got = [r[0] for r in df.select(fold("v")).collect()]
    assert got == ["acme", "acme", "acme", "acme ", "arzte o"]
    assert fold_literal("Norvélle") == "norvelle"


def test_status_folding_keeps_unknown_spellings(spark):
    df = one_col(spark, ["current", "CURRENT ", "To be discontinued", "RESOLVED", "Pending", None])
    got = [r[0] for r in df.select(fold_status("v")).collect()]
    assert got == ["Current", "CURRENT ", "To Be Discontinued", "Resolved", "Pending", None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("20120101", dt.date(2012, 1, 1)),
        ("01/01/2012", dt.date(2012, 1, 1)),
        ("1/1/2012", dt.date(2012, 1, 1)),
        ("12/29/2025", dt.date(2025, 12, 29)),
        ("2012-01-01", None),
        ("TBD", None),
        ("02/30/2020", None),
        ("13/01/2020", None),
        (" 01/01/2012", None),
        ("01/01/2012 ", None),
        ("20120101\n", None),
        ("01/01/12", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_date(spark, text, expected):
    assert one_col(spark, [text]).select(parse_date("v")).first()[0] == expected


def test_date_shape_counts_impossible_dates_as_well_shaped(spark):
    df = one_col(spark, ["02/30/2020", "TBD", "2012-01-01", "20200101"])
    assert [r[0] for r in df.select(has_date_shape("v")).collect()] == [True, False, False, True]


def test_days_since_reference_day(spark):
    df = spark.createDataFrame([(dt.date(2012, 1, 1),)], "d date")
    assert df.select(days_since("d")).first()[0] == 5152


def test_list_text(spark):
    df = spark.createDataFrame([(["INTRAVENOUS", "ORAL"],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in df.select(list_text("v")).collect()] == ["['INTRAVENOUS', 'ORAL']", "[]", None]


def test_package_classes(spark):
    df = one_col(spark, ["25 VIAL in 1 CARTON", "1 KIT in 1 CARTON", "1 KIT in 1 KIT", "100 TABLET in 1 BOTTLE", "1 BLISTER PACK", "1 POUCH"])
    long = [r[0] for r in df.select(package_type("v")).collect()]
    short = [r[0] for r in df.select(package_type_short("v")).collect()]
    assert long == ["Vial", "Carton", "Kit", "Bottle", "Blister Pack", "Other/Unknown"]
    assert short == ["Vial", "Carton", "Other", "Bottle", "Blister", "Other"]


def test_route_classes(spark):
    df = one_col(spark, ["['INTRAVENOUS', 'ORAL']", "['SUBCONJUNCTIVAL']", "['EPIDURAL']", "['RESPIRATORY (INHALATION)']", "[]"])
    assert [r[0] for r in df.select(route_group("v")).collect()] == ["Oral", "Intravenous", "Other", "Inhalation", "Other"]


def test_drug_type_treats_missing_brand_as_generic(spark):
    df = one_col(spark, ["Orjun", "", None])
    assert [r[0] for r in df.select(drug_type("v")).collect()] == ["Branded Drug", "Generic/Unbranded", "Generic/Unbranded"]


def test_is_blank(spark):
    df = one_col(spark, [None, "", "   ", " x "])
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, True, False]
