"""Domain rules on small made-up inputs: keep-first, package ownership, enrichment, views, checks."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from rxsupply import jobs, schemas
from rxsupply.plans import analytics, enrich, normalize, notebook, quality, views

DIR_FIELDS = schemas.column_names(schemas.NDC_DIRECTORY)
NOTICE_FIELDS = schemas.column_names(schemas.SHORTAGE_NOTICES)


def directory(spark, records):
    rows = [tuple(r.get(f) for f in DIR_FIELDS) for r in records]
    return spark.createDataFrame(rows, schemas.NDC_DIRECTORY)


def notices(spark, records):
    rows = [tuple(r.get(f) for f in NOTICE_FIELDS) for r in records]
    return spark.createDataFrame(rows, schemas.SHORTAGE_NOTICES)


def pkg(code, description="1 VIAL in 1 CARTON"):
    return {"package_ndc": code, "description": description, "marketing_start_date": "20200101", "marketing_end_date": None}


# Made-up directory: product 0001-01 twice (different labelers and packages), a package listed
# under two products, products without packaging, and a record whose product key is blank.
DIRECTORY = [
    {"record_no": 1, "product_ndc": " 0001-01\t", "labeler_name": "Acme", "brand_name": "Acmex", "packaging": [pkg("0001-01-1")]},
    {"record_no": 2, "product_ndc": "0001-01", "labeler_name": "Other Labeler", "packaging": [pkg("0001-01-2"), pkg("0009-09-9")]},
    {"record_no": 3, "product_ndc": "0002-02", "labeler_name": "ACME", "packaging": [pkg("0009-09-9"), pkg("0002-02-1", "100 TABLET in 1 BOTTLE")]},
    {"record_no": 4, "product_ndc": "0003-03", "labeler_name": "Acmé", "packaging": None},
    {"record_no": 5, "product_ndc": "0004-04", "labeler_name": "Acme", "packaging": []},
    {"record_no": 6, "product_ndc": "nan", "labeler_name": "Nobody", "packaging": [pkg("0005-05-5")]},
    {"record_no": 7, "product_ndc": None, "labeler_name": "Nobody", "packaging": [pkg(" NaN ")]},
]


def test_products_keep_the_first_record_per_cleaned_key(spark):
    got = {r["product_ndc"]: r["labeler_name"] for r in normalize.normalize_ndc_products(directory(spark, DIRECTORY)).collect()}
    assert got == {"0001-01": "Acme", "0002-02": "ACME", "0003-03": "Acmé", "0004-04": "Acme"}


def test_packages_come_from_all_records_and_belong_to_the_first_product(spark):
    got = {r["package_ndc"]: r["product_ndc"] for r in normalize.normalize_ndc_packages(directory(spark, DIRECTORY)).collect()}
    assert got == {"0001-01-1": "0001-01", "0001-01-2": "0001-01", "0009-09-9": "0001-01", "0002-02-1": "0002-02", "0005-05-5": None}


# Made-up shortage list: two identical notices with a contact, a notice for an unknown package,
# a notice for the package whose product has no key, and company spelling variants.
NOTICES = [
    {"record_no": 10, "package_ndc": "0001-01-1", "company_name": "Acme", "status": "Current", "initial_posting_date": "02/06/2026", "update_date": "12/29/2025", "contact_info": "Acme desk, 1-800"},
    {"record_no": 11, "package_ndc": "0001-01-1", "company_name": "Acme", "status": "Current", "initial_posting_date": "02/06/2026", "update_date": "12/29/2025", "contact_info": "Acme desk, 1-800"},
    {"record_no": 12, "package_ndc": "7777-77-7", "company_name": "ACME", "status": "current", "initial_posting_date": "02/05/2026", "update_date": "01/15/2026"},
    {"record_no": 13, "package_ndc": "0005-05-5", "company_name": "Acmé", "status": "CURRENT ", "initial_posting_date": "TBD"},
    {"record_no": 14, "package_ndc": "  ", "company_name": "Acme"},
]


def enriched(spark):
    d = directory(spark, DIRECTORY)
    rows = normalize.shortage_rows(notices(spark, NOTICES)).drop("contact_info")
    return enrich.enrich_shortages(rows, normalize.normalize_ndc_packages(d), normalize.normalize_ndc_products(d))


def test_identical_notices_are_both_kept_and_share_one_contact(spark):
    n = notices(spark, NOTICES)
    base = normalize.normalize_shortages(n).collect()
    assert [r["shortage_id"] for r in base] == [1, 2, 3, 4]
    contacts = normalize.normalize_contacts(n).collect()
    assert [(r["contact_id"], r["shortage_id"], r["contact_info"]) for r in contacts] == [(1, 1, "Acme desk, 1-800")]


def test_no_contacts_gives_an_empty_table(spark):
    n = notices(spark, [dict(r, contact_info=None) for r in NOTICES])
    assert normalize.normalize_contacts(n).count() == 0


def test_enrichment_keeps_every_row_and_numbers_by_package(spark):
    e = enriched(spark).orderBy("shortage_id").collect()
    assert [(r["shortage_id"], r["package_ndc"]) for r in e] == [(1, "0001-01-1"), (2, "0001-01-1"), (3, "0005-05-5"), (4, "7777-77-7")]
    unknown = e[3]
    assert unknown["product_ndc"] is None and unknown["brand_name"] is None and unknown["status"] == "Current"
    assert e[2]["product_ndc"] is None and e[2]["status"] == "CURRENT "
    assert e[0]["manufacturer"] == "Acme" and e[0]["initial_posting_date_dt"] == dt.date(2026, 2, 6)


def test_company_variants_form_one_group_except_in_exact_profiles(spark):
    e = enriched(spark)
    risk = views.current_manufacturer_risk(e).collect()
    # 'CURRENT ' keeps its trailing space, so the Acmé row is not current.
    assert [tuple(r) for r in risk] == [("ACME", 2, 1)]
    joined = enrich.enrich_with_packaging(normalize.shortages_wide(notices(spark, NOTICES)), normalize.packages_wide(directory(spark, DIRECTORY)))
    exposure = {r["company_name"] for r in notebook.manufacturer_exposure(joined).collect()}
    assert exposure == {"Acme", "ACME", "Acmé"}


def test_average_age_rounds_half_up(spark):
    got = {r["drug_type"]: r["avg_days_in_shortage"] for r in analytics.brand_vs_generic(enriched(spark), as_of="2026-02-08").collect()}
    # branded rows are 2 days old; the generic row is 3 days old
    assert got == {"Branded Drug": 2.0, "Generic/Unbranded": 3.0}
    e = enriched(spark).withColumn("brand_name", F.lit("B"))
    assert analytics.brand_vs_generic(e, as_of="2026-02-08").first()["avg_days_in_shortage"] == 2.0  # (2+2+3)/3
    two_three = e.where(F.col("shortage_id").isin(2, 4))
    assert analytics.brand_vs_generic(two_three, as_of="2026-02-08").first()["avg_days_in_shortage"] == 3.0  # 2.5 -> 3


def test_portfolio_threshold_and_labelers_add_up(spark):
    # Made-up portfolios: labeler L4 has 4 products, L5 has 5; company C ships from both.
    prods = spark.createDataFrame(
        [(f"4-{i}", "L4") for i in range(4)] + [(f"5-{i}", "L5") for i in range(5)], "product_ndc string, labeler_name string"
    )
    e = spark.createDataFrame(
        [("Only4", "4-0", "L4", "Current"), ("C", "4-1", "L4", "Current"), ("C", "5-1", "l5", "Current"), ("Five", "5-2", "L5", "Current")],
        "company_name string, product_ndc string, manufacturer string, status string",
    )
    got = {r["company_name"]: (r["products_with_shortages"], r["total_ndc_portfolio"], r["shortage_rate_percent"]) for r in analytics.portfolio_vs_risk(e, prods).collect()}
    assert got == {"C": (2, 9, 22.22), "Five": (1, 5, 20.0)}


def test_duplicate_id_counts_once_and_freshness_compares_dates(spark):
    e = enriched(spark)
    tripled = e.unionByName(e.where("shortage_id = 1")).unionByName(e.where("shortage_id = 1"))
    assert quality.duplicate_keys(tripled).first()["duplicate_count"] == 1
    assert quality.freshness(e).first()["most_recent_update"] == dt.date(2026, 1, 15)


def test_status_periods_of_one_hot_notice_match_a_plain_scan(spark):
    import random

    from rxsupply.plans.revisions import status_periods

    rng = random.Random(11)
    fields = schemas.column_names(schemas.SHORTAGE_REVISIONS)
    start = dt.date(2020, 1, 1)
    # Made-up feed: one notice with 400 versions and a few other notices.
    rows, versions = [], []
    for i in range(400):
        day = start + dt.timedelta(days=rng.randint(0, 300))
        status = rng.choice(["Current", "Resolved", "current", "To Be Discontinued"])
        landed = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randint(0, 10_000))
        rows.append({"revision_id": i, "batch_id": 1, "landed_at": landed, "package_ndc": " 0001-01-1",
                     "initial_posting_date": None, "status": status, "update_date": day.strftime("%m/%d/%Y")})
        versions.append((day, landed, i, {"current": "Current"}.get(status, status)))
    for j in range(5):
        rows.append({"revision_id": 1000 + j, "batch_id": 2, "landed_at": dt.datetime(2025, 2, 1), "package_ndc": f"0002-0{j}",
                     "initial_posting_date": "01/01/2020", "status": "Current", "update_date": "20200101"})
    df = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schemas.SHORTAGE_REVISIONS).repartition(8)
    got = sorted(tuple(r) for r in status_periods(df).where("package_ndc = '0001-01-1'").collect())

    versions.sort()
    want, run = [], None
    for day, _, _, status in versions:
        if run and run[1] == status:
            run[3] += 1
        else:
            run = [len(want) + 1, status, day, 1]
            want.append(run)
    expected = []
    for k, (no, status, day, count) in enumerate(want):
        nxt = want[k + 1][2] if k + 1 < len(want) else None
        expected.append(("0001-01-1", None, no, status, day, nxt, count))
    assert got == sorted(expected)
    assert status_periods(df).where("package_ndc <> '0001-01-1'").count() == 5


def test_merging_feed_batches_in_any_grouping_gives_the_same_state(spark, data_dir):
    import os

    from rxsupply.plans.revisions import current_notices, merge_versions
    from rxsupply.sources.tables import read_source
    from compare import normalize_rows

    feed = read_source(spark, os.path.join(data_dir, "sf0.001"), "shortage_revisions")
    batches = sorted(r[0] for r in feed.select("batch_id").distinct().collect())
    third = len(batches) // 3
    groups = [batches[:third], batches[third : 2 * third], batches[2 * third :]]
    state = current_notices(feed.where(F.col("batch_id").isin(groups[0])))
    for group in groups[1:] + [groups[1]]:  # the last step replays a batch group
        state = merge_versions(state, feed.where(F.col("batch_id").isin(group))).checkpoint()
    assert normalize_rows(state.collect()) == normalize_rows(current_notices(feed).collect())


def test_duration_summary_on_empty_and_single_value_inputs(spark):
    fields = "update_date string, initial_posting_date string"
    empty = spark.createDataFrame([], fields)
    row = notebook.duration_summary(empty).first()
    assert row["count"] == 0 and all(row[c] is None for c in ("mean", "std", "min", "p25", "p50", "p75", "max"))
    # Made-up dates: one dated row, one with an impossible date that is left out.
    one = spark.createDataFrame([("01/11/2020", "01/01/2020"), ("02/30/2020", "01/01/2020")], fields)
    row = notebook.duration_summary(one).first()
    assert (row["count"], row["mean"], row["std"], row["p50"]) == (1, 10.0, None, 10.0)


def test_queries_without_descriptions_do_not_read_them(spark, data_dir, capsys):
    from rxsupply import jobs

    for job in (jobs.kpi_packages, jobs.match_rate, jobs.top_manufacturers, jobs.route_counts, jobs.brand_share):
        job(spark, f"{data_dir}/sf0.001").explain()
        plan = capsys.readouterr().out
        assert "ReadSchema" in plan and "description" not in plan


def test_packages_of_one_record_are_split_like_those_of_many(spark):
    """A record with very many packages takes time in proportion to them. The codes are made up."""
    def seconds(records: int, each: int) -> float:
        package = "named_struct('package_ndc', concat(id, '-', x), 'description', 'BOX', 'marketing_start_date', '20200101', 'marketing_end_date', '')"
        ndc = spark.range(records).selectExpr("id record_no", "cast(id as string) product_ndc", f"transform(sequence(1, {each}), x -> {package}) packaging").persist()
        ndc.count()
        start = time.perf_counter()
        assert normalize.normalize_ndc_packages(ndc).count() == records * each
        return time.perf_counter() - start

    seconds(10, 10)
    assert seconds(1, 40_000) < 5 * seconds(40_000, 1) + 2


def largest_output(df, kind: str) -> int:
    """Most rows that any operator of ``kind`` in the executed plan put out."""
    df.collect()
    found = [0]

    def visit(plan):
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return visit(plan.executedPlan())
        if name.endswith("QueryStageExec"):
            return visit(plan.plan())
        if kind in name and plan.metrics().contains("numOutputRows"):
            found.append(plan.metrics().apply("numOutputRows").value())
        for i in range(plan.children().size()):
            visit(plan.children().apply(i))

    visit(df._jdf.queryExecution().executedPlan())
    return max(found)


@pytest.fixture(scope="module")
def blank_keys(spark, tmp_path_factory):
    """Made-up tables in which 300 notices and 300 packages have an empty package key."""
    folder = str(tmp_path_factory.mktemp("blank"))
    listed = [(f"P{i}", "", f"box {i}") for i in range(300)] + [("P7", "7-1", "box"), ("P7", "7-2", "box"), ("P8", "7-1", "bag")]
    directory(spark, [{"record_no": i, "product_ndc": product, "packaging": [pkg(key, text)]} for i, (product, key, text) in enumerate(listed)]).write.parquet(f"{folder}/ndc_directory.parquet")
    short = [("", f"g{i}", f"c{i}") for i in range(300)] + [("7-1", "g3", "c5"), ("7-2", "g3", None), ("7-1", "g4", "c5"), (None, "g4", "c5")]
    notices(spark, [{"record_no": i, "package_ndc": key, "generic_name": name, "company_name": company, "status": "Current"} for i, (key, name, company) in enumerate(short)]).write.parquet(f"{folder}/shortage_notices.parquet")
    return folder


def test_package_view_holds_no_pairs_of_blank_keys(spark, blank_keys):
    view = jobs.package_shortage_view(spark, blank_keys)
    assert largest_output(view, "Aggregate") < 1000
    assert view.count() == view.distinct().count() == 300 * 300 + 2 + 1 + 2 + 1


def test_exposure_joins_only_the_companies_it_lists(spark, blank_keys):
    exposure = jobs.manufacturer_exposure(spark, blank_keys, 2)
    assert [tuple(r) for r in exposure.collect()] == [("c5", 2, 300), ("c0", 1, 300)]
    assert largest_output(exposure, "Join") < 1000


def test_multi_package_products_do_not_pair_all_names_of_a_blank_key(spark, blank_keys):
    products = jobs.multi_package_products(spark, blank_keys)
    assert [tuple(r) for r in products.collect()] == [("P7", "g3", "c3", 3), ("P7", "g4", "c4", 2), ("P8", "g3", "c3", 2), ("P8", "g4", "c4", 2)]
    assert largest_output(products, "Join") < 1000
