"""Jobs on folders: restarts, broken checks and incomplete sources."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rxsupply import jobs, schemas
from rxsupply.plans import quality, revisions
from rxsupply.sources.tables import source_path


def test_feed_restart_appends_each_batch_once(spark, data_dir, scratch):
    feed = jobs.revisions(spark, os.path.join(data_dir, "sf0.001"))
    landed, target = source_path(scratch, "shortage_revisions"), os.path.join(scratch, "history")
    middle = feed.approxQuantile("batch_id", [0.5], 0.0)[0]
    feed.where(feed.batch_id <= middle).write.parquet(landed)
    first = jobs.append_revision_batches(spark, scratch, target).collect()
    feed.where(feed.batch_id > middle).write.mode("append").parquet(landed)
    both = jobs.append_revision_batches(spark, scratch, target).collect()
    again = jobs.append_revision_batches(spark, scratch, target).collect()
    counts = {r["batch_id"]: r["count"] for r in feed.groupBy("batch_id").count().collect()}
    assert {r["batch_id"]: r["rows_appended"] for r in first} == {b: n for b, n in counts.items() if b <= middle}
    assert {r["batch_id"]: r["rows_appended"] for r in both} == counts
    assert sorted(both) == sorted(again)


FEED_JOBS = [jobs.append_revision_batches, jobs.revision_upsert, jobs.streaming_notice_enrichment, jobs.streaming_current_risk, jobs.notice_status_history]


@pytest.mark.parametrize("job", FEED_JOBS)
def test_feed_jobs_take_new_batches_from_a_rewritten_file(spark, data_dir, scratch, job):
    source = os.path.join(data_dir, "sf0.001")
    feed = jobs.revisions(spark, source)
    middle = feed.approxQuantile("batch_id", [0.5], 0.0)[0]
    jobs.directory(spark, source).write.parquet(source_path(scratch, "ndc_directory"))
    landed, target = source_path(scratch, "shortage_revisions"), os.path.join(scratch, "target")
    for rows in (feed.where(feed.batch_id <= middle), feed):
        # One file under one name, as a load job rewrites it.
        pq.write_table(rows.toArrow(), landed)
        got = job(spark, scratch, target).collect()
    assert sorted(map(str, got)) == sorted(map(str, job(spark, source).collect()))


def test_one_broken_check_leaves_the_others(spark, data_dir):
    tables = {name: df.checkpoint() for name, df in jobs.base_tables(spark, os.path.join(data_dir, "sf0.001")).items()}
    whole = {r[0]: tuple(r) for r in quality.run_checks(spark, tables["shortages_with_ndc"], tables).collect()}
    broken = tables | {"raw_ndc": tables["raw_ndc"].drop("product_ndc")}
    results = {r[0]: tuple(r) for r in quality.run_checks(spark, tables["shortages_with_ndc"], broken).collect()}
    changed = {"raw_ndc.product_ndc.primary_key", "raw_ndc_packaging.product_ndc.foreign_key", "raw_ndc.product_ndc.width"}
    assert len(whole) == 39 and {name for name in whole if results[name] != whole[name]} == changed
    assert all(results[name][1:] == (None, "FAIL") for name in changed)


@pytest.mark.parametrize(
    ("job", "joins"),
    [(jobs.missing_values, 0), (jobs.invalid_dates, 0), (jobs.status_summary, 0), (jobs.kpi_packages, 0), (jobs.monthly_new_shortages, 0), (jobs.match_rate, 1), (jobs.join_coverage, 1), (jobs.kpi_products, 1)],
)
def test_analyses_join_only_what_they_need(spark, data_dir, job, joins):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == joins


def test_company_history_counts_packages_once_and_ignores_late_rows(spark):
    # Made-up feed: two notices on one package, a late row, and a notice that ends.
    rows = [
        (1, "2025-01-01", "p1", "01/01/2025", "Acme", "Current", "01/01/2025"),
        (2, "2025-01-02", "p1", "01/02/2025", "ACME", "Current", "01/02/2025"),
        (3, "2025-01-03", "p1", "01/01/2025", "Acme", "Resolved", "01/03/2025"),
        (4, "2025-01-04", "p1", "01/01/2025", "Acme", "Current", "01/02/2025"),
        (5, "2025-01-06", "p1", "01/02/2025", "Acme", "Resolved", "01/06/2025"),
        (6, "2025-01-06", "p2", "01/06/2025", "  ", "Current", "01/06/2025"),
    ]
    landed = spark.createDataFrame(rows, "revision_id long, day string, package_ndc string, initial_posting_date string, company_name string, status string, update_date string")
    feed = landed.withColumn("landed_at", landed.day.cast("timestamp")).drop("day")
    feed = feed.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.struct_type(schemas.SHORTAGE_REVISIONS).fields if f.name not in feed.columns))
    got = sorted((str(r[0]), r[1], r[2]) for r in revisions.company_risk_history(feed).collect())
    assert got == [(f"2025-01-0{day}", "ACME", 1) for day in (1, 2, 3, 4)]
