"""Runnable jobs: each takes a session and the folder holding the landed source tables.

A job reads ``ndc_directory``, ``shortage_notices`` and/or ``shortage_revisions`` from
``source_dir`` (``<name>.parquet``), builds the plan lazily and returns the result
``DataFrame``; nothing is collected. Jobs that only aggregate skip shortage-id numbering,
which the optimizer could not otherwise drop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rxsupply import schemas
from rxsupply.plans import analytics, dashboard, enrich, episodes, ingredients, models, monitoring, normalize, notebook, pipeline, quality, views
from rxsupply.plans import packages as package_plans
from rxsupply.plans import revisions as revision_plans
from rxsupply.session import work_folder
from rxsupply.sources.tables import append_batches, materialize, read_complete_source, read_source
from rxsupply.streaming import feed
from rxsupply.streaming import jobs as stream_jobs


# ---------------------------------------------------------------- inputs


def directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "ndc_directory")


def notices(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "shortage_notices")


def revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "shortage_revisions")


def products(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.normalize_ndc_products(directory(spark, source_dir))


def packages(spark: SparkSession, source_dir: str, detail: bool = True) -> DataFrame:
    return normalize.normalize_ndc_packages(directory(spark, source_dir), detail)


def enriched(spark: SparkSession, source_dir: str, ids: bool = True, detail: bool = True) -> DataFrame:
    """The enriched shortage table; with ``ids=False`` the ``shortage_id`` column is left out.

    With ``detail=False`` package descriptions and dates are neither read nor returned.
    """
    ndc = directory(spark, source_dir)
    prods = normalize.normalize_ndc_products(ndc)
    pkgs = normalize.normalize_ndc_packages(ndc, detail)
    s = normalize.shortage_rows(notices(spark, source_dir)).drop("contact_info")
    if ids:
        return enrich.enrich_shortages(s, pkgs, prods)
    return enrich.enriched_rows(s.drop("record_no"), pkgs, prods)


def listed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched table's notice columns, for analyses that need nothing from the directory."""
    return enrich.notice_side(normalize.shortage_rows(notices(spark, source_dir)).drop("record_no"))


def matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched table's notice columns and product codes, for analyses that need no product detail."""
    return enrich.matched_rows(normalize.shortage_rows(notices(spark, source_dir)).drop("record_no"), packages(spark, source_dir, detail=False))


def wide_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.enrich_with_packaging(shortages_wide(spark, source_dir), packages_wide(spark, source_dir))


# ---------------------------------------------------------------- base tables


def _write_table(spark: SparkSession, df: DataFrame, name: str, target_root: str | None) -> DataFrame:
    """Write base table ``name`` under ``target_root``, in place of an earlier one; return a reader over it."""
    return materialize(df, target_root or _run_folder(spark, "base-tables"), name)


def _write_audit(spark: SparkSession, source_dir: str, name: str, target_root: str | None) -> None:
    """Record rows dropped by key cleaning and by dedupe next to the table."""
    audit = quality.cleaning_audit(directory(spark, source_dir), notices(spark, source_dir))
    _write_table(spark, audit.where(audit.table_name == name), f"{name}_cleaning_audit", target_root)


def normalize_ndc_products(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Write the product base table (and its cleaning audit); return the written table."""
    root = target_root or _run_folder(spark, "base-tables")
    _write_audit(spark, source_dir, "raw_ndc", root)
    return _write_table(spark, products(spark, source_dir), "raw_ndc", root)


def normalize_ndc_packages(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Write the package base table (and its cleaning audit); return the written table."""
    root = target_root or _run_folder(spark, "base-tables")
    _write_audit(spark, source_dir, "raw_ndc_packaging", root)
    return _write_table(spark, packages(spark, source_dir), "raw_ndc_packaging", root)


def normalize_shortages(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Write the shortage base table; return the written table."""
    return _write_table(spark, normalize.normalize_shortages(notices(spark, source_dir)), "raw_drug_shortages", target_root)


def normalize_contacts(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Write the contact table (linked to base shortage ids); return the written table."""
    return _write_table(spark, normalize.normalize_contacts(notices(spark, source_dir)), "shortage_contacts", target_root)


def enrich_shortages(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Write the enriched table (in place of an earlier one) and check it has one row per shortage row."""
    ndc = directory(spark, source_dir)
    prods = normalize.normalize_ndc_products(ndc)
    pkgs = normalize.normalize_ndc_packages(ndc)
    rows = normalize.shortage_rows(notices(spark, source_dir)).drop("contact_info")
    written = _write_table(spark, enrich.enrich_shortages(rows, pkgs, prods), "shortages_with_ndc", target_root)
    expected, got = rows.count(), written.count()
    if expected != got:
        raise ValueError(f"enriched table has {got} rows, expected {expected}")
    return written


def products_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.products_wide(directory(spark, source_dir))


def packages_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.packages_wide(directory(spark, source_dir))


def shortages_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.shortages_wide(notices(spark, source_dir))


def enrich_with_packaging(spark: SparkSession, source_dir: str) -> DataFrame:
    return wide_join(spark, source_dir)


def unmatched_shortages(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.unmatched_shortages(enriched(spark, source_dir, detail=False))


# ---------------------------------------------------------------- views


def current_package_shortages(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.current_package_shortages(enriched(spark, source_dir, ids=False))


def multi_package_shortages(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.multi_package_shortages(enriched(spark, source_dir, ids=False, detail=False))


def manufacturer_risk_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.manufacturer_risk_analysis(enriched(spark, source_dir, ids=False, detail=False))


def current_manufacturer_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.current_manufacturer_risk(enriched(spark, source_dir, ids=False, detail=False))


# ---------------------------------------------------------------- analyses


def top_manufacturers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return analytics.top_manufacturers(enriched(spark, source_dir, ids=False, detail=False), n)


def brand_vs_generic(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return analytics.brand_vs_generic(enriched(spark, source_dir, ids=False, detail=False), as_of)


def top_multi_package_products(spark: SparkSession, source_dir: str, n: int = 15) -> DataFrame:
    return analytics.top_multi_package_products(enriched(spark, source_dir, ids=False, detail=False), n)


def product_type_duration(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return analytics.product_type_duration(enriched(spark, source_dir, ids=False, detail=False), as_of)


def package_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.package_type_distribution(enriched(spark, source_dir, ids=False))


def route_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.route_distribution(enriched(spark, source_dir, ids=False, detail=False))


def match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.match_rate(matched(spark, source_dir))


def marketing_category_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.marketing_category_impact(enriched(spark, source_dir, ids=False, detail=False))


def longest_running_shortages(spark: SparkSession, source_dir: str, as_of=None, n: int = 50) -> DataFrame:
    return analytics.longest_running_shortages(enriched(spark, source_dir), as_of, n)


def portfolio_vs_risk(
    spark: SparkSession, source_dir: str, min_portfolio: int = 5, n: int = 20
) -> DataFrame:
    ndc = directory(spark, source_dir)
    prods = normalize.normalize_ndc_products(ndc)
    pkgs = normalize.normalize_ndc_packages(ndc, detail=False)
    s = normalize.shortage_rows(notices(spark, source_dir)).drop("record_no", "contact_info")
    e = enrich.enriched_rows(s, pkgs, prods)
    return analytics.portfolio_vs_risk(e, prods, min_portfolio, n)


def package_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.package_type_counts(enriched(spark, source_dir, ids=False))


def route_counts(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return analytics.route_counts(enriched(spark, source_dir, ids=False, detail=False), n)


def monthly_new_shortages(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_new_shortages(listed(spark, source_dir))


def company_labeler_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.company_labeler_mismatch(enriched(spark, source_dir, ids=False, detail=False))


# ---------------------------------------------------------------- dashboard


def kpi_packages(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.kpi_packages(listed(spark, source_dir))


def kpi_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.kpi_products(matched(spark, source_dir))


def facet_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.facet_values(enriched(spark, source_dir, ids=False, detail=False))


def filtered_brand_duration(
    spark: SparkSession, source_dir: str, filters: dashboard.Filters | None = None, as_of=None
) -> DataFrame:
    return dashboard.filtered_brand_duration(enriched(spark, source_dir, ids=False, detail=False), filters, as_of)


def filtered_package_types(
    spark: SparkSession, source_dir: str, filters: dashboard.Filters | None = None
) -> DataFrame:
    return dashboard.filtered_package_types(enriched(spark, source_dir, ids=False), filters)


def drill_down(
    spark: SparkSession,
    source_dir: str,
    by: str = "company_name",
    value: str = "Norvelle Pharma Holdings, Inc.",
    n: int = 200,
) -> DataFrame:
    return dashboard.drill_down(enriched(spark, source_dir), by, value, n)


def brand_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.brand_share(enriched(spark, source_dir, ids=False, detail=False))


def product_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.product_type_counts(enriched(spark, source_dir, ids=False, detail=False))


def shortage_detail(spark: SparkSession, source_dir: str, as_of=None, n: int = 50) -> DataFrame:
    return dashboard.shortage_detail(enriched(spark, source_dir), as_of, n)


# ---------------------------------------------------------------- exploratory profiles


def product_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return notebook.product_null_profile(normalize.products_wide(directory(spark, source_dir)))


def packages_per_product(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    return notebook.packages_per_product(normalize.packages_wide(directory(spark, source_dir)), n)


def match_flag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return notebook.match_flag_counts(wide_join(spark, source_dir))


def shortage_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return notebook.shortage_frequencies(wide_join(spark, source_dir))


def manufacturer_status_matrix(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return notebook.manufacturer_status_matrix(wide_join(spark, source_dir), n)


def duration_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return notebook.duration_summary(wide_join(spark, source_dir))


def package_shortage_view(spark: SparkSession, source_dir: str, only_current: bool = False) -> DataFrame:
    return notebook.package_shortage_view(shortages_wide(spark, source_dir), packages_wide(spark, source_dir), only_current)


def multi_package_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return notebook.multi_package_products(notebook.multi_package_rows(shortages_wide(spark, source_dir), packages_wide(spark, source_dir), n), n)


def manufacturer_exposure(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return notebook.manufacturer_exposure(notebook.exposure_rows(shortages_wide(spark, source_dir), packages_wide(spark, source_dir), n), n)


# ---------------------------------------------------------------- quality and health


def base_tables(spark: SparkSession, source_dir: str, with_enriched: bool = True) -> dict[str, DataFrame]:
    """The four base tables (and the enriched table), built from one read of each source."""
    ndc = directory(spark, source_dir)
    prods = normalize.normalize_ndc_products(ndc)
    pkgs = normalize.normalize_ndc_packages(ndc)
    numbered = normalize.numbered_shortages(notices(spark, source_dir))
    shortages = numbered.select(*schemas.column_names(schemas.RAW_DRUG_SHORTAGES))
    contacts = normalize.normalize_contacts(None, numbered)
    tables = {
        "raw_ndc": prods,
        "raw_ndc_packaging": pkgs,
        "raw_drug_shortages": shortages,
        "shortage_contacts": contacts,
    }
    if with_enriched:
        tables["shortages_with_ndc"] = enrich.enrich_shortages(shortages, pkgs, prods)
    return tables


def join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.join_coverage(matched(spark, source_dir))


def missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.missing_values(listed(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(enriched(spark, source_dir, detail=False))


def invalid_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.invalid_dates(listed(spark, source_dir))


def status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.status_summary(listed(spark, source_dir))


def unmatched_sample(spark: SparkSession, source_dir: str, n: int = 15) -> DataFrame:
    return quality.unmatched_sample(enriched(spark, source_dir, detail=False), n)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the published tables; ids do not change counts, so none are assigned."""
    ndc = directory(spark, source_dir)
    prods = normalize.normalize_ndc_products(ndc)
    pkgs = normalize.normalize_ndc_packages(ndc, detail=False)
    rows = normalize.shortage_rows(notices(spark, source_dir))
    pairs = rows.where(rows.contact_info.isNotNull() & (rows.contact_info != "")).select("package_ndc", "contact_info").distinct()
    return quality.table_row_counts(
        {
            "raw_ndc": prods,
            "raw_ndc_packaging": pkgs,
            "raw_drug_shortages": rows,
            "shortage_contacts": pairs,
            "shortages_with_ndc": enrich.enriched_rows(rows.drop("record_no", "contact_info"), pkgs, prods),
        }
    )


def non_empty_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.non_empty_check(listed(spark, source_dir))


def freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.freshness(listed(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_profile(base_tables(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cleaning_audit(directory(spark, source_dir), notices(spark, source_dir))


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.constraint_violations(base_tables(spark, source_dir))


def repeated_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_notices(notices(spark, source_dir))


def run_checks(spark: SparkSession, source_dir: str, as_of=None, fail_fast: bool = False, target: str | None = None) -> DataFrame:
    """Run the check suite over checkpointed tables (each built once) and add the results to ``target``.

    With ``fail_fast`` a failed check raises once all results are saved.
    """
    tables = {name: df.checkpoint(eager=True) for name, df in base_tables(spark, source_dir).items()}
    results = quality.run_checks(spark, tables["shortages_with_ndc"], tables, as_of=as_of)
    results.write.mode("append").parquet(target or work_folder(spark, "check-results"))
    if fail_fast:
        failed = [r["check_name"] for r in results.where("result = 'FAIL'").collect()]
        if failed:
            raise RuntimeError(f"checks failed: {failed}")
    return results


# ---------------------------------------------------------------- contacts, clusters, sketches


def current_shortage_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    ndc = directory(spark, source_dir)
    prods = normalize.normalize_ndc_products(ndc)
    pkgs = normalize.normalize_ndc_packages(ndc)
    numbered = normalize.numbered_shortages(notices(spark, source_dir))
    contacts = normalize.normalize_contacts(None, numbered)
    e = enrich.enriched_rows(numbered.drop("record_no", "contact_info"), pkgs, prods)
    return analytics.current_shortage_contacts(e, numbered, contacts)


def company_alias_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.company_alias_clusters(enriched(spark, source_dir, ids=False, detail=False))


def approx_labeler_portfolios(spark: SparkSession, source_dir: str) -> DataFrame:
    ndc = directory(spark, source_dir)
    return analytics.approx_labeler_portfolios(
        normalize.normalize_ndc_products(ndc), normalize.normalize_ndc_packages(ndc, detail=False)
    )


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_duration_quantiles(listed(spark, source_dir))


# ---------------------------------------------------------------- revision feed (batch)


def late_revision_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return revision_plans.late_revisions(revisions(spark, source_dir))


def notice_status_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Status periods per notice, maintained incrementally from the landed feed."""
    run = target or _run_folder(spark, "status-history")
    stream_jobs.maintain_status_history(_feed(spark, source_dir, run), f"{run}/feed", f"{run}/periods", f"{run}/checkpoint")
    return stream_jobs.latest_snapshot(spark, f"{run}/periods", stream_jobs.PERIODS_DDL)


def daily_landing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return revision_plans.daily_landing_counts(revisions(spark, source_dir))


# ---------------------------------------------------------------- revision feed (streaming)
# The feed's jobs keep their tables and progress in ``target``. Each first appends the batches that
# landed since to a history there, which its stream then reads: however the feed's files are named,
# split or rewritten, the stream gets every row once. Without a ``target`` a job starts afresh.


def _landed(spark: SparkSession, source_dir: str, run: str) -> str:
    """Bring the feed's history in ``run`` up to date; returns its folder."""
    history = f"{run}/history"
    append_batches(revisions(spark, source_dir), history, schemas.SHORTAGE_REVISIONS, "batch_id", "revision_id")
    return history


def _feed(spark: SparkSession, source_dir: str, run: str) -> DataFrame:
    return feed.feed_stream(spark, _landed(spark, source_dir, run))


def _run_folder(spark: SparkSession, name: str) -> str:
    return work_folder(spark, f"{name}/{uuid.uuid4().hex}")


def append_revision_batches(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Append the landed batches that the history table lacks; report rows per batch."""
    run = target or _run_folder(spark, "revision-history")
    return revision_plans.batch_summary(spark.read.schema(schemas.SHORTAGE_REVISIONS).parquet(_landed(spark, source_dir, run)))


def _lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    ndc = directory(spark, source_dir)
    lookup = stream_jobs.product_lookup(normalize.normalize_ndc_packages(ndc, detail=False), normalize.normalize_ndc_products(ndc))
    return lookup.checkpoint(eager=True)


def streaming_notice_enrichment(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Enrich the feed as it lands into an append-only table, then read that table."""
    run = target or _run_folder(spark, "enriched-feed")
    stream_jobs.enrich_feed(_feed(spark, source_dir, run), _lookup(spark, source_dir), f"{run}/rows", f"{run}/checkpoint")
    return stream_jobs.read_enriched_feed(spark, f"{run}/rows")


def _current_state_run(spark: SparkSession, source_dir: str, target: str | None) -> str:
    run = target or _run_folder(spark, "notice-state")
    stream_jobs.maintain_current_state(
        _feed(spark, source_dir, run), _lookup(spark, source_dir), f"{run}/state", f"{run}/risk", f"{run}/checkpoint"
    )
    return run


STATE_DDL = schemas.SHORTAGE_REVISIONS
RISK_DDL = "company_name string, current_affected_packages bigint, current_affected_products bigint"


def revision_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the feed into the per-notice current-state table and read the published state."""
    run = _current_state_run(spark, source_dir, target)
    return stream_jobs.latest_snapshot(spark, f"{run}/state", STATE_DDL)


def streaming_current_risk(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Per-company current risk, maintained from the streaming current-state table."""
    run = _current_state_run(spark, source_dir, target)
    return stream_jobs.latest_snapshot(spark, f"{run}/risk", RISK_DDL)


# ---------------------------------------------------------------- refresh and staging


def _refresh(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    ndc, listed = (read_complete_source(spark, source_dir, name) for name in ("ndc_directory", "shortage_notices"))
    return pipeline.full_refresh(spark, ndc, listed, root)


def full_refresh(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    root = target_root or _run_folder(spark, "published")
    return _refresh(spark, source_dir, root)


def monitoring_report(spark: SparkSession, source_dir: str, target_root: str | None = None, as_of=None) -> DataFrame:
    """Refresh the published tables and views, then report on them and save all analyses."""
    root = target_root or _run_folder(spark, "published")
    _refresh(spark, source_dir, root)
    return monitoring.monitoring_report(spark, root, as_of)


def dataset_health(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Refresh, then report presence and row count of every published table and view."""
    root = target_root or _run_folder(spark, "published")
    _refresh(spark, source_dir, root).collect()
    return pipeline.dataset_health(spark, root)


def staging_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = base_tables(spark, source_dir, with_enriched=False)
    return pipeline.staging_csv_roundtrip(spark, tables, _run_folder(spark, "staging-csv"))


# ---------------------------------------------------------------- models


def shortage_risk_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every directory product for the chance of being in current shortage."""
    ndc = directory(spark, source_dir)
    prods = normalize.normalize_ndc_products(ndc)
    pkgs = normalize.normalize_ndc_packages(ndc)
    s = normalize.shortage_rows(notices(spark, source_dir)).drop("record_no", "contact_info")
    return models.shortage_risk_scoring(prods, pkgs, enrich.enriched_rows(s, pkgs, prods))


def resolution_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict days to resolution for currently-short notices, trained on the revision history."""
    ndc = directory(spark, source_dir)
    prods = normalize.normalize_ndc_products(ndc)
    lookup = normalize.normalize_ndc_packages(ndc, detail=False).select("package_ndc", "product_ndc").join(
        prods.select("product_ndc", "product_type", "marketing_category", "route"), "product_ndc", "left"
    )
    return models.resolution_time_model(revisions(spark, source_dir), lookup)


# ---------------------------------------------------------------- further analyses


def therapeutic_area_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.therapeutic_area_exposure(notices(spark, source_dir), packages(spark, source_dir, detail=False))


def reason_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.reason_breakdown(revision_plans.current_notices(revisions(spark, source_dir)))


def labeler_risk_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    ndc = directory(spark, source_dir)
    labelers = normalize.normalize_ndc_packages(ndc, detail=False).select("package_ndc", "product_ndc").join(
        normalize.normalize_ndc_products(ndc).select("product_ndc", "labeler_name"), "product_ndc", "inner"
    )
    return revision_plans.labeler_risk_trend(revisions(spark, source_dir), labelers)


def company_risk_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return revision_plans.company_risk_history(revisions(spark, source_dir))


def discontinuation_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.discontinuation_calendar(revision_plans.current_notices(revisions(spark, source_dir)))


def resolution_time_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return revision_plans.resolution_time_by_area(revisions(spark, source_dir))


def drug_shortage_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes.drug_shortage_episodes(revisions(spark, source_dir))


def shortage_survival_curve(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return episodes.shortage_survival_curve(revisions(spark, source_dir), packages(spark, source_dir, detail=False), products(spark, source_dir), as_of)


def package_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    return package_plans.package_contents(packages(spark, source_dir))


def package_code_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    return package_plans.package_code_repair(normalize.shortage_rows(notices(spark, source_dir)), packages(spark, source_dir, detail=False))


def daily_notice_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return revision_plans.daily_notice_changes(revisions(spark, source_dir))


def ingredient_supply_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingredients.ingredient_supply_risk(directory(spark, source_dir), matched(spark, source_dir))


def shortage_alternatives(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingredients.shortage_alternatives(directory(spark, source_dir), matched(spark, source_dir))
