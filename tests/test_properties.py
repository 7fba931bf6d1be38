"""Properties: cleaning is idempotent and agrees with Python; plans stay on the JVM."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from rxsupply import jobs
from rxsupply.functions.text import clean_key, fold, fold_literal

SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"
keys = st.text(alphabet=st.sampled_from(list(SPACES) + list("0123-nNaAé​")), max_size=12)


@settings(max_examples=10, deadline=None)
@given(values=st.lists(keys, min_size=1, max_size=40))
def test_clean_key_matches_python_strip_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_key("v").alias("k"))
    got = [r[0] for r in once.collect()]
    want = [None if v.strip() == "" or v.strip().lower() == "nan" else v.strip() for v in values]
    assert got == want
    twice = [r[0] for r in once.select(clean_key("k")).collect()]
    assert twice == got


@settings(max_examples=10, deadline=None)
@given(values=st.lists(st.text(alphabet=st.sampled_from(list("aAeEéÉèöÖüñÑ ,.-")), max_size=10), min_size=1, max_size=30))
def test_fold_column_and_literal_agree(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(fold("v")).collect()] == [fold_literal(v) for v in values]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def test_query_plans_evaluate_no_python(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    for name in ("top_manufacturers", "current_package_shortages", "portfolio_vs_risk", "facet_values",
                 "shortage_frequencies", "duration_summary", "late_revision_audit", "daily_landing_counts",
                 "company_labeler_mismatch", "brand_share", "kpi_products"):
        plan = getattr(jobs, name)(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PYTHON_NODES), name


def test_results_do_not_depend_on_shuffle_partitioning(spark, data_dir):
    from compare import normalize_rows

    d = os.path.join(data_dir, "sf0.001")
    names = ("longest_running_shortages", "portfolio_vs_risk", "current_package_shortages", "notice_status_history")
    original = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append({n: normalize_rows(getattr(jobs, n)(spark, d).collect()) for n in names})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original)
    assert results[0] == results[1]
