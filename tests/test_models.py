"""Models are measured on held-out rows they never saw in training."""

import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from rxsupply import jobs
from rxsupply.plans import models


def test_risk_scores_rank_held_out_products_better_than_chance(spark, data_dir):
    scored = jobs.shortage_risk_scoring(spark, os.path.join(data_dir, "sf0.01")).checkpoint()
    assert scored.count() == jobs.products(spark, os.path.join(data_dir, "sf0.01")).count()
    bounds = scored.agg(F.min("risk_score"), F.max("risk_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert models.holdout_auc(scored) > 0.55


def test_risk_is_scored_in_a_session_that_has_observed_metrics(spark):
    observed = Observation()
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert observed.get == {"n": 3}
    products = spark.range(60).selectExpr(
        "concat('p', id) product_ndc", "concat('l', id % 4) labeler_name", "concat('c', id % 2) marketing_category", "'DRUG' product_type",
        "concat('f', id % 3) dosage_form", "'ORAL' route", "'b' brand_name", "true finished", "'20200101' marketing_start_date",
    )
    packages = products.selectExpr("product_ndc", "'10 in 1 BOTTLE' description")
    short = products.where("marketing_category = 'c1'").selectExpr("product_ndc", "'Current' status")
    scored = models.shortage_risk_scoring(products, packages, short)
    found = {r[0]: r[1:] for r in scored.groupBy("in_current_shortage").agg(F.count("*"), F.min("risk_score"), F.max("risk_score")).collect()}
    assert found[True][0] == found[False][0] == 30
    assert found[True][1] > 0.5 > found[False][2]


def test_resolution_model_covers_current_notices_and_beats_the_mean(spark, data_dir):
    # sf0.1: enough resolved notices (about 70) in the held-out bucket to measure error.
    d = os.path.join(data_dir, "sf0.1")
    scored = jobs.resolution_time_model(spark, d).checkpoint()
    assert scored.where("predicted_days < 0").count() == 0
    current = scored.where("currently_short").count()
    from rxsupply.plans.revisions import current_notices
    from rxsupply.functions.text import fold

    want = current_notices(jobs.revisions(spark, d)).where(fold("status") == "current").count()
    assert current == want
    model_mae, mean_mae = models.holdout_mae(scored)
    assert model_mae < mean_mae
