"""Predictive models with Spark MLlib: shortage risk per product, time to resolution per notice.

Features are built with DataFrame expressions; categorical text is folded (case and accents
ignored) and indexed, rare levels share one bucket. Training and hold-out rows are split by a
hash of the entity key, so the split is deterministic and independent of partitioning. Each
scored row says whether it was held out, which lets callers measure held-out quality.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsupply.functions.classify import STATUS_CURRENT, package_type, route_group
from rxsupply.functions.dates import as_of_date, parse_date
from rxsupply.functions.text import fold
from rxsupply.plans.revisions import current_notices, current_to_resolved
from rxsupply.session import work_folder

# One in HOLDOUT_BUCKETS entities (by key hash) is held out of training.
HOLDOUT_BUCKETS = 5
SEED = 17


def holdout_flag(*keys: str):
    return F.pmod(F.xxhash64(*keys), F.lit(HOLDOUT_BUCKETS)) == 0


def _categorical_stages(columns: list[str]) -> tuple[list, list[str]]:
    """Indexers (rare levels grouped, unseen levels kept) and one-hot encoders for ``columns``."""
    stages, outputs = [], []
    for c in columns:
        idx = StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep", stringOrderType="frequencyDesc")
        enc = OneHotEncoder(inputCols=[f"{c}__idx"], outputCols=[f"{c}__vec"], handleInvalid="keep")
        stages += [idx, enc]
        outputs.append(f"{c}__vec")
    return stages, outputs


def _stored_model(model: PipelineModel, spark: SparkSession, name: str) -> PipelineModel:
    """``model`` saved under the session's checkpoint folder and loaded again.

    A freshly fitted classifier keeps its training summary and through it the session, which
    can't be sent to tasks once any query of the session has observed metrics.
    """
    path = work_folder(spark, f"{name}-{uuid.uuid4().hex}")
    model.save(path)
    return PipelineModel.load(path)


def join_on_notice(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the notice key with NULL equal to NULL (a NULL posting date is a key value)."""
    key = ["package_ndc", "initial_posting_date"]
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in key], *[c for c in right.columns if c not in key])
    cond = None
    for k in key:
        test = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = test if cond is None else cond & test
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in key])


def _folded_or_missing(c: str):
    return F.coalesce(fold(c), F.lit("(missing)"))


# ---------------------------------------------------------------- shortage risk per product

RISK_CATEGORICAL = ["marketing_category", "product_type", "dosage_form", "route_class", "package_class"]
RISK_NUMERIC = ["has_brand", "finished", "log_packages", "log_labeler_products", "years_marketed"]


def product_features(products: DataFrame, packages: DataFrame, as_of=None) -> DataFrame:
    """One row per product with model features (no shortage information used)."""
    pkg = packages.where(F.col("product_ndc").isNotNull()).groupBy("product_ndc").agg(
        F.count(F.lit(1)).alias("packages"),
        F.min(package_type("description")).alias("package_class"),
    )
    labeler_size = products.groupBy(fold("labeler_name").alias("labeler_key")).agg(
        F.count(F.lit(1)).alias("labeler_products")
    )
    start = parse_date("marketing_start_date")
    base = products.select(
        "product_ndc",
        "labeler_name",
        fold("labeler_name").alias("labeler_key"),
        _folded_or_missing("marketing_category").alias("marketing_category"),
        _folded_or_missing("product_type").alias("product_type"),
        _folded_or_missing("dosage_form").alias("dosage_form"),
        F.when(F.col("route").isNull(), F.lit("(missing)")).otherwise(route_group("route")).alias("route_class"),
        F.when(F.col("brand_name").isNotNull() & (F.col("brand_name") != ""), 1.0).otherwise(0.0).alias("has_brand"),
        F.when(F.col("finished"), 1.0).otherwise(0.0).alias("finished"),
        F.coalesce(F.datediff(as_of_date(as_of), start) / F.lit(365.25), F.lit(0.0)).alias("years_marketed"),
    )
    return (
        base.join(pkg, "product_ndc", "left")
        .join(labeler_size, "labeler_key", "left")
        .select(
            *[c for c in base.columns if c != "labeler_key"],
            F.coalesce("package_class", F.lit("(none)")).alias("package_class"),
            F.log1p(F.coalesce("packages", F.lit(0)).cast("double")).alias("log_packages"),
            F.log1p(F.coalesce("labeler_products", F.lit(0)).cast("double")).alias("log_labeler_products"),
        )
    )


def shortage_risk_scoring(products: DataFrame, packages: DataFrame, e: DataFrame, as_of=None) -> DataFrame:
    """Probability that each directory product has a current shortage, from its attributes.

    Trained with logistic regression on the products outside the hold-out bucket; the label
    is whether the product has at least one current shortage row in the enriched table.
    Output: product_ndc, labeler_name, in_current_shortage, risk_score, held_out.
    """
    short = e.where((F.col("status") == STATUS_CURRENT) & F.col("product_ndc").isNotNull()).select("product_ndc").distinct()
    feats = product_features(products, packages, as_of).join(
        short.withColumn("label", F.lit(1.0)), "product_ndc", "left"
    ).select("*", holdout_flag("product_ndc").alias("held_out"))
    data = feats.withColumn("label", F.coalesce("label", F.lit(0.0))).checkpoint(eager=True)
    cat_stages, cat_vecs = _categorical_stages(RISK_CATEGORICAL)
    assembler = VectorAssembler(inputCols=cat_vecs + RISK_NUMERIC, outputCol="features")
    model = Pipeline(
        stages=cat_stages + [assembler, LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)]
    ).fit(data.where(~F.col("held_out")))
    scored = _stored_model(model, data.sparkSession, "shortage-risk-model").transform(data)
    return scored.select(
        "product_ndc",
        "labeler_name",
        (F.col("label") == 1.0).alias("in_current_shortage"),
        vector_to_array("probability").getItem(1).alias("risk_score"),
        "held_out",
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``risk_score`` on held-out products."""
    held = scored.where("held_out").select(
        F.col("risk_score").alias("rawPrediction"), F.col("in_current_shortage").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)


# ---------------------------------------------------------------- time to resolution per notice

RESOLUTION_CATEGORICAL = ["therapeutic_area", "notice_form", "product_type", "marketing_category", "route_class", "shortage_reason"]
RESOLUTION_NUMERIC = ["log_company_notices", "posting_age_days", "matched"]


def resolution_examples(revisions: DataFrame) -> DataFrame:
    """Notices that went from Current to Resolved: days from the Current period to the resolution."""
    return current_to_resolved(revisions).select(
        "package_ndc", "initial_posting_date", "current_since", F.col("days_to_resolve").cast("double")
    )


def notice_features(notices: DataFrame, lookup: DataFrame) -> DataFrame:
    """Features of notice rows (cleaned key, current version) joined to product detail."""
    company_size = notices.groupBy(fold("company_name").alias("company_key")).agg(F.count(F.lit(1)).alias("company_notices"))
    posted = parse_date("initial_posting_date")
    rows = notices.select(
        "package_ndc",
        "initial_posting_date",
        "company_name",
        fold("company_name").alias("company_key"),
        F.coalesce(fold(F.try_element_at("therapeutic_category", F.lit(1))), F.lit("(missing)")).alias("therapeutic_area"),
        _folded_or_missing("dosage_form").alias("notice_form"),
        _folded_or_missing("shortage_reason").alias("shortage_reason"),
        F.coalesce(F.datediff(parse_date("update_date"), posted), F.lit(0)).cast("double").alias("posting_age_days"),
    )
    detail = lookup.select(
        "package_ndc",
        "product_ndc",
        _folded_or_missing("product_type").alias("product_type"),
        _folded_or_missing("marketing_category").alias("marketing_category"),
        F.when(F.col("route").isNull(), F.lit("(missing)")).otherwise(route_group("route")).alias("route_class"),
    )
    return (
        rows.join(detail, "package_ndc", "left")
        .join(company_size, "company_key", "left")
        .select(
            "package_ndc",
            "initial_posting_date",
            "company_name",
            "therapeutic_area",
            "notice_form",
            "shortage_reason",
            "posting_age_days",
            F.coalesce("product_type", F.lit("(unmatched)")).alias("product_type"),
            F.coalesce("marketing_category", F.lit("(unmatched)")).alias("marketing_category"),
            F.coalesce("route_class", F.lit("(unmatched)")).alias("route_class"),
            F.col("product_ndc").isNotNull().cast("double").alias("matched"),
            F.log1p(F.coalesce("company_notices", F.lit(0)).cast("double")).alias("log_company_notices"),
        )
    )


def resolution_time_model(revisions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Predicted days until each currently-short notice resolves.

    Trained with gradient-boosted trees on notices whose history goes from Current to
    Resolved (days between the two periods' start dates), using notice and product
    attributes at their newest version. Output: every notice whose newest status is Current,
    plus the training notices, with predicted_days, actual days where known, and held_out.
    """
    state = current_notices(revisions)
    feats = notice_features(state, lookup)
    examples = resolution_examples(revisions)
    key = ["package_ndc", "initial_posting_date"]
    labelled = join_on_notice(feats, examples).select("*", holdout_flag("package_ndc").alias("held_out"))
    train = labelled.where(~F.col("held_out")).checkpoint(eager=True)
    cat_stages, cat_vecs = _categorical_stages(RESOLUTION_CATEGORICAL)
    assembler = VectorAssembler(inputCols=cat_vecs + RESOLUTION_NUMERIC, outputCol="features")
    # Few examples per category level: shallow trees and a small learning rate generalize best.
    gbt = GBTRegressor(
        featuresCol="features", labelCol="days_to_resolve", maxIter=20, maxDepth=2, stepSize=0.05, seed=SEED
    )
    model = Pipeline(stages=cat_stages + [assembler, gbt]).fit(train)
    current_keys = state.where(fold("status") == F.lit(STATUS_CURRENT.lower())).select(*key, F.lit(True).alias("is_current"))
    targets = join_on_notice(
        join_on_notice(feats, current_keys, "left"),
        labelled.select(*key, "current_since", "days_to_resolve", "held_out"),
        "left",
    ).where(F.col("is_current").isNotNull() | F.col("days_to_resolve").isNotNull())
    scored = model.transform(targets)
    return scored.select(
        "package_ndc",
        "initial_posting_date",
        "company_name",
        F.coalesce("is_current", F.lit(False)).alias("currently_short"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days"),
        "days_to_resolve",
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
    )


def holdout_mae(scored: DataFrame) -> tuple[float, float]:
    """(model MAE, mean-of-training-labels MAE) on held-out resolved notices."""
    held = scored.where(F.col("held_out") & F.col("days_to_resolve").isNotNull())
    train_mean = scored.where(~F.col("held_out") & F.col("days_to_resolve").isNotNull()).agg(F.avg("days_to_resolve")).first()[0]
    model = RegressionEvaluator(predictionCol="predicted_days", labelCol="days_to_resolve", metricName="mae").evaluate(held)
    base = held.agg(F.avg(F.abs(F.col("days_to_resolve") - F.lit(train_mean)))).first()[0]
    return model, base
