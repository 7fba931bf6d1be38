"""Streaming jobs: batch-by-batch landing, restarts and replays give the batch answer."""

import os

from pyspark.sql import functions as F

from compare import normalize_rows
from rxsupply import schemas
from rxsupply.plans.normalize import normalize_ndc_packages, normalize_ndc_products
from rxsupply.plans.revisions import batch_summary, current_notices
from rxsupply.sources.tables import append_batches, read_source


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _feed(spark, data_dir):
    return read_source(spark, os.path.join(data_dir, "sf0.001"), "shortage_revisions")


def _land_in_three(spark, data_dir, landing):
    revisions = _feed(spark, data_dir)
    cuts = revisions.select(F.percentile_approx("batch_id", [0.33, 0.66], 1000)).first()[0]
    parts = [
        revisions.where(F.col("batch_id") <= cuts[0]),
        revisions.where((F.col("batch_id") > cuts[0]) & (F.col("batch_id") <= cuts[1])),
        revisions.where(F.col("batch_id") > cuts[1]),
    ]
    return revisions, parts


def test_history_holds_each_batch_once(spark, data_dir, scratch):
    revisions, parts = _land_in_three(spark, data_dir, scratch)
    history = os.path.join(scratch, "history")

    def append(df):
        return append_batches(df, history, schemas.SHORTAGE_REVISIONS, "batch_id", "revision_id")

    assert append(parts[0]) == parts[0].count() and append(parts[0]) == 0
    # Half of a batch is there already, as after a stop while it was written.
    half = parts[1].where("revision_id % 2 = 0")
    half.write.mode("append").parquet(history)
    assert append(parts[0].unionByName(parts[1])) == parts[1].count() - half.count()
    assert append(revisions) == parts[2].count() and append(revisions.limit(0)) == 0
    stored = spark.read.schema(schemas.SHORTAGE_REVISIONS).parquet(history)
    assert normalize_rows(stored.collect()) == normalize_rows(revisions.collect())
    assert normalize_rows(batch_summary(stored).collect()) == normalize_rows(batch_summary(revisions).collect())


def test_feed_jobs_read_a_folder_like_a_file(spark, data_dir, scratch):
    from rxsupply import jobs

    source = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{source}/shortage_revisions.parquet").repartition(3).write.parquet(f"{scratch}/shortage_revisions.parquet")
    one, many = (jobs.append_revision_batches(spark, folder).collect() for folder in (source, scratch))
    assert one and normalize_rows(one) == normalize_rows(many)
