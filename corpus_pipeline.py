"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists the stages by name. A stage takes the session, the documents that its
predecessor left and the folder of the source tables. All but the last return documents with
the columns they came with. ``run`` writes each stage's result as Parquet to the shared
checkpoint folder and reads it again for the next one, so a lost executor costs one stage at
most.

Rows that repeat both id and text count as one document.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsupply.llm import edit_windows, jobs, packing, pareto_mix, setsketch_dedup
from rxsupply.session import work_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _chosen(docs: DataFrame, decisions: DataFrame, more: list[str] | None = None) -> DataFrame:
    """``docs`` with their ``id, text_key`` in ``decisions``; ``more`` columns come along as ``_dealt_...``."""
    renamed = decisions.select(*(F.col(c).alias(f"_dealt_{c}") for c in ("id", "text_key", *(more or []))))
    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col("_dealt_id")) & (F.xxhash64("text") == F.col("_dealt_text_key"))
    return docs.join(renamed, same, "inner" if more else "left_semi")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    scores = jobs.quality_scores(docs, jobs.table(spark, sf_dir, "labels"))
    return _chosen(docs, scores.where("predicted = 1"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles overlap by 80 per cent or more."""
    found = setsketch_dedup.near_duplicates(docs, k=5, percent=80).where("kept").select("id", "text_key").distinct()
    return _chosen(docs, found.withColumn("kept", F.lit(True)), ["kept"]).dropDuplicates(["_dealt_id", "_dealt_text_key"]).select(docs.columns)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark, edited or not."""
    return docs.where(F.size(edit_windows.contained_items(jobs.table(spark, sf_dir, "benchmark"), F.col("text"))) == 0)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source meets its target."""
    mixed = pareto_mix.mix(docs).where("copies > 0").groupBy("id", "text_key").agg(F.max("copies").alias("copies"))
    return _chosen(docs, mixed, ["copies"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_dealt_copies").cast("int")))).select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into training sequences."""
    return packing.pack(docs, jobs.rank_file())


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("source mixing", mix_to_weights),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = jobs.table(spark, sf_dir, "documents")
    root = work_folder(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
