"""Corpus operators applied to the tables of a source folder, each a function of (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsupply.llm import domain_scores, edit_windows, packing, page_text, pareto_mix, piece_encoding, quality_rules, repeated_bytes, rotation_codes, setsketch_dedup, span_crf, text_stats, whitening
from rxsupply.session import checkpoint_root
from rxsupply.sources.tables import source_path

#: Scores from here on count as good text.
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(folder, name))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, text_key, held_out, score, predicted`` of every document.

    One document in five (by the CRC of its id) never takes part in learning.
    """
    checkpoint_root(documents.sparkSession)
    known = text_stats.statistics(documents).withColumn("held_out", F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0, F.lit(False))).checkpoint()
    marked = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(F.max("quality").alias("label"))
    model = quality_rules.fit(known.where("not held_out").join(marked, "id"), "label")
    scored = known.select("id", "text_key", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with rules learned from the labelled ones."""
    scores = quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scores.select(F.col("id").alias("doc_id"), "held_out", "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of four-word shingles overlap by 80 per cent or more."""
    found = setsketch_dedup.near_duplicates(table(spark, folder, "documents"), k=4, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the benchmark items that it holds, edited copies included; ``kept`` if none."""
    documents = table(spark, folder, "documents").select("doc_id", edit_windows.contained_items(table(spark, folder, "benchmark"), "text").alias("item_ids"))
    return documents.select("doc_id", "item_ids", (F.size("item_ids") == 0).alias("kept"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, repeats included."""
    mixed = pareto_mix.mix(table(spark, folder, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def rank_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A tokenizer's ranks; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return packing.pack(table(spark, folder, "documents"), rank_file())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    return repeated_bytes.remove_repeated(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in each document."""
    return span_crf.personal_data(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link vectors of one label whose cosine is 0.93 or more."""
    return rotation_codes.near_vectors(table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(table(spark, folder, "pages")).withColumnRenamed("id", "page_id")


def good_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How close each document's language is to that of documents labelled as good text."""
    good = table(spark, folder, "labels").where("quality = 1")
    return domain_scores.domain_scores(table(spark, folder, "documents"), good).withColumnRenamed("id", "doc_id")


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 16) -> DataFrame:
    """Vectors on a grid of 1/64, as coordinates along their principal components of unit variance.

    One row per vector and component. ``deviation`` is the squared distance from the mean, times
    the squared number of different vectors; it is null where that exceeds a long.
    """
    rows = whitening.sound_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    grid = rows.select("vec_id", F.expr("transform(embedding, c -> floor(64D * c) + 1000000L)").alias("vector"))
    model, different = whitening.fit(grid, components)
    sums = F.array(*[F.lit(int(total)).cast("bigint") for total in model.sums]).cast("array<bigint>")
    distances = F.zip_with("vector", sums, lambda x, total: model.count * x - total)
    squares = F.aggregate(distances, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    each = model.apply(grid).select("vec_id", squares.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error(different)).alias("identity_error"),
    )


def model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A SentencePiece model; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into pieces and decode it again; hashes of both, and the bytes covered."""
    coded = piece_encoding.encode(table(spark, folder, "documents"), model_file(), decoded=True)
    return coded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.element_at("offsets", -1).cast("bigint").alias("n_bytes"),
    )
