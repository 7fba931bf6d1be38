"""Headed CSV staging files that round-trip exactly.

Values are always quoted with doubled inner quotes, multi-line values are allowed, edge
spaces are kept, and NULL is written as an unquoted ``\\N`` so it stays distinct from an
empty string; a text of backslashes and one final ``N`` gets a further backslash in the file, which
reading takes off again. Reads declare their schema and fail on malformed rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NULL_TOKEN = "\\N"

_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "enforceSchema": "false",
}


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(change(F.col(f.name)).alias(f.name) if f.dataType == StringType() else F.col(f.name) for f in df.schema.fields))


def write_csv(df: DataFrame, path: str) -> None:
    marked = _each_text(df, lambda text: F.when(text.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text))
    marked.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a staging CSV with a declared schema; a missing file or malformed row is an error."""
    marked = spark.read.schema(ddl).options(**_READ_OPTIONS).csv(path)
    return _each_text(marked, lambda text: F.regexp_replace(text, r"\A\\(\\+N)\z", "$1"))


def roundtrip_report(name: str, written: DataFrame, read: DataFrame) -> DataFrame:
    """rows_written, rows_read and rows_differing (rows read matching no written row, as multisets)."""
    w = written.agg(F.count(F.lit(1)).alias("rows_written"))
    r = read.agg(F.count(F.lit(1)).alias("rows_read"))
    d = read.exceptAll(written).agg(F.count(F.lit(1)).alias("rows_differing"))
    return (
        w.select(F.lit(name).alias("table_name"), F.col("rows_written").cast("bigint"), F.lit(0).cast("bigint").alias("rows_read"), F.lit(0).cast("bigint").alias("rows_differing"))
        .unionByName(r.select(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows_written"), F.col("rows_read").cast("bigint"), F.lit(0).cast("bigint").alias("rows_differing")))
        .unionByName(d.select(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows_written"), F.lit(0).cast("bigint").alias("rows_read"), F.col("rows_differing").cast("bigint")))
        .groupBy("table_name")
        .agg(
            F.sum("rows_written").cast("bigint").alias("rows_written"),
            F.sum("rows_read").cast("bigint").alias("rows_read"),
            F.sum("rows_differing").cast("bigint").alias("rows_differing"),
        )
    )
