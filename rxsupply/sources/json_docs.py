"""Landed JSON documents: zip archives of directory documents and results-envelope files.

Both formats are single JSON objects whose records sit in a ``results`` array, so one file
is one unit of work; parallelism comes from landing many files. Records are kept in source
order with ``(source_file, position)`` so "first record" rules stay well defined.
"""

from __future__ import annotations

import io
import json
import os
import re
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# The archive splitter runs in Python workers; ship this module's code with the task so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORD_BATCH = 4096
_SPLIT_SCHEMA = "source_file string, position bigint, record string"


def _iter_results(text: str) -> Iterator[str]:
    """Yield the JSON text of each element of the top-level ``results`` array, in order.

    Elements are decoded one at a time with the standard decoder, so a large document is
    never held as one parsed object tree. Other top-level keys are skipped. A document that is
    cut off, lacks ``results`` or breaks JSON's punctuation raises a ``ValueError``.
    """
    decoder = json.JSONDecoder()
    blank = re.compile(r"[ \t\n\r]*")

    def expect(at: int, wanted: str) -> int:
        """Where the next token starts after one of the ``wanted`` characters at ``at``."""
        if text[at : at + 1] not in tuple(wanted):
            raise ValueError(f"malformed or truncated document: no {' or '.join(wanted)} at character {at}")
        return blank.match(text, at + 1).end()

    def members(at: int, opening: str, closing: str) -> Iterator[int]:
        """Start of each member of the object or array at ``at``; the caller sends back its end."""
        following = expect(at, opening)
        more = text[following : following + 1] != closing
        while more:
            end = blank.match(text, (yield following)).end()
            more = text[end : end + 1] != closing
            following = expect(end, ",") if more else end
        yield -1 - expect(following, closing)

    found = False
    fields = members(blank.match(text).end(), "{", "}")
    at = next(fields)
    while at >= 0:
        key, end = decoder.raw_decode(text, at)
        value = expect(blank.match(text, end).end(), ":")
        if key == "results":
            found = True
            records = members(value, "[", "]")
            start = next(records)
            while start >= 0:
                _, end = decoder.raw_decode(text, start)
                yield text[start:end]
                start = records.send(end)
            end = -1 - start
        else:
            _, end = decoder.raw_decode(text, value)
        at = fields.send(end)
    if not found:
        raise ValueError("document has no results")
    if -1 - at != len(text):
        raise ValueError("document goes on after its end")


def _split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """binaryFile rows -> one row per record of every JSON member of every archive."""
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            name = os.path.basename(path)
            files, positions, records = [], [], []
            position = 0
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in sorted(archive.namelist()):
                    if member.endswith("/"):
                        continue
                    text = archive.read(member).decode("utf-8")
                    for record in _iter_results(text):
                        files.append(name)
                        positions.append(position)
                        records.append(record)
                        position += 1
                        if len(records) >= _RECORD_BATCH:
                            yield pa.RecordBatch.from_pydict(
                                {"source_file": files, "position": positions, "record": records}
                            )
                            files, positions, records = [], [], []
            if records:
                yield pa.RecordBatch.from_pydict({"source_file": files, "position": positions, "record": records})


def read_zipped_json(spark: SparkSession, path: str, record_ddl: str, pattern: str = "*.zip") -> DataFrame:
    """Typed records from zip archives of ``{"results": [...]}`` JSON documents.

    Archives are read as binary files, split into record texts on the executors (Arrow
    batches), then typed on the JVM with ``from_json`` in FAILFAST mode. A corrupt archive or
    malformed record fails the job instead of being skipped.
    """
    record_type = StructType.fromDDL(record_ddl)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("path", "content")
    split = archives.mapInArrow(_split_archives, _SPLIT_SCHEMA)
    typed = split.select(
        "source_file",
        "position",
        F.from_json("record", record_type, {"mode": "FAILFAST"}).alias("r"),
    )
    return typed.select("source_file", "position", *[F.col(f"r.{f.name}").alias(f.name) for f in record_type.fields])


def read_json_envelope(spark: SparkSession, path: str, record_ddl: str, pattern: str = "*.json") -> DataFrame:
    """One typed row per element of ``results`` in multi-line UTF-8 JSON documents.

    A document without ``results`` fails the job; an empty list gives no rows.
    """
    record_type = StructType.fromDDL(record_ddl)
    envelope = StructType().add("results", ArrayType(record_type))
    docs = (
        spark.read.schema(envelope)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("pathGlobFilter", pattern)
        .json(path)
        .select(F.col("_metadata.file_name").alias("source_file"), "results")
    )
    missing = F.raise_error(F.concat(F.lit("no results in "), "source_file"))
    rows = docs.select("source_file", F.posexplode(F.coalesce("results", missing)).alias("position", "r"))
    return rows.select(
        "source_file",
        F.col("position").cast("bigint").alias("position"),
        *[F.col(f"r.{f.name}").alias(f.name) for f in record_type.fields],
    )


def land(df: DataFrame, path: str) -> DataFrame:
    """Write ingested records as a typed Parquet table in a new folder; return a reader over it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_directory_archives(spark: SparkSession, landing: str, target: str, record_ddl: str) -> DataFrame:
    """Land zipped directory documents as a typed Parquet table (with source file and position)."""
    return land(read_zipped_json(spark, landing, record_ddl), target)


def ingest_envelope_documents(spark: SparkSession, landing: str, target: str, record_ddl: str) -> DataFrame:
    """Land results-envelope JSON documents as a typed Parquet table (with source file and position)."""
    return land(read_json_envelope(spark, landing, record_ddl), target)
