"""Reading landed source tables and writing published tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rxsupply import schemas
from rxsupply.sources import published


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landed source table with its declared schema (column pruning still applies)."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(source_path(source_dir, name))


def read_complete_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Like :func:`read_source`, but a declared column that the table lacks is an error, not NULL."""
    present = spark.read.parquet(source_path(source_dir, name)).columns
    missing = [c for c in schemas.column_names(schemas.SOURCES[name]) if c not in present]
    if missing:
        raise ValueError(f"{name} lacks the columns {missing}")
    return read_source(spark, source_dir, name)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Project ``df`` onto a declared column list, casting each column; absent columns read as NULL."""
    present = set(df.columns)
    cols = []
    for field in schemas.struct_type(ddl).fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` to a new folder (appending with ``mode="append"``); nothing is deleted."""
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(path)


def append_table(df: DataFrame, path: str, batch_rows: int | None = None) -> int:
    """Append ``df`` to the Parquet table at ``path`` and return the number of rows appended.

    The count is gathered by an ``Observation`` during the write itself (no second pass).
    ``batch_rows`` caps rows per output file, the file-based analogue of insert batches.
    """
    from pyspark.sql import Observation

    seen = Observation("append_table")
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if batch_rows:
        writer = writer.option("maxRecordsPerFile", str(batch_rows))
    writer.parquet(path)
    return int(seen.get["rows"])


def append_batches(df: DataFrame, path: str, ddl: str, batch: str, row: str) -> int:
    """Append the batches of ``df`` that the Parquet table at ``path`` lacks; return the rows appended.

    What the table holds decides, not which files were read before: a rewritten source, new files
    and repeated runs leave each batch in the table once. Of a batch that is there in part, because
    it landed in pieces or a run stopped while it was written, only the missing rows are added, so
    ``row`` must identify a row. ``ddl`` gives the table's columns; those that ``df`` lacks are NULL.
    """
    rows = conform(df, ddl)
    try:
        held = df.sparkSession.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return append_table(rows, path)
    landed = rows.groupBy(batch).agg(F.count(F.lit(1)).alias("landed"))
    kept = held.groupBy(batch).agg(F.count(F.lit(1)).alias("kept"))
    lacking = landed.join(kept, batch, "left").where(F.coalesce("kept", F.lit(0)) < F.col("landed")).select(batch)
    there = held.join(lacking, batch, "left_semi").select(row)
    return append_table(rows.join(lacking, batch, "left_semi").join(there, row, "left_anti").select(*rows.columns), path)


def materialize(df: DataFrame, root: str, name: str, database: str | None = None) -> DataFrame:
    """Build the table ``name`` under ``root`` from a query, in place of the one readers saw before.

    Queries that are reading the earlier table finish on it, and a run that stops part way leaves
    it in place. With ``database`` the catalog name follows (see :mod:`rxsupply.sources.published`).
    """
    return published.publish(df.sparkSession, {name: df}, root, database=database)[name]


def read_table(spark: SparkSession, source: str, query: str | None = None, args: dict | None = None) -> DataFrame:
    """A catalog table or view by name, a Parquet path, or a SQL query with bound parameters.

    With ``query``, ``source`` names the view the query reads (registered from the path or
    table) and ``args`` are bound as named parameters (``:name``), never spliced into text.
    """
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
        view = "source_table"
    else:
        df = spark.table(source)
        view = source
    if query is None:
        return df
    df.createOrReplaceTempView(view)
    return spark.sql(query, args=args or {})


def create_tables(spark: SparkSession, root: str, tables: dict[str, str] | None = None, database: str | None = None) -> dict[str, DataFrame]:
    """Replace the tables under ``root`` by empty, typed ones, all at once (see :func:`materialize`)."""
    empty = {name: spark.createDataFrame([], ddl) for name, ddl in (tables or schemas.TABLES).items()}
    return published.publish(spark, empty, root, database=database)
