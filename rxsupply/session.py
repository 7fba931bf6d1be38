"""Session helpers: a local session for development, the shared checkpoint folder, tables kept there."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "rxsupply") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC time zone."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder used to cut lineage, as the session names it.

    The cluster's ``spark.checkpoint.dir`` wins. Only when it is unset and Spark runs in
    local mode does this pick a private temporary folder (as tests do); on a cluster an
    unset checkpoint folder is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxsupply-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")


def work_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint root for job outputs that need a location."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it again.

    Like a checkpoint this cuts the lineage and survives lost executors. Besides, columns are
    compressed, and Spark knows the table's size, so it broadcasts small ones by its own limit.
    """
    path = work_folder(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
