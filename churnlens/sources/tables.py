"""Where tables are read from and where job outputs go."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session setting that names the folder for job outputs (clean tables, reports,
# stream checkpoints). Falls back to the session's warehouse folder.
OUTPUT_DIR_CONF = "spark.churnlens.outputDir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def output_root(spark: SparkSession, tables_dir: str) -> str:
    """Output folder for jobs over ``tables_dir``.

    Each input folder gets its own namespace, so outputs of two datasets never
    overwrite each other. The base is ``spark.churnlens.outputDir`` when set,
    else ``spark.sql.warehouse.dir`` (shared storage on a cluster)."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    src = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    tag = hashlib.sha1(src.encode()).hexdigest()[:12]
    name = os.path.basename(src.rstrip("/")) or "tables"
    return f"{base.rstrip('/')}/churnlens/{name}-{tag}"


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, ``spark.checkpoint.dir``, which all executors share. Only a
    local session may go without that setting; it gets a folder in its warehouse."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read from there, so that later steps neither
    repeat its work nor depend on the executors that did it."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored_in_columns(df: DataFrame) -> DataFrame:
    """As ``stored``, in compressed Parquet files, which take a fraction of the space for wide rows."""
    return write_table(df, f"{checkpoint_folder(df.sparkSession)}/{uuid.uuid4()}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing an earlier run's table, and
    return the stored table. Reading it back cuts the lineage for later steps."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Spark's own setting: whether a query's shuffle files go as soon as it ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_end_with_queries(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of each query when that ends.

    Otherwise they stay until the driver happens to collect its garbage, so a job of many queries
    holds the shuffles of all of them on disk at once."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
