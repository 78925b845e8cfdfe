"""Scratch storage in the cluster's shared folder, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadsieve.sources.filesystem import (
    join_path,
    check_safe_to_overwrite,
    resolve_hadoop_path,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_ID = uuid.uuid4().hex[:12]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="leadsieve-"))
    return configured_folder or sc.getCheckpointDir()


def get_run_folder(spark: SparkSession) -> str:
    """Get or create this application's subfolder of the shared folder. It is deleted on exit."""
    folder = join_path(
        get_shared_folder(spark),
        f"leadsieve-{spark.sparkContext.applicationId}-{_RUN_ID}",
    )
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return join_path(get_run_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it when the context exits."""
    folder = new_scratch_path(spark, name)
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, preserving its partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, overwriting any previous table, and read it back.

    The location defaults to a scratch path. Unlike a checkpoint, the result supports column pruning and has
    size statistics.
    """
    spark = rows.sparkSession
    location = str(location or new_scratch_path(spark, "table"))
    check_safe_to_overwrite(spark, location)
    rows.write.mode("overwrite").parquet(location)
    return spark.read.schema(rows.schema).parquet(location)
