"""Shared streaming helpers for file ingestion, deduplication and exactly-once micro-batch processing."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.parquet import read_schema
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.sources.feather import resolve_arrow_path, decode_deliveries
from leadsieve.sources.filesystem import join_path, exists, is_folder, list_names
from leadsieve.sources.schemas import Table
from leadsieve.sources.scratch import new_scratch_path, temporary_folder
from leadsieve.sources.tables import locate_table

BYTES_PER_BATCH = 64 * 1024**3

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Late data is always accepted, so state is never evicted and must be kept on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def resolve_stream_locations(
    spark: SparkSession, name: str, output: str | None, progress: str | None
) -> tuple[str, str]:
    """Return a job's output and checkpoint (`progress`) locations. The checkpoint defaults to `<output>/_progress`."""
    output = str(output or new_scratch_path(spark, name))
    progress = str(progress or join_path(output, "_progress"))
    if list_names(spark, output) and not exists(spark, progress):
        raise FileExistsError(
            f"{output} holds results whose progress is not at {progress}; rows would be lost"
        )
    return output, progress


def read_table_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream a table's Parquet or Feather files with its declared schema, replacing NaN with null.

    If a file is missing a required column, its micro-batch fails before committing anything. The error names the file.
    """
    path = locate_table(spark, folder, table)
    is_feather = path.endswith(".feather")
    if path.endswith(".csv"):
        raise ValueError(f"A stream reads Parquet or Feather files, not {path}")
    if not is_folder(spark, path):
        # The file source only accepts folders and globs, so build a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    binary_reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if is_feather:
        return decode_deliveries(
            binary_reader.load(path, maxBytesPerTrigger=BYTES_PER_BATCH), table
        )
    stream = (
        spark.readStream.schema(table.ddl)
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        .parquet(path)
    )
    return table.conform(stream).union(
        _validate_parquet_footers(binary_reader.load(path), table)
    )


def _validate_parquet_footers(files: DataFrame, table: Table) -> DataFrame:
    """Return an empty stream that fails if a Parquet file lacks a required column, which Spark would read as null."""

    def validate_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, arrow_path = resolve_arrow_path(path)
            table.require_columns(read_schema(arrow_path, filesystem=fs).names, path)
        return iter(())

    return files.select("path").mapInArrow(validate_schemas, table.ddl)


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate a stream by `keys` and add `is_new`, which is true only in the micro-batch where a key first appears.

    Unlike streaming `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a hot key does not
    overload a single task. The batch timestamp is stored in the checkpoint, so it is stable across restarts.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(*aggs, is_new.alias("is_new"))
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each row once, in the micro-batch where it first appears. Rows with the same `keys` must be identical.

    Only the keys are kept in state. Each Arrow batch is deduplicated before the shuffle, so a hot key does not
    overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def process_available(
    stream: DataFrame,
    progress: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Call `handler` with the output and batch ID of each available micro-batch, then stop.

    The last batch is replayed after a failure. Each batch is materialized as Parquet and read in the caller's session,
    so it can be scanned repeatedly, has size statistics, and uses adaptive query execution, which streaming disables.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark, "batch") as folder:
            batch_df.write.parquet(folder)
            handler(spark.read.schema(batch_df.schema).parquet(folder), batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _default_settings(spark, _STATE_STORE_SETTINGS):
        query = writer.option("checkpointLocation", progress).start()
    query.awaitTermination()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply Spark config defaults for any keys the user has not set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
