"""Read and write sorted binary shards that are byte-for-byte reproducible on any cluster.

Rows are range-partitioned on boundaries that depend only on the data. One task writes each range's files under
temporary names and renames each on completion, so retries are idempotent. Spark then commits a manifest of the files
reported by successful tasks. Readers rely on the manifest, so a set of shards becomes visible atomically.
"""

import hashlib
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leadsieve.llm.batches import arrow_schema, limit_arrow_batch_size, iter_records
from leadsieve.sources.filesystem import join_path, resolve_hadoop_path
from leadsieve.sources.versions import (
    list_complete_versions,
    next_version,
    version_path,
    write_version,
)

_MANIFEST_DDL = "range int, file string, bytes bigint, sha256 string"

# Together these limit the size of the key sample and the number of range boundaries sent to each task.
_MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 16

_MIN_RANGE_BYTES = 1 << 20
_MAX_RANGE_BYTES = 4 << 30


@dataclass(frozen=True)
class Folder:
    """A directory that tasks access through PyArrow, for example on a shared mount, HDFS, S3 or GCS."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder":
        """Resolve a location to a fully qualified URI using the session's Hadoop configuration."""
        fs, path = resolve_hadoop_path(spark, location)
        return cls(
            re.sub("^s3a:", "s3:", fs.makeQualified(path).toUri().toASCIIString())
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, path = FileSystem.from_uri(self.uri)
        return fs.open_input_file(join_path(path, name))


class StagedFile:
    """Context manager that writes to a hidden temporary file, then renames it on success or deletes it on error."""

    def __init__(self, folder: Folder, range_id: int, file_index: int, suffix: str):
        self._range = range_id
        self._name = f"shard-{range_id:05d}-{file_index:06d}{suffix}"
        self._system, self._folder = FileSystem.from_uri(folder.uri)
        self._temporary = join_path(
            self._folder, f".{self._name}.{uuid.uuid4().hex}.tmp"
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def __enter__(self) -> "StagedFile":
        self._stream = self._system.open_output_stream(
            self._temporary, compression=None, buffer_size=1 << 20
        )
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        self._stream.close()
        if exc_type:
            self._system.delete_file(self._temporary)
        else:
            self._system.move(self._temporary, join_path(self._folder, self._name))

    def write(self, data: bytes) -> None:
        """Append bytes."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def manifest_entry(self) -> dict:
        """Return the standard manifest fields for this file."""
        return {
            "range": self._range,
            "file": self._name,
            "bytes": self.size,
            "sha256": self._digest.hexdigest(),
        }


def partition_by_range(
    df: DataFrame, key: Sequence[str], sizes_df: DataFrame, range_bytes: int | None
) -> DataFrame:
    """Add a `range` ID column and repartition to one range per partition. The caller sorts within partitions.

    `sizes_df` holds each row's key and `bytes` and should be cheap to compute. Keys are sampled by hash, weighted by
    size, so boundaries do not depend on the input partitioning or the session. Rows with equal keys share a range.
    By default, the range count and size both grow with the square root of the data size, up to 4 GB per range.
    """
    total_bytes = sizes_df.agg(F.sum("bytes")).first()[0] or 0
    default_range_bytes = min(
        math.sqrt(max(total_bytes, _MIN_RANGE_BYTES) * _MIN_RANGE_BYTES),
        _MAX_RANGE_BYTES,
    )
    bytes_per_sample = math.ceil(
        max(range_bytes or default_range_bytes, total_bytes / _MAX_RANGES)
        / _SAMPLES_PER_RANGE
    )
    sample_df = sizes_df.filter(
        F.pmod(F.xxhash64(*key), F.lit(bytes_per_sample)) < F.col("bytes")
    )
    sorted_keys = F.sort_array(F.collect_set(F.struct(*key)))
    boundary_keys = F.filter(
        sorted_keys, lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0
    )
    num_boundaries, boundaries_json = sample_df.agg(
        F.size(boundary_keys), F.to_json(boundary_keys)
    ).first()
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(sizes_df.select(*key).schema)
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= F.struct(*key), index + step
        ).otherwise(index)

    steps = F.lit([1 << bit for bit in range(num_boundaries.bit_length(), -1, -1)])
    return df.withColumn(
        "range", F.aggregate(steps, F.lit(0), binary_search_step)
    ).repartitionById(num_boundaries + 1, "range")


def write_shards(
    partitioned_df: DataFrame,
    location: str,
    write_range: Callable[[Folder, Iterator[dict]], Iterator[dict]],
    ddl: str,
) -> DataFrame:
    """Write every range, then commit and return the manifest. Raise `FileExistsError` if one is already committed.

    `write_range` yields a manifest entry for each file, including the extra fields declared in `ddl`.
    """
    spark = partitioned_df.sparkSession
    manifest_dir = join_path(location, "manifest")
    if list_complete_versions(spark, manifest_dir):
        raise FileExistsError(f"{location} already holds a committed set of files")
    fs, path = resolve_hadoop_path(spark, location)
    fs.mkdirs(path)
    limit_arrow_batch_size(spark)
    ddl = f"{_MANIFEST_DDL}, {ddl}"
    folder = Folder.at(spark, location)
    schema = arrow_schema(ddl)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in write_range(folder, iter_records(batches)):
            yield pa.RecordBatch.from_pylist([entry], schema)

    write_version(
        partitioned_df.mapInArrow(write_partition, ddl),
        manifest_dir,
        next_version(spark, manifest_dir),
    )
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest committed manifest, with one row per file. File names sort in the same order as the data."""
    manifest_dir = join_path(location, "manifest")
    committed_versions = list_complete_versions(spark, manifest_dir)
    if not committed_versions:
        raise FileNotFoundError(f"{location} holds no committed set of files")
    return spark.read.parquet(version_path(manifest_dir, committed_versions[-1]))


def read_shards(
    manifest_df: DataFrame,
    location: str,
    read_file: Callable[[pa.NativeFile, dict], Iterator[pa.RecordBatch]],
    ddl: str,
) -> DataFrame:
    """Read shards by calling `read_file` with each file and its manifest entry, using one task per range."""
    spark = manifest_df.sparkSession
    folder = Folder.at(spark, location)
    max_range_id = read_manifest(spark, location).agg(F.max("range")).first()[0] or 0

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in iter_records(batches):
            with folder.open(entry["file"]) as file:
                if file.size() != entry["bytes"]:
                    raise OSError(
                        f"{entry['file']} does not have the size that the manifest states"
                    )
                yield from read_file(file, entry)

    return manifest_df.repartitionById(max_range_id + 1, "range").mapInArrow(
        read_partition, ddl
    )
