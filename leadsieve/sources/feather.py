"""Read Feather (Arrow IPC) files into Spark. Large files are split at record batch boundaries and read in parallel."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from leadsieve.session import get_shuffle_partitions
from leadsieve.sources.filesystem import exists, size_in_bytes
from leadsieve.sources.schemas import Table

BYTES_PER_TASK = 64 * 1024 * 1024

_ROWS_PER_BATCH = 20_000
_VERSION_1_MAGIC = b"FEA1"

# Arrow types that Spark does not support, mapped to compatible types.
_TYPE_PROMOTIONS = {
    pa.null(): pa.string(),
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20, 0),
    pa.float16(): pa.float32(),
    pa.date64(): pa.date32(),
    pa.large_string(): pa.string(),
    pa.string_view(): pa.string(),
    pa.large_binary(): pa.binary(),
}


class FeatherError(OSError):
    """Raised when a Feather file is missing or unreadable, or its schema differs from the table's other files."""


def read_feather(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read a Feather file or directory using the schema stored in the files. NaN is converted to null.

    Executors validate every footer up front, so a truncated or mismatched file fails fast with its name in the error
    instead of partway through a later job. Only `columns` are decoded, or all columns by default.
    """
    if not exists(spark, path):
        raise FeatherError(f"No Feather file at {path}")
    files = (
        spark.read.format("binaryFile")
        .load(str(path), recursiveFileLookup=True)
        .select("path", "length")
    )
    files = files.withColumn("parts", F.ceil(F.col("length") / bytes_per_task))
    schema, part_count = _resolve_common_schema(files, path)
    if columns is not None:
        schema = pa.schema(schema.field(name) for name in columns)

    def read_parts(part_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_batch in part_batches:
            for part in part_batch.to_pylist():
                yield from _read_part(schema, **part)

    parts_df = files.select(
        "path",
        "parts",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    partitioned_df = parts_df.repartitionByRange(part_count, "path", "part")
    return partitioned_df.mapInArrow(
        read_parts, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def decode_deliveries(files: DataFrame, table: Table) -> DataFrame:
    """Decode the Feather files listed in a batch or streaming `binaryFile` DataFrame to the table's declared schema.

    Unlike the files of a single export, deliveries may have different schemas, so each is validated separately.
    """
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))

    def read_parts(part_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            part for part_batch in part_batches for part in part_batch.to_pylist()
        ):
            file_schema = _read_file_schema(part["path"])
            table.require_columns(file_schema.names, part["path"])
            for batch in _read_part(
                pa.schema(
                    field for field in file_schema if field.name in table.columns
                ),
                **part,
            ):
                arrays = (
                    batch[name] if name in file_schema.names else pa.nulls(len(batch))
                    for name in schema.names
                )
                yield pa.record_batch(
                    [
                        array.cast(arrow_type)
                        for array, arrow_type in zip(arrays, schema.types)
                    ],
                    schema=schema,
                )

    part_count = F.ceil(F.col("length") / BYTES_PER_TASK)
    parts_df = files.select(
        "path",
        part_count.alias("parts"),
        F.explode(F.sequence(F.lit(0), part_count - 1)).alias("part"),
    )
    return parts_df.repartition(
        get_shuffle_partitions(files.sparkSession), "path", "part"
    ).mapInArrow(read_parts, table.ddl)


def _resolve_common_schema(files: DataFrame, path: str) -> tuple[pa.Schema, int]:
    """Validate that all files share one schema, and return it with the total number of parts."""

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            serialized_schemas = [_layout(file) for file in batch["path"].to_pylist()]
            yield batch.append_column(
                "layout", pa.array(serialized_schemas, pa.string())
            )

    file_schemas_df = files.select("path", "parts").mapInArrow(
        read_schemas, "path string, parts bigint, layout string"
    )
    schema_groups_df = file_schemas_df.groupBy("layout").agg(
        F.min("path").alias("example"),
        F.count("*").alias("files"),
        F.sum("parts").alias("parts"),
    )
    # Sort unreadable files first so that opening the example file raises the underlying error.
    schema_groups = schema_groups_df.orderBy(
        F.col("layout").isNotNull(), "example"
    ).take(2)
    if not schema_groups:
        raise FeatherError(f"No Feather file at {path}")
    schema = _read_file_schema(schema_groups[0].example)
    if len(schema_groups) > 1:
        raise FeatherError(
            f"Feather file {schema_groups[1].example} has another schema than {schema_groups[0].example}"
        )
    # Zero-byte files, such as those left by a failed copy, appear in `inputFiles()` but produce no row.
    input_files = files.inputFiles()
    if len(input_files) > schema_groups[0].files:
        empty_file = next(
            file
            for file in map(unquote, input_files)
            if not size_in_bytes(files.sparkSession, file)
        )
        raise FeatherError(f"Feather file {empty_file} is empty")
    return schema, schema_groups[0].parts


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )


@contextmanager
def _open_file(path: str) -> Iterator[pa.NativeFile]:
    try:
        filesystem, arrow_path = resolve_arrow_path(path)
        with filesystem.open_input_file(arrow_path) as file:
            yield file
    except (OSError, pa.ArrowException) as error:
        raise FeatherError(f"Cannot read Feather file {path}: {error}") from error


def _is_version_1(file: pa.NativeFile) -> bool:
    return file.read_at(len(_VERSION_1_MAGIC), 0) == _VERSION_1_MAGIC


def _to_spark_compatible_type(arrow_type: pa.DataType) -> pa.DataType:
    if pa.types.is_dictionary(arrow_type):
        return _to_spark_compatible_type(arrow_type.value_type)
    if pa.types.is_timestamp(arrow_type):
        return pa.timestamp("us", arrow_type.tz)
    return _TYPE_PROMOTIONS.get(arrow_type, arrow_type)


def _read_file_schema(path: str) -> pa.Schema:
    with _open_file(path) as file:
        if _is_version_1(file):
            raise OSError(
                "version 1 files have no record batches to cut at; save the table as version 2"
            )
        return pa.schema(
            (field.name, _to_spark_compatible_type(field.type))
            for field in pa.ipc.open_file(file).schema
        )


def _layout(path: str) -> str | None:
    """Return the file's column names and types as JSON for comparison, or None if the file is unreadable."""
    try:
        return json.dumps(
            [(field.name, str(field.type)) for field in _read_file_schema(path)]
        )
    except FeatherError:
        return None


def _read_part(
    schema: pa.Schema, path: str, parts: int, part: int
) -> Iterator[pa.RecordBatch]:
    """Split the file's record batches into `parts` contiguous ranges and read the range at index `part`."""
    with _open_file(path) as file:
        file_schema = pa.ipc.open_file(file).schema
        field_indices = [file_schema.get_field_index(name) for name in schema.names]
        reader = pa.ipc.open_file(
            file,
            options=pa.ipc.IpcReadOptions(
                included_fields=field_indices, use_threads=False
            ),
        )
        batch_count = reader.num_record_batches
        for index in range(
            batch_count * part // parts, batch_count * (part + 1) // parts
        ):
            batch = reader.get_batch(index).select(schema.names)
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                arrays = batch.slice(start, _ROWS_PER_BATCH).cast(schema).columns
                yield pa.record_batch(
                    [_nan_to_null(array) for array in arrays], schema=schema
                )


def _nan_to_null(column: pa.Array) -> pa.Array:
    if not pa.types.is_floating(column.type):
        return column
    return pa.array(column.to_numpy(zero_copy_only=False), from_pandas=True)
