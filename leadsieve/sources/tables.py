"""Locate input tables in a folder and read them with their declared schemas."""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadsieve.session import run_concurrently
from leadsieve.sources.csv_files import read_csv_with_types
from leadsieve.sources.feather import decode_deliveries, read_feather
from leadsieve.sources.filesystem import join_path, exists, get_path_signature
from leadsieve.sources.schemas import RAW_TABLES, Table
from leadsieve.sources.scratch import get_run_folder, new_scratch_path, stored

logger = logging.getLogger(__name__)

# A table is a file or folder with one of these extensions. A path without an extension is read as Parquet.
_DECODED_EXTENSIONS = (".feather", ".csv")
_EXTENSIONS = (".parquet", *_DECODED_EXTENSIONS, "")

# Maps (run folder, table name, path signature) to the location and schema of the decoded Parquet copy.
_decoded_table_cache: dict[tuple[str, str, str], tuple[str, StructType]] = {}


class MissingTableError(FileNotFoundError):
    """Raised when an input table is missing or unreadable."""


class LoadedFolder(NamedTuple):
    """The selected input folder and its DataFrames, keyed by table name."""

    folder: str
    tables: dict[str, DataFrame]


def locate_table(
    spark: SparkSession, folder: str, table: Table, file_name: str | None = None
) -> str:
    """Return a table's path. Use `file_name` if given; otherwise try each supported extension, then the export file."""
    candidates = (
        [file_name]
        if file_name
        else [*(table.name + ext for ext in _EXTENSIONS), table.export_file]
    )
    for name in filter(None, candidates):
        if exists(spark, join_path(folder, name)):
            return join_path(folder, name)
    raise MissingTableError(f"Table {table.name} is not in {folder}")


def read_table(
    spark: SparkSession, folder: str, table: Table, file_name: str | None = None
) -> DataFrame:
    """Read a Parquet, Feather or CSV table with its declared schema, replacing NaN with null.

    Spark must scan Feather and CSV files in full, and jobs scan a table several times. These formats are therefore
    converted once to Parquet in scratch space, and all jobs in the application reuse that copy until the files change.
    """
    path = locate_table(spark, folder, table, file_name)
    if not path.endswith(_DECODED_EXTENSIONS):
        return table.conform(spark.read.parquet(path))
    cache_key = get_run_folder(spark), table.name, get_path_signature(spark, path)
    if cache_key not in _decoded_table_cache:
        df = (
            read_csv_with_types(spark, path, table.columns)
            if path.endswith(".csv")
            else read_feather(spark, path)
        )
        table.require_columns(df.columns)
        location = new_scratch_path(spark, table.name)
        _decoded_table_cache[cache_key] = location, stored(df, location).schema
    location, schema = _decoded_table_cache[cache_key]
    return table.conform(spark.read.schema(schema).parquet(location))


def read_deliveries(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table like `read_table`, allowing separately delivered Feather files to have different columns."""
    path = locate_table(spark, folder, table)
    if not path.endswith(".feather"):
        return read_table(spark, folder, table)
    return stored(
        decode_deliveries(
            spark.read.format("binaryFile").load(path, recursiveFileLookup=True), table
        )
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a folder, listing their files concurrently, and return them in the order given."""
    readers = {
        table.name: partial(read_table, spark, folder, table) for table in tables
    }
    return list(run_concurrently(spark, readers).values())


def input_fingerprint(spark: SparkSession, folder: str, *tables: Table) -> str:
    """Return a short hash of the tables' current file metadata, for use as a cache key for derived results."""
    signatures = "\n".join(
        get_path_signature(spark, locate_table(spark, folder, table))
        for table in tables
    )
    return hashlib.sha256(signatures.encode()).hexdigest()[:16]


def load_folder(
    spark: SparkSession,
    *folders: str,
    tables: Sequence[Table] = RAW_TABLES,
    file_names: Mapping[str, str] | None = None,
) -> LoadedFolder:
    """Load the tables from the first folder in which all of them exist and are readable.

    Tables from different exports are not consistent with each other, so folders are never mixed. `file_names` maps
    table names to file name overrides. Every table is fully scanned, because a file with a valid footer may still
    be corrupt.
    """
    failures = []
    for folder in folders:
        paths, loaded = {}, {}
        try:
            for table in tables:
                paths[table.name] = locate_table(
                    spark, folder, table, (file_names or {}).get(table.name)
                )
            for table in tables:
                loaded[table.name] = read_table(
                    spark, folder, table, (file_names or {}).get(table.name)
                )
                if not paths[table.name].endswith(_DECODED_EXTENSIONS):
                    loaded[table.name].write.format("noop").mode("append").save()
        except (OSError, PySparkException, Py4JJavaError) as error:
            logger.warning("Passing over %s: %s", folder, error)
            failures.append(f"{table.name} is absent or unreadable in {folder}")
        else:
            return LoadedFolder(folder, loaded)
    raise MissingTableError(f"No folder holds all input tables: {'; '.join(failures)}")
