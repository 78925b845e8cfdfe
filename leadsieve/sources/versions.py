"""Numbered version folders for outputs that must stay readable while they are replaced or appended to.

A writer commits a new folder by writing the `_SUCCESS` marker last. Readers ignore folders without the marker, so
they never see partial output from a failed run. Versions are never deleted here; that is left to a retention policy.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadsieve.sources.filesystem import (
    join_path,
    is_complete,
    list_names,
    mark_complete,
)

_VERSION_PATTERN = re.compile(r"version-(\d+)")


def version_path(location: str, version: int) -> str:
    """Return the folder path for a version."""
    return join_path(location, f"version-{version:08d}")


def list_complete_versions(spark: SparkSession, location: str) -> list[int]:
    """Return the numbers of all complete versions in ascending order."""
    all_versions = _list_all_versions(spark, location)
    return [
        version
        for version in all_versions
        if is_complete(spark, version_path(location, version))
    ]


def next_version(spark: SparkSession, location: str) -> int:
    """Return the next unused version number, counting incomplete versions as used."""
    return max(_list_all_versions(spark, location), default=-1) + 1


def write_version(df: DataFrame, location: str, version: int) -> None:
    """Write a DataFrame to a version folder as Parquet, unless that version is already complete."""
    folder = version_path(location, version)
    if not is_complete(df.sparkSession, folder):
        df.write.mode("overwrite").parquet(folder)
        # Spark normally writes this marker itself, but the cluster configuration may disable that.
        mark_complete(df.sparkSession, folder)


def read_versions(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    versions: list[int] | None = None,
) -> DataFrame:
    """Read the given versions, or all complete versions by default."""
    versions = list_complete_versions(spark, location) if versions is None else versions
    return spark.read.schema(schema).parquet(
        *(version_path(location, version) for version in versions)
    )


def _list_all_versions(spark: SparkSession, location: str) -> list[int]:
    matches = (_VERSION_PATTERN.fullmatch(name) for name in list_names(spark, location))
    return sorted(int(match[1]) for match in matches if match)
