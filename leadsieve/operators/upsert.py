"""A merge-on-read Parquet table whose upsert cost is proportional to the size of the changes.

Late updates are spread across a large table, so rewriting the affected files would rewrite all of it for each batch.
A merge therefore writes only its own rows, and reads apply them to the latest full snapshot. Once the pending changes
reach a set fraction of the snapshot's size, they are compacted into a new snapshot.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadsieve.operators.joins import split_by_key_bitmap
from leadsieve.sources.filesystem import join_path
from leadsieve.sources.sizes import estimate_source_bytes
from leadsieve.sources.versions import (
    list_complete_versions,
    read_versions,
    write_version,
)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with an integer `key` and atomic merges.

    `combine` reduces each key's existing and new rows to its current rows. It must give the same result whether applied
    all at once or incrementally. Compaction runs when pending changes reach `snapshot_share` of the snapshot's size.
    """

    spark: SparkSession
    location: str
    schema: str
    key: str
    combine: Callable[[DataFrame], DataFrame]
    snapshot_share: float = 0.5

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(list_complete_versions(self.spark, self._snapshots))

    def create(self, df: DataFrame, version: int = 0) -> None:
        """Write already combined rows as the initial snapshot. Does nothing if the table exists."""
        if not self.exists():
            write_version(df, self._snapshots, version)

    def merge(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert the changes using `combine`, creating the table if needed.

        A `version` at or below the latest committed one is skipped, so a stream can pass its batch ID to make retries
        idempotent.
        """
        committed_versions = [
            *list_complete_versions(self.spark, self._snapshots),
            *list_complete_versions(self.spark, self._changes),
        ]
        if not committed_versions:
            self.create(self.combine(changes_df), version or 0)
            return
        version = max(committed_versions) + 1 if version is None else version
        if version > max(committed_versions):
            write_version(self.combine(changes_df), self._changes, version)
            snapshot_df, pending_df = self._parts()
            if estimate_source_bytes(
                pending_df
            ) >= self.snapshot_share * estimate_source_bytes(snapshot_df):
                write_version(self.read(), self._snapshots, version)

    def read(self) -> DataFrame:
        """Return the current rows. Snapshot rows whose keys have no pending changes are not shuffled."""
        snapshot_df, pending_df = self._parts()
        if not pending_df.inputFiles():
            return snapshot_df
        affected_df, unaffected_df = split_by_key_bitmap(
            snapshot_df, pending_df, self.key
        )
        return unaffected_df.unionByName(
            self.combine(affected_df.unionByName(pending_df))
        )

    @property
    def _snapshots(self) -> str:
        return join_path(self.location, "snapshots")

    @property
    def _changes(self) -> str:
        return join_path(self.location, "changes")

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        """Return the latest snapshot and the changes committed after it."""
        snapshot_versions = list_complete_versions(self.spark, self._snapshots)[-1:]
        pending_versions = [
            version
            for version in list_complete_versions(self.spark, self._changes)
            if version > snapshot_versions[0]
        ]
        return (
            read_versions(self.spark, self._snapshots, self.schema, snapshot_versions),
            read_versions(self.spark, self._changes, self.schema, pending_versions),
        )
