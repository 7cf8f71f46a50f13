"""Versioned tables for mutable data: registries, current state and recomputed daily partitions."""

import json
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetsentry.functions.json_values import JSON_OPTIONS
from fleetsentry.operators.lineage import cached
from fleetsentry.session import PRUNABLE_TIMESTAMPS_CONF, default_settings
from fleetsentry.sources.appends import NULL_PARTITION
from fleetsentry.sources.storage import OwnedPaths

# Predicate on a partition's string value, which is None for the null partition.
PartitionFilter = Callable[[str | None], bool]

# Number of its own recent versions that a long-running writer retains for in-flight readers.
_RETAINED_VERSIONS = 10


class SnapshotTable:
    """A copy-on-write table that commits each new version directory with a small manifest file.

    Nothing is overwritten, so an interrupted write leaves the previous version readable. The
    manifest lists each partition's directory, and a write rewrites only the affected partitions.
    Partition values must be dates or numbers. Only one writer is supported at a time, and it never
    deletes files written by other runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._format = {
            "format": file_format,
            **(JSON_OPTIONS if file_format == "json" else {}),
        }
        self._storage = OwnedPaths(spark)
        self._recent_paths: deque[set[str]] = deque(maxlen=_RETAINED_VERSIONS)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._pointer()["number"] > 0

    def last_load(self) -> str | None:
        """Return the latest commit's `load` ID, which streams use to detect a replayed batch."""
        return self._pointer()["load"]

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read the current version, optionally pruned to partitions matching `partition_filter`."""
        manifest = self._pointer()
        if not manifest["number"]:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        schema = StructType.fromJson(manifest["schema"])
        data_paths = [
            f"{self.path}/{folder}"
            for folder in manifest["folders"]
            if partition_filter is None
            or partition_filter(_parse_partition_value(folder))
        ]
        if not data_paths:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.load(
            data_paths, schema=schema, basePath=self.path, **self._format
        )
        return df.select(schema.names)

    def replace(
        self,
        rows: DataFrame,
        clear: PartitionFilter | None = None,
        load: str | None = None,
    ) -> None:
        """Atomically replace the partitions present in `rows` and drop any others matching `clear`.

        An unpartitioned table is replaced entirely.
        """
        previous_manifest = self._pointer()
        version = previous_manifest["number"] + 1
        new_folders = self._write(
            rows, f"version={version:010d}-{uuid.uuid4().hex[:12]}"
        )
        rewritten_values = {_parse_partition_value(folder) for folder in new_folders}
        unchanged_folders = [
            folder
            for folder in previous_manifest["folders"]
            if (value := _parse_partition_value(folder)) not in rewritten_values
            and not (clear and clear(value))
        ]
        folders = sorted(unchanged_folders + new_folders)
        manifest = dict(
            number=version, load=load, folders=folders, schema=rows.schema.jsonValue()
        )
        manifest_path = self._storage.claim(
            f"{self.path}/_versions/{version:010d}.json"
        )
        self._storage.create_text(manifest_path, json.dumps(manifest))

        referenced = {*folders, *(folder.partition("/")[0] for folder in folders)}
        self._recent_paths.append(
            {manifest_path, *(f"{self.path}/{name}" for name in referenced)}
        )
        self._storage.remove_owned(keep=set().union(*self._recent_paths))

    def upsert(self, updates_df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert or replace rows, matching on non-null keys. A key must not change partition."""
        if not self.exists():
            self.replace(updates_df)
            return
        with cached(updates_df):
            if not updates_df.count():
                return
            existing_df = self.read(self._partitions_of(updates_df))
            self.replace(
                updates_df.unionByName(
                    existing_df.join(updates_df, list(key_cols), "left_anti")
                )
            )

    def discard_own_history(self) -> None:
        """Immediately delete superseded versions, but only those written by this instance."""
        while len(self._recent_paths) > 1:
            self._recent_paths.popleft()
        self._storage.remove_owned(keep=set().union(*self._recent_paths))

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for the owner to delete."""
        folders_by_version = (
            self._folders_of(version_dir)
            for version_dir in self._storage.names_in(self.path)
        )
        unreferenced = set().union(*folders_by_version) - set(
            self._pointer()["folders"]
        )
        return [f"{self.path}/{folder}" for folder in sorted(unreferenced)]

    def _pointer(self) -> dict:
        manifest_names = self._storage.names_in(f"{self.path}/_versions")
        if not manifest_names:
            return {"number": 0, "load": None, "folders": []}
        return json.loads(
            self._storage.read_text(f"{self.path}/_versions/{manifest_names[-1]}")
        )

    def _write(self, rows: DataFrame, version_dir: str) -> list[str]:
        if self.partition_by:
            rows = rows.hint("rebalance", self.partition_by)
        folder = self._storage.claim(f"{self.path}/{version_dir}")
        # Track ownership per partition so that one still in use does not block cleanup of the rest.
        ownership_context = (
            self._storage.claiming_new(folder) if self.partition_by else nullcontext()
        )
        with ownership_context, default_settings(
            rows.sparkSession, PRUNABLE_TIMESTAMPS_CONF
        ):
            rows.write.save(folder, partitionBy=self.partition_by, **self._format)
        return self._folders_of(version_dir)

    def _folders_of(self, version_dir: str) -> list[str]:
        if not self.partition_by:
            return [version_dir]
        return [
            f"{version_dir}/{name}"
            for name in self._storage.names_in(f"{self.path}/{version_dir}")
        ]

    def _partitions_of(self, rows: DataFrame) -> PartitionFilter | None:
        if not self.partition_by:
            return None
        values = (
            rows.select(rows[self.partition_by].cast("string")).distinct().collect()
        )
        return {row[0] for row in values}.__contains__


def _parse_partition_value(folder: str) -> str | None:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value == NULL_PARTITION else value
