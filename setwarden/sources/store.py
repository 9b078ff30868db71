"""A versioned output directory with atomic commits across multiple tables.

    <root>/data/<version>-<attempt>/<table>/   plain Parquet or JSON data files
    <root>/versions/<version>.json             manifest listing each table's folders

Spark writes new data files to a unique staging folder, and a small manifest then publishes them.
Readers only follow published versions, so they never see a partial write. Files are never
overwritten or deleted, so earlier versions stay readable.

A store supports one writer at a time. Conflict detection is only guaranteed on file systems where
a rename never overwrites, such as HDFS. On local disks and S3, two concurrent commits can both
succeed and one version is then lost, so the scheduler must prevent concurrent writers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from setwarden.plans.checkpoints import new_shared_path
from setwarden.sources.tables import escape_glob

_PARTITION_COLUMN = "period"
# Use small row groups and pages so that predicate pushdown on a sorted column skips most rows.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": str(32 * 1024**2),
    "parquet.page.row.count.limit": "1000",
}


class ConcurrentWriteError(RuntimeError):
    """Another writer published the same version first."""


@dataclass(frozen=True)
class TableWrite:
    """The rows to write to a table, and a predicate selecting the existing folders to retain.

    `period` is an integer partition expression, such as days since the Unix epoch. Each file is
    sorted by `sort_by`, which enables data skipping on those columns.
    """

    rows: DataFrame
    keeps: Callable[[str], bool]
    partition_by: str | None = None
    period: Column | None = None
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"


def replace(df: DataFrame, **write_options: Any) -> TableWrite:
    """Overwrite the table with `df`. `write_options` sets the other `TableWrite` fields."""
    return TableWrite(df, lambda folder: False, **write_options)


def append(df: DataFrame, **write_options: Any) -> TableWrite:
    """Append `df` to the table."""
    return TableWrite(df, lambda folder: True, **write_options)


def replace_periods(
    df: DataFrame, periods: Collection[int], **write_options: Any
) -> TableWrite:
    """Overwrite the partitions in `periods` with `df`, leaving other partitions unchanged."""
    return TableWrite(
        df,
        lambda folder: _parse_partition_value(folder) not in periods,
        **write_options,
    )


# Maps each table name to a write, a DataFrame (shorthand for `replace`), or None to drop the table.
TableChanges = Mapping[str, TableWrite | DataFrame | None]


@dataclass(frozen=True)
class StoreVersion:
    """A snapshot of a store. Version 0 is empty. `note` holds the writer's progress metadata."""

    store: Store
    number: int = 0
    tables: Mapping[str, dict] = field(default_factory=dict)
    note: Mapping[str, Any] = field(default_factory=dict)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to the store root."""
        return self.tables[name]["folders"] if name in self.tables else []

    def periods(self, name: str) -> set[int]:
        """Return the non-empty partitions of a table that is partitioned by period."""
        return set(map(_parse_partition_value, self.folders(name)))

    def read(self, name: str, periods: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions in `periods`."""
        if name not in self.tables:
            raise LookupError(
                f"version {self.number} of {self.store.root} has no table {name}"
            )
        spark = self.store.spark
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        folders = [
            f
            for f in metadata["folders"]
            if periods is None or _parse_partition_value(f) in periods
        ]
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        paths = [escape_glob(f"{self.store.root}/{folder}") for folder in folders]
        df = spark.read.load(paths, format=metadata["format"], schema=schema)
        if metadata["partition_by"]:
            # Spark moves the partition column to the end and reads empty partition values as null.
            df = df.fillna("", subset=metadata["partition_by"]).select(*schema.names)
        return df

    def commit(self, changes: TableChanges, **note: Any) -> StoreVersion:
        """Write the changes and publish them as the next version."""
        return self.stage(changes).publish(**note)

    def stage(self, changes: TableChanges) -> StoreVersion:
        """Write the next version's tables in parallel without publishing them."""
        attempt_dir = f"data/{self.number + 1:08d}-{uuid.uuid4().hex[:12]}"
        writes = {
            name: replace(change) if isinstance(change, DataFrame) else change
            for name, change in changes.items()
            if change is not None
        }
        tables = {
            name: metadata
            for name, metadata in self.tables.items()
            if name not in changes
        }
        with ThreadPoolExecutor() as pool:
            futures = {}
            for name, write in writes.items():
                write_in_job_group = inheritable_thread_target(self.store.spark)(
                    self._write
                )
                futures[name] = pool.submit(
                    write_in_job_group, name, write, attempt_dir
                )
        tables.update({name: future.result() for name, future in futures.items()})
        return StoreVersion(self.store, self.number + 1, tables, self.note)

    def publish(self, **note: Any) -> StoreVersion:
        """Make this staged version visible to readers, merging `note` into its metadata."""
        version = StoreVersion(
            self.store, self.number, self.tables, {**self.note, **note}
        )
        self.store.record(version)
        return version

    def _write(self, name: str, write: TableWrite, attempt_dir: str) -> dict:
        folder = f"{attempt_dir}/{name}"
        path = f"{self.store.root}/{folder}"
        df = write.rows
        partition_by = write.partition_by
        options = {}
        if write.period is not None:
            df = df.withColumn(_PARTITION_COLUMN, write.period)
            partition_by = _PARTITION_COLUMN
            df = df.hint("rebalance", _PARTITION_COLUMN)
        if write.sort_by:
            df = df.sortWithinPartitions(*filter(None, [partition_by, *write.sort_by]))
            options = _DATA_SKIPPING_OPTIONS
        df.write.save(path, write.file_format, partitionBy=partition_by, **options)
        new_folders = [folder]
        if write.period is not None:
            new_folders = [
                f"{folder}/{partition}"
                for partition in self.store.list_names(
                    f"{folder}/{_PARTITION_COLUMN}=*"
                )
            ]
        return {
            "format": write.file_format,
            "partition_by": write.partition_by,
            "schema": write.rows.schema.jsonValue(),
            "folders": [*filter(write.keeps, self.folders(name)), *new_folders],
        }


class Store:
    """A versioned table store at `root`, on any file system that Spark can write to.

    If `root` is omitted, a new store is created in the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_shared_path(spark, "output")).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def latest(self) -> StoreVersion:
        """Return the latest published version."""
        manifests = self._glob("versions/*.json")
        if not manifests:
            return StoreVersion(self)
        latest_name = manifests[len(manifests) - 1].getPath().getName()
        return self.version(int(latest_name.removesuffix(".json")))

    def version(self, number: int) -> StoreVersion:
        """Load a published version by number."""
        stream = self._files.open(self._version_path(number))
        try:
            manifest = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        return StoreVersion(self, number, manifest["tables"], manifest["note"])

    def commit(self, changes: TableChanges, **note: Any) -> StoreVersion:
        """Write the changes and publish them on top of the latest version."""
        return self.latest().commit(changes, **note)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table with `df`, commit, and read the table back."""
        return self.commit({name: df}).read(name)

    def record(self, staged_version: StoreVersion) -> None:
        """Publish a version atomically by writing its manifest to a temp file and renaming it."""
        temp_path = self._path(f"versions/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(
                json.dumps(
                    {"note": staged_version.note, "tables": staged_version.tables}
                ).encode()
            )
        finally:
            stream.close()
        manifest_path = self._version_path(staged_version.number)
        if self._files.exists(manifest_path) or not self._files.rename(
            temp_path, manifest_path
        ):
            raise ConcurrentWriteError(
                f"version {staged_version.number} of {self.root} already exists"
            )

    def list_names(self, pattern: str) -> list[str]:
        """List the names of the files and folders under the root that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def _glob(self, pattern: str) -> Any:
        return self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.root)}/{pattern}")
        )

    def _version_path(self, number: int) -> Any:
        return self._path(f"versions/{number:08d}.json")

    def _path(self, relative_path: str) -> Any:
        return self._hadoop_path(f"{self.root}/{relative_path}")


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
