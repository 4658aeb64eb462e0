"""A merge-on-read Parquet table whose upsert cost scales with the incoming rows."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.sources.storage import HadoopFolder, ProgressJournal

# Default number of buckets for a table that is hash-partitioned by its key.
NUM_BUCKETS = 16

# A partition with more folders than this is compacted into one.
MAX_FOLDERS = 16


def hash_bucket_sql(key: str, buckets: int) -> str:
    """Return a `part` expression that hashes the values of `key` evenly into buckets."""
    return f"pmod(xxhash64({key}), {buckets})"


class UpsertTable:
    """A plain Parquet table with upserts that are safe to interrupt and retry.

    The table is partitioned by `part`, an SQL expression over its key such as a date or
    `hash_bucket_sql`, which is fixed by the first write. A merge writes only the incoming rows to a
    new folder under `<path>/data`, then commits a manifest listing the folders of every partition,
    so merges are atomic for readers. The manifest also stores the job's `progress`, which tracks
    what has been merged. Concurrent writers are not supported.

    `combine` must reduce any set of rows, including its own output, to one row per key. It is
    applied to each batch on merge, and on read to partitions with multiple folders. Only partition
    names are ever listed, and their count is bounded by the number of dates or buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
        part: str | None = None,
    ):
        self._spark = spark
        self._data = HadoopFolder(spark, f"{path}/data")
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._manifests = ProgressJournal(spark, f"{path}/manifests")
        manifest = self._manifests.last() or {"part": part, "parts": {}, "progress": {}}
        self.part = manifest["part"]
        self.progress = manifest["progress"]
        self._parts = manifest["parts"]

    @property
    def version(self) -> int:
        return self._manifests.length

    def read(self, parts: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, returning one row per key."""
        compacted_folders, uncompacted_folders = [], []
        for name in self._parts if parts is None else set(map(str, parts)):
            folders = self._folders_of(name)
            (uncompacted_folders if len(folders) > 1 else compacted_folders).extend(
                folders
            )
        if not uncompacted_folders:
            return self._scan(compacted_folders)
        combined_df = self._combine(self._scan(uncompacted_folders)).to(self._schema)
        return (
            self._scan(compacted_folders).union(combined_df)
            if compacted_folders
            else combined_df
        )

    def changed_since(self, version: int) -> list[str]:
        """Return the partitions that were written or truncated after `version`."""
        return [
            name for name, entry in self._parts.items() if entry["version"] > version
        ]

    def merge(self, rows: DataFrame, **progress: object) -> None:
        """Upsert `rows` and record `progress` in the same commit."""
        new_folders = self._write(self._combine(rows))
        changed_parts = {
            name: [*self._folders_of(name), folder]
            for name, folder in new_folders.items()
        }
        self._publish(changed_parts, progress)
        if parts_to_compact := [
            name
            for name, folders in changed_parts.items()
            if len(folders) > MAX_FOLDERS
        ]:
            self.replace(self.read(parts_to_compact), parts_to_compact)

    def replace(
        self, rows: DataFrame, parts: Iterable[str] | None = None, **progress: object
    ) -> None:
        """Overwrite the whole table, or the given partitions, with `rows`."""
        truncated_parts = {
            name: [] for name in (self._parts if parts is None else parts)
        }
        self._publish(
            truncated_parts
            | {name: [folder] for name, folder in self._write(rows).items()},
            progress,
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by rewrites or failed writes. They can be deleted between runs."""
        referenced_folders = {
            folder for name in self._parts for folder in self._folders_of(name)
        }
        all_folders = (
            folder
            for write_id in self._data.names()
            for folder in self._found(write_id).values()
        )
        return [
            f"{self._data.path}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _folders_of(self, part: str) -> list[str]:
        return self._parts[part]["folders"] if part in self._parts else []

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self._data.path}/{folder}" for folder in folders))

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows without committing them and return the folder of each non-empty partition."""
        write_id = f"{self.version + 1}-{uuid.uuid4().hex}"
        rows = rows.to(self._schema).withColumn("part", F.expr(self.part or "'all'"))
        rows = rows.hint("rebalance", "part") if self.part else rows
        rows.write.parquet(f"{self._data.path}/{write_id}", partitionBy="part")
        return self._found(write_id)

    def _found(self, write_id: str) -> dict[str, str]:
        names = HadoopFolder(self._spark, f"{self._data.path}/{write_id}").names(
            "part="
        )
        return {name: f"{write_id}/part={name}" for name in names}

    def _publish(
        self, changed_parts: dict[str, list[str]], progress: dict[str, object]
    ) -> None:
        entries = {
            name: {"version": self.version + 1, "folders": folders}
            for name, folders in changed_parts.items()
        }
        parts = self._parts | entries
        progress = self.progress | progress
        self._manifests.append(
            {"part": self.part, "parts": parts, "progress": progress}
        )
        self._parts, self.progress = parts, progress
