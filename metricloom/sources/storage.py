"""Shared storage for intermediate results and default outputs."""

import json
import re
import tempfile
import uuid
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="metricloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return `output` if given, otherwise a unique path for this run in shared storage."""
    return (
        output or f"{get_shared_root(spark)}/metricloom/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


class HadoopFolder:
    """A folder on any Hadoop file system, used for marker files that track a job's progress."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(f"{self.path}/{name}"))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with `prefix`, with the prefix removed."""
        entries = self._files.globStatus(self._new_path(f"{self.path}/{prefix}*")) or []
        return sorted(
            entry.getPath().getName().removeprefix(prefix) for entry in entries
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._new_path(f"{self.path}/{name}")).close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(f"{self.path}/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a small file atomically. The file must not already exist."""
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._new_path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name):
            raise FileExistsError(f"another writer has created {self.path}/{name}")
        self._move(temp_path, f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._new_path(self.path))

    def hand_over(self, name: str, target_folder: str) -> None:
        """Move an entry into `target_folder`, so that readers never see it partially written."""
        self._move(f"{self.path}/{name}", f"{target_folder}/{name}")

    def _move(self, source: str, destination: str) -> None:
        if not self._files.rename(self._new_path(source), self._new_path(destination)):
            raise OSError(f"could not move {source} to {destination}")


class ProgressJournal:
    """A job's progress log, stored as numbered JSON files. The latest holds the current state.

    The latest entry is found by binary search, which avoids listing a long history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopFolder(spark, path)
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        self.length = bisect_left(range(1, upper_bound), True, key=self._lacks)

    def last(self) -> dict | None:
        return (
            json.loads(self._folder.read_text(f"{self.length}.json"))
            if self.length
            else None
        )

    def append(self, entry: dict) -> None:
        self._folder.publish(f"{self.length + 1}.json", json.dumps(entry))
        self.length += 1

    def _lacks(self, entry_number: int) -> bool:
        return not self._folder.has(f"{entry_number}.json")
