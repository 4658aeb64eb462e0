"""Idempotent Parquet writers: a rerun overwrites its output instead of duplicating it."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def write_table(frame: DataFrame, path: str) -> None:
    """Overwrite the table at `path` with `frame`."""
    frame.write.parquet(path, mode="overwrite")


def write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `frame` and read it back, truncating the lineage."""
    write_table(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def get_run_date_path(path: str, as_of: date) -> str:
    """Return the `as_of` partition path of a table partitioned by run date."""
    return f"{path}/as_of={as_of}"


def replace_partitions(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite only the partitions present in `frame`, creating the table if it is missing.

    Rebalancing writes one file per small partition and splits large ones across several tasks.
    """
    (
        frame.hint("rebalance", *partition_by)
        .sortWithinPartitions(*partition_by, *sort_by)
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy=list(partition_by))
    )


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> None:
    """Write independent tables concurrently, each to `<folder>/<name>`."""
    writers = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    write_concurrently(spark, *writers)


def write_concurrently(
    spark: SparkSession, *writers: Callable[[], Result]
) -> list[Result]:
    """Run independent writes concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(writer)) for writer in writers
        ]
        return [future.result() for future in futures]
