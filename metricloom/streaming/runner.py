"""Helpers for streaming queries that can be stopped and resumed from a checkpoint."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricloom.sources.merged_table import UpsertTable
from metricloom.sources.tables import SCHEMAS

# Per-user state outgrows the heap. RocksDB keeps it on disk, and with changelog checkpointing
# each batch uploads only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Results are written as they change, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_STREAM_START_LOCK = Lock()

# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 64 << 30


def read_log_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a log's Parquet files from `folder`, reading up to about `batch_bytes` per trigger."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(folder)


def aggregate_users_and_totals(
    df: DataFrame, group_by: Sequence[str], *totals: Column
) -> DataFrame:
    """Compute exact distinct users and running `totals` per group in one update-mode aggregation.

    Each batch emits one row per updated user, with `new_users` set to 1 if the user is new to the
    group, and one row with the group's totals. The sink must sum `new_users` and take the maximum
    of each total. Unlike `dropDuplicates`, this pre-aggregates a very active user's rows before
    the shuffle.
    """
    # Batch timestamps are only compared for equality, so a clock moving backwards is harmless.
    is_first_batch = F.min("batch_stamp") == F.max("batch_stamp")
    return (
        df.withColumn("batch_stamp", F.current_timestamp())
        .withColumn("user_id", F.explode(F.array("user_id", F.lit(None))))
        .groupBy(*group_by, "user_id")
        .agg(
            (F.col("user_id").isNotNull() & is_first_batch)
            .cast("long")
            .alias("new_users"),
            *totals
        )
    )


def merge_batch(table: UpsertTable, batch_df: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into `table` exactly once.

    A retried batch that was already merged must still be computed so that Spark commits its state.
    """
    if batch_id > table.progress.get("batch_id", -1):
        table.merge(batch_df, batch_id=batch_id)
    else:
        batch_df.write.format("noop").mode("append").save()


def start_stream(
    df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query triggered every `interval` (e.g. `1 minute`), or with `availableNow` if None.

    `spark.sql.shuffle.partitions` fixes the number of state stores when the query first starts.
    """

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        """Re-enable AQE, which stateful queries disable, so the sink avoids writing small files."""
        with _override_spark_conf(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(batch_df, batch_id)

    spark = df.sparkSession
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = _STATE_SETTINGS | {"spark.sql.shuffle.partitions": parallelism}
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    # A query copies the session config at startup, so the overrides are only needed until then.
    with _STREAM_START_LOCK:
        overrides = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        with _override_spark_conf(spark, overrides):
            return (
                writer.foreachBatch(process_batch_with_aqe).trigger(**trigger).start()
            )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
