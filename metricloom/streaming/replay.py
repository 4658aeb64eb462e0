"""Replay stored rows through a streaming query in their original arrival order."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricloom.functions.dates import ordinal_seconds
from metricloom.sources.sinks import write_concurrently
from metricloom.sources.storage import HadoopFolder
from metricloom.sources.tables import read_table
from metricloom.streaming.runner import read_log_stream

DEFAULT_BATCHES = 3

_PREPARED_MARKER = "_PREPARED"


class StreamReplayer:
    """Move tables to inbox folders in batches (waves), running the query to completion after each.

    The query therefore stops and resumes from its checkpoint for every wave. Pending waves stay in
    a staging folder, so an interrupted replay resumes with the undelivered ones and a rerun
    delivers no duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[str]):
        self._waiting = {
            table: HadoopFolder(spark, f"{folder}/waiting/{table}") for table in tables
        }
        self._inboxes = {
            table: HadoopFolder(spark, f"{folder}/inbox/{table}") for table in tables
        }
        for inbox in self._inboxes.values():
            inbox.create()

    def inbox(self, table: str) -> str:
        return self._inboxes[table].path

    def prepare(
        self,
        table: str,
        df: DataFrame,
        arrival_order: Column,
        num_waves: int,
        writer: Callable[[DataFrame, str], None],
    ) -> None:
        """Stage `df` in equal-width `arrival_order` buckets. `writer` must partition by `wave`."""
        staging = self._waiting[table]
        if not staging.has(_PREPARED_MARKER):
            lower, upper = df.agg(
                F.min(arrival_order), F.max(arrival_order) + 1
            ).first()
            wave = F.width_bucket(
                arrival_order, F.lit(lower or 0), F.lit(upper or 0), num_waves
            )
            writer(df.withColumn("wave", wave), staging.path)
            staging.mark(_PREPARED_MARKER)

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        waves = {
            wave
            for staging in self._waiting.values()
            for wave in staging.names("wave=")
        }
        for wave in sorted(waves, key=int):
            for table, staging in self._waiting.items():
                if staging.has(f"wave={wave}"):
                    staging.hand_over(f"wave={wave}", self.inbox(table))
            start_query().awaitTermination()
        if not waves:
            start_query().awaitTermination()


def replay_logs(
    spark: SparkSession,
    source: str,
    columns: Mapping[str, Sequence[str]],
    folder: str,
    num_batches: int,
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Replay each log's `columns` in `loaded_at` order, passing `start_query` a stream per log."""
    replayer = StreamReplayer(spark, folder, list(columns))

    def write_waves(df: DataFrame, path: str) -> None:
        df.write.parquet(path, mode="overwrite", partitionBy="wave")

    def stage_table(table: str) -> None:
        df = read_table(spark, source, table).select("loaded_at", *columns[table])
        replayer.prepare(
            table, df, ordinal_seconds("loaded_at"), num_batches, write_waves
        )

    write_concurrently(spark, *(partial(stage_table, table) for table in columns))
    streams = [
        read_log_stream(spark, replayer.inbox(table), table) for table in columns
    ]
    replayer.run(partial(start_query, *streams))
