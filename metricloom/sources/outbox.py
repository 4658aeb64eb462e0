"""Outboxes that queue messages for a notifier, so a retried job never sends duplicates."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.dates import timestamp_ntz_literal
from metricloom.sources.sinks import replace_partitions, write_table
from metricloom.sources.storage import HadoopFolder, ProgressJournal


class ReportOutbox:
    """Stores one message per report and run date in `<output>/outbox`.

    A long message spans multiple rows, whose bodies must be sent in `part` order.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._path = f"{output}/outbox"
        HadoopFolder(spark, self._path).create()

    def post(self, report: str, as_of: date, message: DataFrame) -> None:
        """Write the `body` of a message or its parts, overwriting that report's `as_of` message."""
        self.post_all(report, message.withColumn("as_of", F.lit(as_of)))

    def post_all(self, report: str, messages: DataFrame) -> None:
        """Write (`as_of`, `body`) rows, preserving messages for other dates and reports."""
        part = (F.col("part") if "part" in messages.columns else F.lit(0)).cast("long")
        rows = messages.select(
            F.lit(report).alias("report"), "as_of", part.alias("part"), "body"
        )
        replace_partitions(rows, self._path, ["report", "as_of"])

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(
            "report string, as_of date, part bigint, body string"
        )
        return reader.parquet(self._path).select("report", "as_of", "part", "body")


class AlertOutbox:
    """Stores a monitor's alerts in one folder per check.

    Each check is named after the last time slot it evaluated. The outbox also tracks the monitor's
    progress.
    """

    _SCHEMA = """
        metric string, ts timestamp_ntz, current_value double, previous_value double,
        low double, up double, deviation_pct double, body string, through string"""
    _CHECK = "through=%Y-%m-%dT%H%M"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._folder.create()
        self._progress = ProgressJournal(spark, f"{path}/_progress")

    @classmethod
    def check_name(cls, last_slot: datetime) -> str:
        return last_slot.strftime(cls._CHECK)

    def post(self, alerts: DataFrame, last_slot: datetime) -> None:
        """Write the alerts for one check, overwriting those from any previous attempt."""
        write_table(alerts, f"{self._folder.path}/{self.check_name(last_slot)}")
        if last_slot > (self.judged_through() or datetime.min):
            self._progress.append({"through": last_slot.isoformat()})

    def judged_through(self) -> datetime | None:
        """Return the last time slot of the latest fully written check."""
        progress = self._progress.last()
        return progress and datetime.fromisoformat(progress["through"])

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(self._SCHEMA)
            .parquet(self._folder.path)
            .drop("through")
        )


class StallOutbox:
    """One message for each time that a log fell silent, in `<output>/stalled_logs`."""

    _SCHEMA = "log_name string, silent_since timestamp_ntz, body string"

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, f"{output}/stalled_logs")
        self._folder.create()

    def post(self, log_name: str, stalled_since: datetime) -> None:
        """Report a stalled log, unless the same stall has already been reported."""
        stall_id = f"{log_name}-{stalled_since:%Y-%m-%dT%H%M%S}"
        if self._folder.has(f"{stall_id}/_SUCCESS"):
            return
        body = f"No rows in {log_name} since {stalled_since:%Y-%m-%d %H:%M}. All alerts are on hold."
        message = self._spark.range(1, numPartitions=1).select(
            F.lit(log_name).alias("log_name"),
            timestamp_ntz_literal(stalled_since).alias("silent_since"),
            F.lit(body).alias("body"),
        )
        write_table(message, f"{self._folder.path}/{stall_id}")

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(self._SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._folder.path)
