"""User activity ETL jobs for the user-day fact tables and the reporting table by dimension."""

from collections.abc import Sequence
from datetime import date
from itertools import batched, filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom import defaults
from metricloom.functions.dates import DateRange
from metricloom.operators import activity
from metricloom.operators.groups import union_all
from metricloom.sources.catalog import DatePartitionedTable, validate_write_mode
from metricloom.sources.deliveries import iter_pending_batches
from metricloom.sources.merged_table import UpsertTable
from metricloom.sources.sinks import replace_partitions, write_table
from metricloom.sources.storage import HadoopFolder, resolve_output_folder
from metricloom.sources.tables import read_log_with_load_date, read_feed, read_messages

_SLICE_KEYS = ("event_date", "dimension", "dimension_value")
_SLICE_COLUMNS = "dimension string, dimension_value string, " + ", ".join(
    f"{counter} bigint" for counter in activity.COUNTERS
)
_USER_DAY_FEED_SCHEMA = """
    event_date date, user_id bigint, os string, gender int, age int, views bigint, likes bigint,
    last_loaded_at timestamp_ntz"""


def daily_slices_etl(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = defaults.RUN_DATE,
    table: str | None = None,
    mode: str = "replace",
    output: str | None = None,
) -> DataFrame:
    """Load yesterday's counters by OS, gender and age into `daily_slices` and return that day's rows.

    Writes to the catalog `table` if given, otherwise to the `daily_slices` folder under `output`,
    creating the target if needed. By default, a rerun overwrites only that day's partition.
    `mode="append"` supports loading a second source, but is not idempotent: reruns double-count.
    """
    validate_write_mode(mode)
    yesterday = DateRange.before(run_date, days=1)
    slices = _build_slices(spark, source, [yesterday.last])
    if table is not None:
        target = DatePartitionedTable(
            spark, table, _SLICE_COLUMNS, sort_by=_SLICE_KEYS[1:]
        )
    else:
        target = _FileBackedSlicesTable(spark, output)
    if mode == "append":
        target.append(slices)
    else:
        target.replace(slices, [yesterday.last])
    return _filter_slices_by_period(target.read(), yesterday)


def daily_slices_backfill(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = DateRange.before(defaults.RUN_DATE),
    days_per_commit: int = 92,
    output: str | None = None,
) -> DataFrame:
    """Backfill the days of `period` missing from `daily_slices` and return the period's rows.

    Days are committed in batches of `days_per_commit`, so an interruption loses at most one batch.
    """
    target = _FileBackedSlicesTable(spark, output)
    logs = union_all(read(spark, source, period) for read in (read_feed, read_messages))
    days = sorted(day for (day,) in logs.select("event_date").distinct().collect())
    for batch_days in batched(filterfalse(target.is_finished, days), days_per_commit):
        target.replace(_build_slices(spark, source, batch_days), batch_days)
    return _filter_slices_by_period(target.read(), period)


def user_day_activity(
    spark: SparkSession, source: str, *, keep_receive_only: bool = True
) -> DataFrame:
    """Aggregate feed and messenger counters by day, user and attributes over the full history.

    This is the fact table behind `daily_slices` and supports additional breakdowns. To avoid double
    counting, a user's received counts go only to that day's row whose attributes sort first.
    """
    feed = read_feed(spark, source)
    messages = read_messages(spark, source)
    return activity.user_day_activity(
        feed, messages, keep_receive_only=keep_receive_only
    )


def user_day_messages(spark: SparkSession, source: str) -> DataFrame:
    """Count outgoing and incoming messages and contacts per day and user.

    `users_sent` counts distinct recipients and `users_received` counts distinct senders.
    Receive-only users are included, so daily sent and received totals match.
    """
    return activity.user_day_messages(read_messages(spark, source))


def user_day_feed_merge(
    spark: SparkSession,
    source: str,
    *,
    daily_loads_from: date = defaults.DAILY_LOAD_START_DATE,
    open_day: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally upsert each user's daily views and likes into `user_day_feed` and return it.

    Rows loaded before `daily_loads_from` form the initial load. After that, each run merges rows
    loaded since the previous run (and before `open_day`, if set), so the job can run at any time.
    Only event dates with new rows are updated, regardless of age. If the log is partitioned by
    `load_date`, only new partitions are read.
    """
    path = f"{resolve_output_folder(spark, output, 'user_day_feed')}/user_day_feed"
    combine = activity.combine_user_day_feed
    table = UpsertTable(spark, path, _USER_DAY_FEED_SCHEMA, combine, part="event_date")
    feed = read_log_with_load_date(spark, source, "feed_actions").drop(
        "post_id", "exp_group", "city"
    )
    if open_day is not None:
        feed = feed.filter(DateRange.before(open_day).has_time("loaded_at"))
    for batch_df, progress in iter_pending_batches(
        feed, table.progress, daily_loads_from, f"{path}/last_rows"
    ):
        table.merge(activity.user_day_feed(batch_df), **progress)
    return table.read()


def distinct_feed_actions(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the feed log and count how many times each action was delivered.

    All other jobs include duplicates; `copies` shows how much they inflate the counts.
    """
    return activity.deduplicate_actions(read_feed(spark, source))


class _FileBackedSlicesTable:
    """A Parquet-backed `daily_slices` table with the `DatePartitionedTable` interface."""

    def __init__(self, spark: SparkSession, output: str | None):
        self._spark = spark
        self._folder = HadoopFolder(
            spark,
            f"{resolve_output_folder(spark, output, 'daily_slices')}/daily_slices",
        )
        self._folder.create()

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(f"event_date date, {_SLICE_COLUMNS}")
        return reader.parquet(self._folder.path)

    def append(self, slices: DataFrame) -> None:
        sorted_df = slices.hint("rebalance", "event_date").sortWithinPartitions(
            *_SLICE_KEYS
        )
        sorted_df.write.parquet(
            self._folder.path, mode="append", partitionBy="event_date"
        )

    def replace(self, slices: DataFrame, days: Sequence[date]) -> None:
        path = self._folder.path
        replace_partitions(slices, path, _SLICE_KEYS[:1], sort_by=_SLICE_KEYS[1:])
        for day in days:
            if self.is_finished(day):
                # A leftover marker means the day now has no rows and was not overwritten, so clear it.
                write_table(
                    slices.drop("event_date").limit(0), f"{path}/event_date={day}"
                )
            self._folder.mark(f"event_date={day}/_SUCCESS")

    def is_finished(self, day: date) -> bool:
        """Check for the `_SUCCESS` marker inside the day's partition, which any overwrite removes."""
        return self._folder.has(f"event_date={day}/_SUCCESS")


def _build_slices(spark: SparkSession, source: str, days: Sequence[date]) -> DataFrame:
    date_range = DateRange(min(days), max(days))
    feed, messages = (
        read(spark, source, date_range).filter(F.col("event_date").isin(*days))
        for read in (read_feed, read_messages)
    )
    return activity.aggregate_by_dimension(activity.user_day_activity(feed, messages))


def _filter_slices_by_period(slices: DataFrame, period: DateRange) -> DataFrame:
    return slices.filter(period.has_date("event_date")).select(
        *_SLICE_KEYS, *activity.COUNTERS
    )
