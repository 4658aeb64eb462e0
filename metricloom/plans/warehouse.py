"""Load the app's event logs into catalog tables and run ad hoc SQL against them."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom import defaults
from metricloom.functions.dates import DateRange
from metricloom.operators.groups import union_all
from metricloom.sources.catalog import DatePartitionedTable, validate_write_mode
from metricloom.sources.deliveries import filter_by_load_time
from metricloom.sources.sinks import write_concurrently
from metricloom.sources.storage import materialize, resolve_output_folder
from metricloom.sources.tables import (
    SCHEMAS,
    query_tables,
    read_log_with_load_date,
    read_event_log,
)

_LOG_TABLES = ("feed_actions", "message_actions")

# Table property for the watermark: the table contains every log row loaded before this timestamp.
_WATERMARK_PROPERTY = "metricloom.complete_before"

USER_CTR_STATEMENT = """
SELECT user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
    try_divide(likes, views) AS ctr
FROM feed_actions
WHERE time >= CAST(:start_date AS DATE) AND time < date_add(:end_date, 1)
GROUP BY user_id"""

_AA_PERIOD_PARAMS = MappingProxyType(
    {
        "start_date": str(defaults.AA_PERIOD.first),
        "end_date": str(defaults.AA_PERIOD.last),
    }
)


def sql_extract(
    spark: SparkSession,
    source: str,
    *,
    sql: str = USER_CTR_STATEMENT,
    values: Mapping[str, str] = _AA_PERIOD_PARAMS,
) -> DataFrame:
    """Run an SQL statement against a source's tables, binding `values` to its `:name` parameters.

    Table names are unqualified, so one statement works for any database or folder. The default
    returns each user's likes, views and CTR between two dates, the basis of the app's analyses. On
    tables written by `event_log_load`, filtering on `event_date` enables partition pruning.
    """
    return query_tables(spark, source, sql, values)


def event_log_load(
    spark: SparkSession,
    source: str,
    *,
    database: str | None = None,
    tables: tuple[str, str] = _LOG_TABLES,
    mode: str = "append",
    dates: tuple[date, ...] = (),
    first_load_before: date = defaults.DAILY_LOAD_START_DATE,
) -> DataFrame:
    """Load the feed and messenger logs into `tables` partitioned by event date; return a summary.

    `append` inserts missing rows, writing late-arriving ones to their earlier partitions; a new
    table is first backfilled with rows loaded before `first_load_before`. `replace` overwrites only
    the given `dates`. Both modes are idempotent and safe to interrupt. If `database` is omitted, a
    new one is created in shared storage.

    Other jobs can use `catalog:<database>` as their source to read only the partitions they need.
    """
    validate_write_mode(mode)
    if (mode == "replace") != bool(dates):
        raise ValueError("name dates if, and only if, the mode is to replace them")
    database = _ensure_database(spark, database)

    def load_log(log_name: str, table_name: str) -> DataFrame:
        table = DatePartitionedTable(
            spark, f"{database}.{table_name}", SCHEMAS[log_name], sort_by=["time"]
        )
        if mode == "replace":
            _replace_date_partitions(
                table,
                read_event_log(
                    spark, source, log_name, DateRange(min(dates), max(dates))
                ),
                dates,
            )
        else:
            _append_incremental(
                table,
                read_log_with_load_date(spark, source, log_name),
                first_load_before,
            )
        return _summarise_stored_log(table.read(), log_name)

    load_tasks = (
        partial(load_log, log_name, table_name)
        for log_name, table_name in zip(_LOG_TABLES, tables, strict=True)
    )
    return union_all(write_concurrently(spark, *load_tasks))


def _ensure_database(spark: SparkSession, database: str | None) -> str:
    name = database or f"event_logs_{uuid.uuid4().hex}"
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    params = {"name": name}
    if database is None:
        statement += " LOCATION :folder"
        params["folder"] = resolve_output_folder(spark, None, "event_log_load")
    spark.sql(statement, params)
    return name


def _append_incremental(
    table: DatePartitionedTable, log_df: DataFrame, first_load_before: date
) -> None:
    """Append new rows, diffing against the table to handle timestamp ties and partial loads."""
    if watermark := table.noted(_WATERMARK_PROPERTY):
        since = datetime.fromisoformat(watermark)
    else:
        since = first_load_before
        history_df, existing_df = (
            filter_by_load_time(df, None, since) for df in (log_df, table.read())
        )
        _append_missing_rows(
            table, history_df, None if existing_df.isEmpty() else existing_df
        )

    recent_df = materialize(filter_by_load_time(log_df, since))
    days = [day for (day,) in recent_df.select("event_date").distinct().collect()]
    _append_missing_rows(
        table,
        recent_df,
        filter_by_load_time(table.read(), since).filter(_event_date_in(days)),
    )


def _append_missing_rows(
    table: DatePartitionedTable, rows: DataFrame, existing_df: DataFrame | None
) -> None:
    if max_loaded_at := rows.agg(F.max("loaded_at")).first()[0]:
        table.append(
            rows
            if existing_df is None
            else rows.exceptAll(existing_df.select(*rows.columns))
        )
        table.note(_WATERMARK_PROPERTY, max_loaded_at.isoformat())


def _replace_date_partitions(
    table: DatePartitionedTable, log_df: DataFrame, dates: tuple[date, ...]
) -> None:
    """Overwrite `dates`, clearing the watermark meanwhile so an append can repair a failed run."""
    rows = materialize(log_df.filter(_event_date_in(dates)))
    watermark = table.noted(_WATERMARK_PROPERTY)
    table.note(_WATERMARK_PROPERTY, "")
    table.replace(rows, dates)
    table.note(_WATERMARK_PROPERTY, watermark)


def _event_date_in(days: Iterable[date]) -> Column:
    return F.col("event_date").isin(list(days))


def _summarise_stored_log(stored_df: DataFrame, log_name: str) -> DataFrame:
    return stored_df.groupBy(F.lit(log_name).alias("log_name"), "event_date").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.to_date("loaded_at") > F.col("event_date")).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
