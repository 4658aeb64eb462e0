"""Readers and declared schemas for the raw tables.

A `source` is a folder that contains `<table>.parquet` (a file or a folder of files), or
`catalog:<database>` for tables in the session's catalog.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.functions.dates import DateRange
from metricloom.sources.storage import HadoopFolder

CATALOG_PREFIX = "catalog:"

SCHEMAS = {
    "feed_actions": """
        user_id bigint, post_id bigint, action string, time timestamp_ntz, exp_group int,
        age int, gender int, os string, city string, loaded_at timestamp_ntz""",
    "message_actions": """
        user_id bigint, receiver_id bigint, time timestamp_ntz,
        age int, gender int, os string, city string, loaded_at timestamp_ntz""",
    "stud_groups": "id bigint, grp string",
    "stud_groups_add": "student bigint, test_grp string, file_no int",
    "active_studs": "student_id bigint",
    "stud_checks": "student_id bigint, rev decimal(12,2), subject string",
    "peas": "st_id bigint, correct boolean, subject string, attempted_at timestamp_ntz",
    "shop_customers": "customer_id string, customer_unique_id string",
    "shop_orders": """
        order_id string, customer_id string, order_status string, order_purchase_timestamp string,
        order_approved_at string, order_delivered_carrier_date string,
        order_delivered_customer_date string, order_estimated_delivery_date string""",
    "shop_items": """
        order_id string, product_id string, seller_id string, shipping_limit_date string,
        price decimal(12,2), freight_value decimal(12,2)""",
    "domain_lines": "line string",
    "game_sales": """
        name string, platform string, year int, genre string, publisher string,
        na_sales decimal(12,2), eu_sales decimal(12,2), jp_sales decimal(12,2),
        global_sales decimal(12,2)""",
}


def open_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read any table from `source` using its stored schema."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    return spark.read.parquet(f"{source}/{table}.parquet")


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a raw table and conform it to its declared schema."""
    return _read_raw_table(spark, source, table).to(StructType.fromDDL(SCHEMAS[table]))


def read_feed(
    spark: SparkSession, source: str, period: DateRange | None = None
) -> DataFrame:
    """Read the feed log with an `event_date` column, optionally filtered to `period`."""
    return read_event_log(spark, source, "feed_actions", period)


def read_messages(
    spark: SparkSession, source: str, period: DateRange | None = None
) -> DataFrame:
    """Read the messenger log with an `event_date` column, optionally filtered to `period`."""
    return read_event_log(spark, source, "message_actions", period)


def read_event_log(
    spark: SparkSession, source: str, table: str, period: DateRange | None
) -> DataFrame:
    """Read a log for `period`, pruning any partitions on `event_date` (the date of `time`)."""
    events = _read_raw_table(spark, source, table)
    if period is not None:
        events = events.filter(period.has_time("time"))
        if "event_date" in events.columns:
            events = events.filter(period.has_date("event_date"))
    return with_event_date(events.to(StructType.fromDDL(SCHEMAS[table])))


def read_log_with_load_date(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a full log, keeping any `load_date` partition column (the date of `loaded_at`)."""
    events = _read_raw_table(spark, source, table)
    schema = SCHEMAS[table] + (
        ", load_date date" if "load_date" in events.columns else ""
    )
    return with_event_date(events.to(StructType.fromDDL(schema)))


def query_tables(
    spark: SparkSession,
    source: str,
    sql: str,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL, resolving unqualified table names in `source` and `:name` markers from `params`.

    Parameters are bound, never interpolated. The statement runs in an isolated session, so it
    cannot see or change the caller's views or current database.
    """
    session = spark.newSession()
    caller_conf = spark.conf.getAll
    for key, value in caller_conf.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not re.match(
            r"spark\.(?!sql\.catalog\.)", key
        ):
            session.conf.set(key, value)
    if source.startswith(CATALOG_PREFIX):
        session.sql(
            "USE IDENTIFIER(:name)", {"name": source.removeprefix(CATALOG_PREFIX)}
        )
    else:
        _register_folder_views(session, source, set(re.findall(r"\w+", sql.lower())))
    return session.sql(sql, dict(params or {}))


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("time"))


def _read_raw_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a raw table. Folder sources use the declared schema to skip schema inference."""
    if source.startswith(CATALOG_PREFIX):
        return open_table(spark, source, table)
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")


def _register_folder_views(
    session: SparkSession, folder: str, sql_tokens: set[str]
) -> None:
    """Register temp views so that table names in `sql_tokens` resolve only within `folder`."""
    entries = HadoopFolder(session, folder).names()
    tables = [
        entry.removesuffix(".parquet")
        for entry in entries
        if entry.endswith(".parquet")
    ]
    for table in tables:
        if table.lower() in sql_tokens:
            open_table(session, folder, table).createTempView(f"`{table}`")

    # Shadow tables in the default database with dangling views, which fail only when queried.
    catalog_tables = {row.tableName for row in session.sql("SHOW TABLES").collect()}
    for table in (sql_tokens & catalog_tables).difference(map(str.lower, tables)):
        placeholder_view = f"`{table} in the source`"
        session.range(0).createTempView(placeholder_view)
        session.sql(
            f"CREATE TEMPORARY VIEW `{table}` AS SELECT * FROM {placeholder_view}"
        )
        session.sql(f"DROP VIEW {placeholder_view}")
