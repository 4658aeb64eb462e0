"""Data quality checks on the raw tables. Review these before relying on downstream results."""

from pyspark.sql import DataFrame, SparkSession

from metricloom.operators.groups import union_all
from metricloom.operators.profiling import profile_columns, profile_key
from metricloom.sources.tables import open_table, read_table

# Join or grouping key for each school and marketplace table.
JOIN_KEYS = {
    "stud_groups": "id",
    "stud_groups_add": "student",
    "active_studs": "student_id",
    "stud_checks": "student_id",
    "shop_orders": "customer_id",
    "shop_customers": "customer_unique_id",
    "shop_items": "order_id",
}
PROFILED_TABLES = ("feed_actions", "message_actions", *JOIN_KEYS)


def column_profile(
    spark: SparkSession, source: str, *, tables: tuple[str, ...] = PROFILED_TABLES
) -> DataFrame:
    """Profile the stored data type and null rate of each column.

    Empty or unparseable strings do not count as null. `shop_tables_load` reports unparseable
    timestamps.
    """
    return union_all(
        profile_columns(open_table(spark, source, table), table) for table in tables
    )


def key_uniqueness(spark: SparkSession, source: str) -> DataFrame:
    """Profile join keys for nulls and duplicates, which can cause row loss or fan-out in joins."""
    return union_all(
        profile_key(read_table(spark, source, table), table, key)
        for table, key in JOIN_KEYS.items()
    )
