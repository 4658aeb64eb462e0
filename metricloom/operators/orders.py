"""Parse raw marketplace order exports and enrich them with customers and durations.

Customers are identified by `customer_unique_id`; a new `customer_id` is generated for every order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import elapsed_days, parse_time

CUSTOMER_KEY = "customer_unique_id"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)
ITEM_TIMESTAMP_COLUMNS = ("shipping_limit_date",)


def with_parsed_timestamps(
    export: DataFrame, columns: Sequence[str] = ORDER_TIMESTAMP_COLUMNS
) -> DataFrame:
    """Replace `columns` with their parsed timestamps; unparseable values become null."""
    return export.withColumns({column: parse_time(column) for column in columns})


def with_checked_times(export: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse timestamps, recording each failure's `column_name` and raw `text` in `unreadable`."""
    raw_df = export.withColumn("unreadable", F.struct(*columns))

    def get_parse_error(column: str) -> Column:
        raw_value = F.col("unreadable")[column]
        error = F.struct(F.lit(column).alias("column_name"), raw_value.alias("text"))
        return F.when(F.col(column).isNull() & raw_value.isNotNull(), error)

    return with_parsed_timestamps(raw_df, columns).withColumn(
        "unreadable", F.array_compact(F.array(*map(get_parse_error, columns)))
    )


def filter_by_purchase_time(
    export: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Return orders with a valid purchase time in [`since`, `before`), with all timestamps parsed.

    Valid timestamp strings sort chronologically, so the range filter is applied before parsing
    to allow predicate pushdown and data skipping.
    """
    if since is not None:
        export = export.filter(F.col(PURCHASED_AT) >= since.isoformat())
    if before is not None:
        export = export.filter(F.col(PURCHASED_AT) < before.isoformat())
    return with_parsed_timestamps(export).filter(F.col(PURCHASED_AT).isNotNull())


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join customers; the customer key is null if the record is missing or lacks one."""
    return orders.join(customers, "customer_id", "left")


def has_customer() -> Column:
    return F.col(CUSTOMER_KEY).isNotNull()


def has_status(*statuses: str) -> Column:
    """Check whether the order status exactly matches one of `statuses`, without normalisation."""
    return F.col("order_status").isin(*statuses)


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add `item_rows` and total `price` excluding freight; both are null if there are no items."""
    totals = items.groupBy("order_id").agg(
        F.count("*").alias("item_rows"), F.zeroifnull(F.sum("price")).alias("price")
    )
    return orders.join(totals, "order_id", "left")


def with_durations(orders: DataFrame) -> DataFrame:
    """Add the duration of each fulfilment stage in days (24-hour periods), rounded down.

    `delivery_impact` is the delivery delay minus the carrier handover time.
    """
    return orders.withColumns(
        {
            "delivery_time": elapsed_days(DELIVERED_AT, PURCHASED_AT),
            "delay": elapsed_days(DELIVERED_AT, ESTIMATED_DELIVERY_AT),
            "transfer_time": elapsed_days(SHIPPED_AT, PURCHASED_AT),
            "time_for_approve": elapsed_days(APPROVED_AT, PURCHASED_AT),
        }
    ).withColumn("delivery_impact", F.col("delay") - F.col("transfer_time"))
