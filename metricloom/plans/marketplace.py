"""Marketplace jobs: CSV ingestion, cohort retention and unit economics."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom import defaults
from metricloom.operators import cohorts, orders
from metricloom.operators.groups import union_all
from metricloom.operators.profiling import profile_columns
from metricloom.operators.rfm import compute_rfm_segments
from metricloom.sources.exports import load_exports, stage_exports
from metricloom.sources.merged_table import NUM_BUCKETS, UpsertTable, hash_bucket_sql
from metricloom.sources.sinks import write_table, write_tables
from metricloom.sources.storage import resolve_output_folder
from metricloom.sources.tables import read_table

_EXPORT_TABLES = ("shop_customers", "shop_orders", "shop_items")


def shop_tables_load(
    spark: SparkSession,
    source: str,
    *,
    exports: str | None = None,
    multiline: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load the three CSV exports into typed tables and return orders with data quality columns.

    Reads from the `exports` directory; set `multiline` if values contain line breaks. If `exports`
    is omitted, the `source` tables are first staged as CSV. Unparseable timestamps become null and
    their raw values are written to `unreadable_times`. Records with the wrong field count or an
    unparseable amount are written to `rejected_records`, and column profiles to `shop_profile`.
    """
    output = resolve_output_folder(spark, output, "shop_tables_load")
    if exports is None:
        exports = stage_exports(spark, source, _EXPORT_TABLES, f"{output}/shop_exports")
        multiline = True
    validators = {
        "shop_orders": partial(
            orders.with_checked_times, columns=orders.ORDER_TIMESTAMP_COLUMNS
        ),
        "shop_items": partial(
            orders.with_checked_times, columns=orders.ITEM_TIMESTAMP_COLUMNS
        ),
    }
    typed_tables = load_exports(
        spark, exports, _EXPORT_TABLES, output, multiline=multiline, prepare=validators
    )
    customers_df, orders_df, items_df = typed_tables.values()

    invalid_timestamps_df = union_all(
        df.select("order_id", F.inline("unreadable")) for df in (orders_df, items_df)
    )
    profile_df = union_all(
        profile_columns(df.drop("unreadable"), table_name)
        for table_name, df in typed_tables.items()
    )
    write_tables(
        spark, output, unreadable_times=invalid_timestamps_df, shop_profile=profile_df
    )

    customer_lookup_df = customers_df.select(
        "customer_id", F.lit(True).alias("has_customer")
    )
    return orders.with_item_totals(
        orders.with_customer(orders_df, customer_lookup_df), items_df
    ).select(
        *orders_df.drop("unreadable").columns,
        F.size("unreadable").alias("unreadable_times"),
        F.col("has_customer").isNotNull().alias("has_customer"),
        F.zeroifnull("item_rows").alias("item_rows"),
    )


def order_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Assign each delivered order to its customer's cohort and a 30-day period.

    The cohort is the month of the customer's first delivered order, and periods are measured in
    calendar days from that order. Orders with no known customer or purchase time are excluded.
    """
    return cohorts.assign_cohorts(_load_delivered_orders(spark, source))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each monthly cohort ordering in each 30-day period since first purchase.

    A curve that plateaus above zero indicates long-term retention. Only delivered orders are
    counted, and periods with no orders are omitted.
    """
    return cohorts.retention_matrix(
        cohorts.customer_periods(_load_delivered_orders(spark, source))
    )


def retention_pivot(
    spark: SparkSession, source: str, *, last_period: int = 12
) -> DataFrame:
    """Pivot retention for a heatmap, with one row per cohort and one column per period.

    Values are customer counts, so `period_0` is the cohort size. `later` covers all periods after
    `last_period`.
    """
    return cohorts.retention_by_period(
        _load_delivered_orders(spark, source), last_period
    )


def retention_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the median period 1 retention and the cohort with the highest period 3 retention.

    Cohorts with no orders in a period are excluded from it, since they may not have reached it yet.
    """
    summary_df = cohorts.summarise_retention(cohort_retention(spark, source))
    return summary_df.drop("median_top", "median_bottom")


def repeat_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shares of one-time and repeat customers across all delivered orders."""
    delivered_df = read_table(spark, source, "shop_orders").filter(
        orders.has_status("delivered")
    )
    customers_df = read_table(spark, source, "shop_customers")
    return cohorts.repeat_buyers(orders.with_customer(delivered_df, customers_df))


def monthly_unit_economics(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly GMV, orders, customers, new customers, ARPPU and lifetime value.

    GMV is the total price of delivered items, excluding freight. `ltv` is ARPPU times the mean
    lifetime in days, so it is an index for comparing months rather than a monetary amount.
    """
    items_df = read_table(spark, source, "shop_items")
    return cohorts.monthly_economics(
        orders.with_item_totals(_load_delivered_orders(spark, source), items_df)
    )


def customer_rfm_segments(
    spark: SparkSession, source: str, *, run_date: date = defaults.SHOP_RUN_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value; higher is better.

    Uses delivered orders placed before `run_date`, excluding freight. `segment` concatenates the
    three scores: `555` marks the best customers and `155` lapsed high-value customers.
    """
    delivered_df = _load_delivered_orders(spark, source, run_date)
    items_df = read_table(spark, source, "shop_items")
    return compute_rfm_segments(
        orders.with_item_totals(delivered_df, items_df), run_date
    )


def customer_lifetime_upsert(
    spark: SparkSession,
    source: str,
    *,
    monthly_loads_from: date = date(2018, 8, 1),
    open_month: date | None = None,
    buckets: int = NUM_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Upsert each customer's first and last purchase into `customer_lifetimes` and return the table.

    The initial load covers purchases before `monthly_loads_from`. Every run then merges new and
    changed orders regardless of purchase date, or only those before `open_month` if it is set. The
    source may be a full snapshot or contain only recent orders. Only the `buckets` with affected
    customers are rewritten. The mean lifetime, including zeros, is written to `mean_lifetime`.
    """
    output = resolve_output_folder(spark, output, "customer_lifetime_upsert")
    path = f"{output}/customer_lifetimes"
    bucket_expr = hash_bucket_sql(orders.CUSTOMER_KEY, buckets)
    purchases_table = UpsertTable(
        spark,
        f"{path}/purchases",
        cohorts.PURCHASE_SCHEMA,
        cohorts.net_purchases,
        bucket_expr,
    )
    lifetimes_table = UpsertTable(
        spark, path, cohorts.LIFETIME_SCHEMA, part=purchases_table.part
    )
    raw_orders_df = read_table(spark, source, "shop_orders")
    customers_df = read_table(spark, source, "shop_customers")

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = orders.with_customer(batch_df, customers_df)
        purchases_table.merge(
            cohorts.purchase_changes(batch_df, purchases_table.read())
        )
        changed_buckets = purchases_table.changed_since(
            lifetimes_table.progress.get("purchases_version", 0)
        )
        lifetimes_df = cohorts.customer_lifetimes(purchases_table.read(changed_buckets))
        lifetimes_table.replace(
            lifetimes_df, changed_buckets, purchases_version=purchases_table.version
        )

    cutoff = open_month and open_month.replace(day=1)
    if lifetimes_table.version == 0:
        upsert_batch(
            orders.filter_by_purchase_time(
                raw_orders_df, before=min(monthly_loads_from, cutoff or date.max)
            )
        )
    upsert_batch(
        orders.filter_by_purchase_time(raw_orders_df, before=cutoff)
        if cutoff
        else orders.with_parsed_timestamps(raw_orders_df)
    )

    mean_lifetime_df = lifetimes_table.read().agg(
        F.count("*").alias("customers"),
        F.avg("lifetime_days").alias("mean_lifetime_days"),
    )
    write_table(mean_lifetime_df, f"{output}/mean_lifetime")
    return lifetimes_table.read()


def _load_delivered_orders(
    spark: SparkSession, source: str, before: date | None = None
) -> DataFrame:
    orders_df = orders.filter_by_purchase_time(
        read_table(spark, source, "shop_orders"), before=before
    )
    customers_df = read_table(spark, source, "shop_customers")
    return orders.with_customer(
        orders_df.filter(orders.has_status("delivered")), customers_df
    )
