"""Cohort retention, customer lifetime and unit economics, from delivered orders.

A customer's cohort is the month of their first order. Periods are 30-day intervals counted from
the date of that order, not calendar months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import elapsed_days, month_start
from metricloom.functions.ratios import wide
from metricloom.operators.groups import build_sum_aggregates, with_group_minimum
from metricloom.operators.orders import (
    CUSTOMER_KEY,
    PURCHASED_AT,
    has_customer,
    has_status,
)

PERIOD_DAYS = 30

PURCHASE_SCHEMA = (
    f"order_id string, {CUSTOMER_KEY} string, purchased_at timestamp_ntz, sign bigint"
)
LIFETIME_SCHEMA = f"""
    {CUSTOMER_KEY} string, first_purchase timestamp_ntz, last_purchase timestamp_ntz, orders bigint,
    lifetime_days int"""


def _period(order_date: Column, first_order_date: Column) -> Column:
    return F.floor(F.datediff(order_date, first_order_date) / PERIOD_DAYS).cast("int")


def assign_cohorts(orders: DataFrame) -> DataFrame:
    """Assign a `cohort` and `period` to each order with a known customer."""
    order_dates = orders.filter(has_customer()).select(
        "order_id", CUSTOMER_KEY, F.to_date(PURCHASED_AT).alias("order_date")
    )
    first_date = F.col("first_order_date")
    return with_group_minimum(
        order_dates, [CUSTOMER_KEY], "order_date", "first_order_date", row_id="order_id"
    ).withColumns(
        {
            "cohort": month_start(first_date),
            "period": _period(F.col("order_date"), first_date),
        }
    )


def collect_order_dates(condition: Column | bool = True) -> Column:
    """Collect sorted, distinct `dates` of matching orders. The date range bounds the array size."""
    return F.sort_array(
        F.collect_set(F.when(F.lit(condition), F.to_date(PURCHASED_AT)))
    ).alias("dates")


def with_periods(customers: DataFrame) -> DataFrame:
    """Replace each customer's `dates` with their `cohort` and distinct active `periods`."""
    first_date = F.get("dates", 0)
    periods = F.array_distinct(
        F.transform("dates", lambda day: _period(day, first_date))
    )
    return customers.withColumns(
        {"cohort": month_start(first_date), "periods": periods}
    ).drop("dates")


def customer_periods(orders: DataFrame) -> DataFrame:
    """Return the `cohort` and active `periods` of each known customer."""
    return with_periods(
        orders.filter(has_customer()).groupBy(CUSTOMER_KEY).agg(collect_order_dates())
    )


def retention_matrix(customers: DataFrame) -> DataFrame:
    """Compute the number of active `customers` and the `retention` rate per cohort and period.

    Expects `customer_periods` output. Cohort-period cells without orders are omitted.
    """
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        customers.select("cohort", F.explode("periods").alias("period"))
        .groupBy("cohort", "period")
        .agg(F.count("*").alias("customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("customers") / F.col("cohort_size"))
    )


def retention_by_period(orders: DataFrame, last_period: int) -> DataFrame:
    """Count each cohort's active customers in `period_0` through `last_period`, and `later`."""
    period_counts = [
        F.count_if(F.array_contains("periods", period)).alias(f"period_{period}")
        for period in range(last_period + 1)
    ]
    later_count = F.count_if(F.array_max("periods") > last_period).alias("later")
    return customer_periods(orders).groupBy("cohort").agg(*period_counts, later_count)


def summarise_retention(matrix: DataFrame) -> DataFrame:
    """Return one row with the median period 1 retention and the top cohorts in period 3.

    Cohorts with no row for a period are excluded, not counted as 0. The median is also returned as
    the exact fraction `median_top / median_bottom`. Cohorts are monthly, so the arrays stay small.
    """

    def collect_cells(period: int) -> Column:
        cell = F.struct("retention", "cohort", "customers", "cohort_size")
        return F.sort_array(F.collect_list(F.when(F.col("period") == period, cell)))

    cohort_count = F.size("first")
    lower = F.get("first", ((cohort_count - 1) / 2).cast("int"))
    upper = F.get("first", (cohort_count / 2).cast("int"))
    numerator = (
        wide(lower.customers) * upper.cohort_size
        + wide(upper.customers) * lower.cohort_size
    )
    max_retention = F.array_max("third.retention")
    best_cohorts = F.filter(
        "third", lambda cell: cell.retention == max_retention
    ).cohort
    return matrix.agg(
        collect_cells(1).alias("first"), collect_cells(3).alias("third")
    ).select(
        cohort_count.cast("long").alias("period_1_cohorts"),
        ((lower.retention + upper.retention) / 2).alias("median_period_1"),
        max_retention.alias("best_period_3"),
        F.size(best_cohorts).cast("long").alias("tied_cohorts"),
        F.array_min(best_cohorts).alias("best_cohort"),
        numerator.alias("median_top"),
        (2 * wide(lower.cohort_size) * upper.cohort_size).alias("median_bottom"),
    )


def repeat_buyers(orders: DataFrame) -> DataFrame:
    """Return the count and share of `customers` in the `one_order` and `repeat` segments."""
    return (
        orders.filter(has_customer())
        .groupBy(CUSTOMER_KEY)
        .count()
        .agg(
            F.count("*").alias("everyone"),
            F.count_if(F.col("count") == 1).alias("one_order"),
            F.count_if(F.col("count") > 1).alias("repeat"),
        )
        .unpivot("everyone", ["one_order", "repeat"], "segment", "customers")
        .select(
            "segment", "customers", F.try_divide("customers", "everyone").alias("share")
        )
    )


def purchase_changes(orders: DataFrame, existing: DataFrame) -> DataFrame:
    """Diff `orders` against `existing` purchases, with `sign` 1 for inserts and -1 for retractions.

    A purchase is a delivered order with a timestamp and a known customer. An order may qualify,
    stop qualifying or be corrected at any time. Purchases absent from `orders` are unchanged.
    """
    is_purchase = (
        has_status("delivered") & has_customer() & F.col(PURCHASED_AT).isNotNull()
    )
    current = F.when(
        is_purchase, F.struct(CUSTOMER_KEY, F.col(PURCHASED_AT).alias("purchased_at"))
    )
    previous = existing.select(
        "order_id", F.struct(CUSTOMER_KEY, "purchased_at").alias("before")
    )
    changes = F.stack(F.lit(2), "now", F.lit(1), "before", F.lit(-1)).alias(
        "purchase", "sign"
    )
    return (
        orders.select("order_id", current.alias("now"))
        .join(previous, "order_id", "left")
        .filter(~F.col("now").eqNullSafe(F.col("before")))
        .select("order_id", changes)
        .dropna(subset="purchase")
        .select("order_id", "purchase.*", "sign")
    )


def net_purchases(rows: DataFrame) -> DataFrame:
    """Sum `sign` over existing purchases and their changes, dropping those that net to zero."""
    net = rows.groupBy("order_id", CUSTOMER_KEY, "purchased_at").agg(
        *build_sum_aggregates("sign")
    )
    return net.filter(F.col("sign") != 0)


def customer_lifetimes(purchases: DataFrame) -> DataFrame:
    """Compute each customer's first and last purchase, order count and lifetime in whole days."""
    return (
        purchases.groupBy(CUSTOMER_KEY)
        .agg(
            F.min("purchased_at").alias("first_purchase"),
            F.max("purchased_at").alias("last_purchase"),
            F.count("*").alias("orders"),
        )
        .withColumn("lifetime_days", elapsed_days("last_purchase", "first_purchase"))
    )


def monthly_economics(orders: DataFrame) -> DataFrame:
    """Compute monthly GMV, customer counts, revenue per customer (`arppu`) and lifetime value.

    `orders` must include item totals. `order_rows` counts item rows; an order with no items counts
    as one. `ltv` is the month's `arppu` times the mean lifetime of all customers in days, so it is
    an index for comparing months rather than a monetary amount.
    """
    # Rows are aggregated per customer and month, so window partitions have at most one row per month.
    customer_window = Window.partitionBy(CUSTOMER_KEY)
    global_window = Window.partitionBy()
    is_new = has_customer() & (month_start("first_purchase") == F.col("order_month"))
    lifetime = F.when(is_new, elapsed_days("last_purchase", "first_purchase"))
    mean_lifetime = F.try_divide(
        F.sum("lifetimes").over(global_window),
        F.sum("new_customers").over(global_window),
    )
    return (
        orders.groupBy(CUSTOMER_KEY, month_start(PURCHASED_AT).alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.coalesce("item_rows", F.lit(1))).alias("order_rows"),
            F.sum("price").alias("gmv"),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
        .withColumns(
            {
                "first_purchase": F.min("first_purchase").over(customer_window),
                "last_purchase": F.max("last_purchase").over(customer_window),
            }
        )
        .groupBy("order_month")
        .agg(
            *build_sum_aggregates("orders", "order_rows"),
            F.zeroifnull(F.sum("gmv")).cast("double").alias("gmv"),
            F.count(CUSTOMER_KEY).alias("customers"),
            F.count_if(is_new).alias("new_customers"),
            F.sum(lifetime).alias("lifetimes"),
        )
        .withColumn("arppu", F.try_divide("gmv", "customers"))
        .withColumn("mean_lifetime_days", mean_lifetime)
        .withColumn("ltv", F.col("arppu") * F.col("mean_lifetime_days"))
        .drop("lifetimes")
    )
