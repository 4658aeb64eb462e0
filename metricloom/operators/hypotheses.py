"""Order growth hypotheses: fewer cancellations, faster carrier handovers and faster approvals.

The operators segment orders, estimate each hypothesis's uplift in orders, and rank the hypotheses.
Input orders must already include the customer and duration columns.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import timestamp_ntz_literal
from metricloom.functions.ratios import divide_half_even, wide
from metricloom.operators import cohorts
from metricloom.operators.groups import top_k, with_group_minimum
from metricloom.operators.orders import (
    CUSTOMER_KEY,
    PURCHASED_AT,
    has_customer,
    has_status,
)

# Inclusive upper bounds on order uplift for impact scores 1 to 10.
IMPACT_BANDS = (50, 150, 350, 750, 1550, 3150, 6350, 12750, 25550, 51150)

# The team's (confidence, ease) ratings for each hypothesis, on a scale of 1 to 10.
ICE_RATINGS = MappingProxyType(
    {"cancellation": (8, 6), "delivery": (10, 4), "approval": (5, 9)}
)

# Statuses of orders that are paid and not cancelled.
_LIVE_STATUSES = ("delivered", "shipped", "invoiced", "processing")


def build_segment_conditions() -> dict[str, Column]:
    """Return each segment's predicate. Segments overlap, and a null result counts as no match.

    A late delivery is attributed to the carrier handover if the handover time exceeds the delay.
    """
    is_delivered = has_status("delivered")
    is_live = has_status(*_LIVE_STATUSES)
    is_late = is_delivered & (F.col("delay") > 0)
    return {
        "canceled": has_status("canceled"),
        "on_time": is_delivered & (F.col("delay") <= 0),
        "late": is_late,
        "late_handover": is_late & (F.col("delivery_impact") < 0),
        "late_other": is_late & (F.col("delivery_impact") >= 0),
        "late_unknown": is_late & F.col("delivery_impact").isNull(),
        "slow_approval": is_live & (F.col("time_for_approve") >= 1),
        "fast_approval": is_live & (F.col("time_for_approve") < 1),
    }


def explode_segments(orders: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Explode each order into one row per match in `segments`, labelled in the `segment` column."""
    conditions = build_segment_conditions()
    labels = F.array(*(F.when(conditions[segment], segment) for segment in segments))
    return orders.withColumn("segment", F.explode(labels)).dropna(subset="segment")


def compute_segment_sizes(orders: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Count `orders` and distinct non-null `customers` in each non-empty segment."""
    return (
        explode_segments(orders, segments)
        .groupBy("segment")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct(CUSTOMER_KEY).alias("customers"),
        )
    )


def compute_segment_order_frequency(
    orders: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Count `customers` by segment and `order_count`; `conversion_rate` is their segment share."""
    customers = F.col("customers")
    return (
        explode_segments(orders.filter(has_customer()), segments)
        .groupBy("segment", CUSTOMER_KEY)
        .agg(F.count("*").alias("order_count"))
        .groupBy("segment", "order_count")
        .agg(F.count("*").alias("customers"))
        .withColumns(
            {
                "conversion_rate": customers
                / F.sum(customers).over(Window.partitionBy("segment")),
                "orders": F.col("order_count") * customers,
            }
        )
    )


def get_cancelling_customer_orders(orders: DataFrame) -> DataFrame:
    """Return all orders, regardless of status, for customers with at least one cancellation."""
    cancelled_purchase_time = F.when(has_status("canceled"), F.col(PURCHASED_AT))
    customer_orders = orders.filter(has_customer()).withColumn(
        "_cancelled", cancelled_purchase_time
    )
    return (
        with_group_minimum(
            customer_orders,
            [CUSTOMER_KEY],
            "_cancelled",
            "_first_cancelled",
            row_id="order_id",
        )
        .dropna(subset="_first_cancelled")
        .drop("_cancelled", "_first_cancelled")
    )


def get_customers_with_only_cancellations(orders: DataFrame) -> DataFrame:
    """Return customers with only cancelled orders, with the count and last purchase time."""
    return (
        orders.filter(has_customer())
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(has_status("canceled")).alias("cancellations"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
        .filter(F.col("cancellations") == F.col("orders"))
        .drop("orders")
    )


def build_customer_histories(orders: DataFrame, since: date) -> DataFrame:
    """Aggregate orders to one row per known customer for `estimate_hypothesis_uplifts`.

    Each row has total and per-segment order counts from `since` onwards, plus the `cohort` and
    `periods` of the customer's all-time delivered orders. The customer key is dropped.
    """
    conditions = build_segment_conditions()
    is_recent = F.col(PURCHASED_AT) >= timestamp_ntz_literal(since)
    segments = (
        "canceled",
        "late_handover",
        "on_time",
        "slow_approval",
        "fast_approval",
    )
    customers = (
        orders.filter(has_customer())
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.count_if(is_recent).alias("orders"),
            *(
                F.count_if(is_recent & conditions[segment]).alias(segment)
                for segment in segments
            ),
            cohorts.collect_order_dates(has_status("delivered")),
        )
    )
    return cohorts.with_periods(customers).drop(CUSTOMER_KEY)


def estimate_hypothesis_uplifts(customers: DataFrame) -> DataFrame:
    """Return one row with a struct per hypothesis holding its order `uplift` and input counts.

    - `cancellation`: one order is recovered per cancelling customer, and churned customers reorder
      at the cohorts' median first-period retention rate.
    - `delivery`: customers affected by a slow handover reorder at the on-time segment's rate.
    - `approval`: customers with exactly one slow approval reorder at the fast-approval rate.

    Expects the output of `build_customer_histories`, which is read twice only for `cancellation`.
    Spark prunes any hypotheses that are not selected.
    """
    retention = cohorts.summarise_retention(cohorts.retention_matrix(customers))
    has_cancelled = F.col("canceled") > 0
    totals = customers.agg(
        F.count_if(has_cancelled).alias("cancelling_customers"),
        F.count_if(has_cancelled & (F.col("orders") > F.col("canceled"))).alias(
            "with_other_orders"
        ),
        _estimate_repeat_uplift(F.col("late_handover") > 0, "on_time", "on_time").alias(
            "delivery"
        ),
        _estimate_repeat_uplift(
            F.col("slow_approval") == 1, "fast_approval", "fast"
        ).alias("approval"),
    )
    cancelling = F.col("cancelling_customers")
    retained = F.col("with_other_orders")
    rate = F.col("rate")
    uplift_numerator = (
        cancelling * rate.median_bottom + (cancelling - retained) * rate.median_top
    )
    cancellation = F.struct(
        cancelling,
        retained,
        rate.median_period_1.alias("retention"),
        divide_half_even(uplift_numerator, rate.median_bottom).alias("uplift"),
    )
    return totals.withColumn("rate", retention.select(F.struct("*")).scalar()).select(
        cancellation.alias("cancellation"), "delivery", "approval"
    )


def rank_by_ice_score(
    uplifts: DataFrame,
    ratings: Mapping[str, tuple[int, int]] = ICE_RATINGS,
    impact_bands: Sequence[int] = IMPACT_BANDS,
) -> DataFrame:
    """Rank the rated hypotheses from `estimate_hypothesis_uplifts` by impact * confidence * ease.

    An uplift above the highest band gets a null impact and score, and ranks last.
    """
    rating_structs = [
        F.struct(
            F.lit(hypothesis).alias("hypothesis"),
            F.col(f"{hypothesis}.uplift"),
            _assign_band(F.col(f"{hypothesis}.uplift"), impact_bands).alias("impact"),
            F.lit(confidence).alias("confidence"),
            F.lit(ease).alias("ease"),
        )
        for hypothesis, (confidence, ease) in ratings.items()
    ]
    scored_df = uplifts.select(F.inline(F.array(*rating_structs))).withColumn(
        "ice", F.col("impact") * F.col("confidence") * F.col("ease")
    )
    return top_k(scored_df, [F.desc_nulls_last("ice"), "hypothesis"], len(ratings))


def _assign_band(value: Column, upper_bounds: Sequence[int]) -> Column:
    bands = enumerate(sorted(upper_bounds), start=1)
    return F.coalesce(*(F.when(value <= bound, band) for band, bound in bands))


def _estimate_repeat_uplift(
    is_affected: Column, benchmark_segment: str, prefix: str
) -> Column:
    """Estimate uplift as affected customers times repeat orders per benchmark customer."""
    affected_customers = F.count_if(is_affected)
    benchmark_orders = F.zeroifnull(F.sum(benchmark_segment))
    benchmark_customers = F.count_if(F.col(benchmark_segment) > 0)
    uplift_numerator = wide(affected_customers) * (
        benchmark_orders - benchmark_customers
    )
    return F.struct(
        affected_customers.alias("affected_customers"),
        benchmark_orders.alias(f"{prefix}_orders"),
        benchmark_customers.alias(f"{prefix}_customers"),
        divide_half_even(uplift_numerator, benchmark_customers).alias("uplift"),
    )
