"""Order segmentation, uplift estimates and ICE ranking for marketplace repeat-order hypotheses."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.defaults import ORDERS_START_DATE
from metricloom.operators import hypotheses, orders
from metricloom.operators.profiling import count_categories, describe
from metricloom.sources.storage import materialize
from metricloom.sources.tables import read_table

_DELIVERY_DURATIONS = ("delivery_time", "delay", "transfer_time", "delivery_impact")
_DELIVERY_SEGMENTS = ("on_time", "late_handover", "late_other")
_APPROVAL_SEGMENTS = ("slow_approval", "fast_approval")


def order_facts(
    spark: SparkSession, source: str, *, since: date = ORDERS_START_DATE
) -> DataFrame:
    """Return one row per order with its customer, status, total price and stage durations.

    Durations are whole days, rounded down. `delay` is measured from the estimated to the actual
    delivery, and `transfer_time` from purchase to carrier handover.
    """
    items_df = read_table(spark, source, "shop_items")
    return orders.with_item_totals(
        _load_customer_orders(spark, source, since), items_df
    ).select(
        "order_id",
        orders.CUSTOMER_KEY,
        "order_status",
        F.col("price").cast("double"),
        *_DELIVERY_DURATIONS,
        "time_for_approve",
    )


def order_status_counts(
    spark: SparkSession, source: str, *, since: date = ORDERS_START_DATE
) -> DataFrame:
    """Count orders by status, most frequent first.

    Statuses are not normalized, so this also reveals spelling variants that other jobs ignore.
    """
    return count_categories(_orders(spark, source, since), "order_status", "orders")


def cancelling_customer_orders(
    spark: SparkSession, source: str, *, since: date = ORDERS_START_DATE
) -> DataFrame:
    """Return all orders from customers with at least one cancelled order.

    Shows whether customers order again after a cancellation.
    """
    return hypotheses.get_cancelling_customer_orders(
        _load_customer_orders(spark, source, since)
    ).select(
        "order_id",
        orders.CUSTOMER_KEY,
        "order_status",
        F.col(orders.PURCHASED_AT).alias("purchased_at"),
    )


def customers_lost_to_cancellation(
    spark: SparkSession, source: str, *, since: date = ORDERS_START_DATE
) -> DataFrame:
    """Return customers whose orders were all cancelled.

    They showed purchase intent but never received an order, so they are priority win-back targets.
    """
    return hypotheses.get_customers_with_only_cancellations(
        _load_customer_orders(spark, source, since)
    )


def delivery_segments(
    spark: SparkSession, source: str, *, since: date = ORDERS_START_DATE
) -> DataFrame:
    """Count delivered orders by segment: on time, late due to carrier handover, or otherwise late.

    An order is late if it arrives at least a full day after its estimated delivery date. The delay
    is attributed to the handover if the handover time exceeds it. Late orders without a handover
    time are labelled `late_unknown`.
    """
    segments = (*_DELIVERY_SEGMENTS, "late_unknown")
    sizes_df = hypotheses.compute_segment_sizes(
        _load_customer_orders(spark, source, since), segments
    )
    late_orders = F.when(F.col("segment") != "on_time", F.col("orders"))
    return sizes_df.withColumn(
        "share_of_late", late_orders / F.sum(late_orders).over(Window.partitionBy())
    )


def delivery_segment_stats(
    spark: SparkSession, source: str, *, since: date = ORDERS_START_DATE
) -> DataFrame:
    """Compute descriptive statistics of price and delivery durations for on-time and late orders.

    `late` includes all late orders, so it overlaps `late_handover` and `late_other`.
    """
    items_df = read_table(spark, source, "shop_items")
    order_totals_df = orders.with_item_totals(_orders(spark, source, since), items_df)
    segmented_df = hypotheses.explode_segments(
        order_totals_df, (*_DELIVERY_SEGMENTS, "late")
    )
    return describe(segmented_df, ["price", *_DELIVERY_DURATIONS], ["segment"])


def approval_segments(
    spark: SparkSession, source: str, *, since: date = ORDERS_START_DATE
) -> DataFrame:
    """Count active and delivered orders by payment approval time: `fast` (under a day) or `slow`."""
    sizes_df = hypotheses.compute_segment_sizes(
        _load_customer_orders(spark, source, since), _APPROVAL_SEGMENTS
    )
    return sizes_df.withColumn("segment", F.substring_index("segment", "_", 1))


def order_frequency(
    spark: SparkSession, source: str, *, since: date = ORDERS_START_DATE
) -> DataFrame:
    """Count customers by the number of orders they placed in each segment.

    If poor service causes churn, the affected segments will have fewer repeat customers.
    `conversion_rate` is the share of the segment's customers with that order count in the segment.
    """
    segments = ("canceled", *_DELIVERY_SEGMENTS, *_APPROVAL_SEGMENTS)
    return hypotheses.compute_segment_order_frequency(
        _load_customer_orders(spark, source, since), segments
    )


def cancellation_uplift(
    spark: SparkSession, source: str, *, since: date = ORDERS_START_DATE
) -> DataFrame:
    """Estimate the incremental orders from eliminating cancellations.

    Assumes that one order is recovered per customer with a cancellation, and that those with only
    cancelled orders reorder at the median first-period `retention` rate.
    """
    return _estimate_all_uplifts(spark, source, since).select("cancellation.*")


def delivery_uplift(
    spark: SparkSession, source: str, *, since: date = ORDERS_START_DATE
) -> DataFrame:
    """Estimate the incremental orders from eliminating late deliveries caused by slow handovers.

    Assumes that affected customers would reorder at the same rate as those with on-time deliveries.
    """
    return _estimate_repeat_uplifts(spark, source, since).select("delivery.*")


def approval_uplift(
    spark: SparkSession, source: str, *, since: date = ORDERS_START_DATE
) -> DataFrame:
    """Estimate the incremental orders from approving every payment within a day.

    Assumes that customers with exactly one slow approval would reorder at the same rate as those
    with fast approvals.
    """
    return _estimate_repeat_uplifts(spark, source, since).select("approval.*")


def hypothesis_ice_ranking(
    spark: SparkSession,
    source: str,
    *,
    since: date = ORDERS_START_DATE,
    ratings: Mapping[str, tuple[int, int]] = hypotheses.ICE_RATINGS,
    impact_bands: tuple[int, ...] = hypotheses.IMPACT_BANDS,
) -> DataFrame:
    """Estimate the three hypotheses' order uplift and rank them by ICE score.

    `impact_bands` holds the inclusive upper bounds on uplift for impact scores 1, 2 and so on.
    `ratings` maps each hypothesis to its confidence and ease. `ice` is impact * confidence * ease.
    """
    return hypotheses.rank_by_ice_score(
        _estimate_all_uplifts(spark, source, since), ratings, impact_bands
    )


def _estimate_all_uplifts(spark: SparkSession, source: str, since: date) -> DataFrame:
    """Estimate the uplift of all three hypotheses.

    Retention needs the full order history, which is read once and aggregated per customer.
    """
    histories_df = hypotheses.build_customer_histories(
        _load_customer_orders(spark, source, None), since
    )
    return hypotheses.estimate_hypothesis_uplifts(materialize(histories_df))


def _estimate_repeat_uplifts(
    spark: SparkSession, source: str, since: date
) -> DataFrame:
    """Estimate the delivery and approval uplifts, which need no orders from before `since`."""
    histories_df = hypotheses.build_customer_histories(
        _load_customer_orders(spark, source, since), since
    )
    return hypotheses.estimate_hypothesis_uplifts(histories_df).drop("cancellation")


def _orders(spark: SparkSession, source: str, since: date | None) -> DataFrame:
    raw_orders_df = read_table(spark, source, "shop_orders")
    return orders.with_durations(orders.filter_by_purchase_time(raw_orders_df, since))


def _load_customer_orders(
    spark: SparkSession, source: str, since: date | None
) -> DataFrame:
    customers_df = read_table(spark, source, "shop_customers")
    return orders.with_customer(_orders(spark, source, since), customers_df)
