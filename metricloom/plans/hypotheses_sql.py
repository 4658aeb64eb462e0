"""DuckDB SQL equivalents of the order segmentation, uplift estimation and ICE ranking jobs."""

from metricloom.plans.marketplace_sql import (
    COHORT_RETENTION,
    PLACED_ORDERS,
    days_between_sql,
)
from metricloom.plans.shared_sql import round_half_even_sql

_FACT_CTES = f"""
facts AS (
    SELECT order_id, customer_unique_id, order_status, purchased_at, price::DOUBLE AS price,
        {days_between_sql("order_delivered_customer_date", "purchased_at")} AS delivery_time,
        {days_between_sql("order_delivered_customer_date", "order_estimated_delivery_date")} AS delay,
        {days_between_sql("order_delivered_carrier_date", "purchased_at")} AS transfer_time,
        delay - transfer_time AS delivery_impact,
        {days_between_sql("order_approved_at", "purchased_at")} AS time_for_approve
    FROM ({PLACED_ORDERS}) WHERE purchased_at >= '2017-06-01'),
labelled AS (
    SELECT *,
        CASE WHEN order_status = 'delivered' AND delay IS NOT NULL THEN CASE
            WHEN delay <= 0 THEN 'on_time' WHEN delay < transfer_time THEN 'late_handover'
            WHEN delay >= transfer_time THEN 'late_other' ELSE 'late_unknown' END END AS delivery,
        CASE WHEN order_status IN ('delivered', 'shipped', 'invoiced', 'processing') THEN CASE
            WHEN time_for_approve >= 1 THEN 'slow' WHEN time_for_approve < 1 THEN 'fast' END END
            AS approval
    FROM facts),
known AS (FROM labelled WHERE customer_unique_id IS NOT NULL)"""

_SEGMENT_COUNTS = "count(*) AS orders, count(DISTINCT customer_unique_id) AS customers"

ORDER_FACTS = f"WITH {_FACT_CTES} SELECT * EXCLUDE purchased_at FROM facts"

ORDER_STATUS_COUNTS = f"""
WITH {_FACT_CTES}
SELECT order_status, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, order_status))::INT AS place
FROM facts WHERE order_status IS NOT NULL GROUP BY 1"""

CANCELLING_CUSTOMER_ORDERS = f"""
WITH {_FACT_CTES}
SELECT order_id, customer_unique_id, order_status, purchased_at FROM known
WHERE customer_unique_id IN (
    SELECT customer_unique_id FROM known WHERE order_status = 'canceled')"""

CUSTOMERS_LOST_TO_CANCELLATION = f"""
WITH {_FACT_CTES}
SELECT customer_unique_id, count(*) AS cancellations, max(purchased_at) AS last_purchase
FROM known ANTI JOIN (FROM known WHERE order_status IS DISTINCT FROM 'canceled')
    USING (customer_unique_id)
GROUP BY 1"""

DELIVERY_SEGMENTS = f"""
WITH {_FACT_CTES}
SELECT delivery AS segment, {_SEGMENT_COUNTS}, CASE WHEN delivery <> 'on_time'
    THEN count(*) / (SELECT count(*) FROM labelled WHERE delivery <> 'on_time') END AS share_of_late
FROM labelled WHERE delivery IS NOT NULL GROUP BY 1"""

DELIVERY_SEGMENT_STATS = f"""
WITH {_FACT_CTES}
SELECT segment, measure, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, median(x) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS max_value
FROM (SELECT *, unnest([delivery, CASE WHEN delivery LIKE 'late%' THEN 'late' END]) AS segment
    FROM labelled)
UNPIVOT (x FOR measure IN (price, delivery_time, delay, transfer_time, delivery_impact))
WHERE segment <> 'late_unknown' GROUP BY 1, 2"""

APPROVAL_SEGMENTS = f"""
WITH {_FACT_CTES}
SELECT approval AS segment, {_SEGMENT_COUNTS} FROM labelled WHERE approval IS NOT NULL GROUP BY 1"""

ORDER_FREQUENCY = f"""
WITH {_FACT_CTES}
SELECT segment, order_count, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY segment) AS conversion_rate,
    sum(order_count)::BIGINT AS orders
FROM (
    SELECT segment, customer_unique_id, count(*) AS order_count
    FROM (
        SELECT *, unnest([delivery, approval || '_approval',
            CASE WHEN order_status = 'canceled' THEN 'canceled' END]) AS segment FROM known)
    WHERE segment <> 'late_unknown' GROUP BY ALL)
GROUP BY 1, 2"""

CANCELLATION_UPLIFT = f"""
WITH middle AS (
    SELECT min(struct_pack(retention, customers, cohort_size)) AS a,
        max(struct_pack(retention, customers, cohort_size)) AS b
    FROM (FROM ({COHORT_RETENTION}) WHERE period = 1
        QUALIFY abs(2 * row_number() OVER (ORDER BY retention) - count(*) OVER () - 1) <= 1)),
rate AS (
    SELECT a.customers * b.cohort_size + b.customers * a.cohort_size AS top,
        2 * a.cohort_size * b.cohort_size AS bottom FROM middle),
people AS (
    SELECT count(DISTINCT customer_unique_id) AS cancelling,
        count(DISTINCT customer_unique_id) FILTER (order_status IS DISTINCT FROM 'canceled')
            AS stayed
    FROM ({CANCELLING_CUSTOMER_ORDERS}))
SELECT cancelling AS cancelling_customers, stayed AS with_other_orders, top / bottom AS retention,
    {round_half_even_sql("cancelling * bottom + (cancelling - stayed) * top", "bottom")} AS uplift
FROM people, rate"""


def _build_repeat_uplift_sql(
    affected_condition: str, baseline_condition: str, prefix: str
) -> str:
    numerator = f"affected_customers * ({prefix}_orders - {prefix}_customers)"
    return f"""
    WITH {_FACT_CTES}
    SELECT *, {round_half_even_sql(numerator, f"{prefix}_customers")} AS uplift FROM (
        SELECT (SELECT count(*) FROM (SELECT 1 FROM known GROUP BY customer_unique_id
                HAVING {affected_condition})) AS affected_customers,
            count(*) AS {prefix}_orders, count(DISTINCT customer_unique_id) AS {prefix}_customers
        FROM known WHERE {baseline_condition})"""


DELIVERY_UPLIFT = _build_repeat_uplift_sql(
    "bool_or(delivery = 'late_handover')", "delivery = 'on_time'", "on_time"
)

APPROVAL_UPLIFT = _build_repeat_uplift_sql(
    "count(*) FILTER (approval = 'slow') = 1", "approval = 'fast'", "fast"
)

HYPOTHESIS_ICE_RANKING = f"""
SELECT *, (row_number() OVER (ORDER BY ice DESC NULLS LAST, hypothesis))::INT AS place FROM (
    SELECT hypothesis, uplift,
        list_min([i FOR i IN range(1, 11) IF uplift <= 50 * (2 ** i - 1)])::INT AS impact,
        confidence, ease, impact * confidence * ease AS ice
    FROM (
        SELECT 'cancellation' AS hypothesis, uplift, 8 AS confidence, 6 AS ease
            FROM ({CANCELLATION_UPLIFT})
        UNION ALL SELECT 'delivery', uplift, 10, 4 FROM ({DELIVERY_UPLIFT})
        UNION ALL SELECT 'approval', uplift, 5, 9 FROM ({APPROVAL_UPLIFT})))"""
