"""DuckDB SQL equivalents of the marketplace ingestion and cohort jobs."""

from metricloom.operators.orders import ORDER_TIMESTAMP_COLUMNS


def _parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a timestamp, yielding NULL unless it round-trips to the same string."""
    parse_expr = f"try_strptime(o.{column}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN {parse_expr}::TEXT = o.{column} AND length(o.{column}) = 19 THEN {parse_expr} END"


def days_between_sql(end: str, start: str) -> str:
    return f"floor(date_diff('second', {start}, {end}) / 86400)::INT"


_INVALID_TIMESTAMP_COUNT = " + ".join(
    f"(o.{t} IS NOT NULL AND {_parse_timestamp_sql(t)} IS NULL)::INT"
    for t in ORDER_TIMESTAMP_COLUMNS
)

SHOP_TABLES_LOAD = f"""
SELECT order_id, customer_id, order_status,
    {", ".join(f"{_parse_timestamp_sql(t)} AS {t}" for t in ORDER_TIMESTAMP_COLUMNS)},
    {_INVALID_TIMESTAMP_COUNT} AS unreadable_times,
    customer_id IN (SELECT customer_id FROM shop_customers) AS has_customer,
    (SELECT count(*) FROM shop_items i WHERE i.order_id = o.order_id) AS item_rows
FROM shop_orders o"""

PLACED_ORDERS = f"""
SELECT o.*, order_purchase_timestamp AS purchased_at, customer_unique_id,
    (SELECT sum(coalesce(price, 0)) FROM shop_items i WHERE i.order_id = o.order_id) AS price
FROM ({SHOP_TABLES_LOAD}) o LEFT JOIN shop_customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL"""

_DELIVERED_ORDERS = f"FROM ({PLACED_ORDERS}) WHERE order_status = 'delivered'"

ORDER_COHORTS = f"""
SELECT order_id, customer_unique_id, purchased_at::DATE AS order_date,
    min(purchased_at::DATE) OVER (PARTITION BY customer_unique_id) AS first_order_date,
    date_trunc('month', first_order_date)::DATE AS cohort,
    ((order_date - first_order_date) // 30)::INT AS period
FROM ({_DELIVERED_ORDERS}) WHERE customer_unique_id IS NOT NULL"""

COHORT_RETENTION = f"""
WITH labelled AS ({ORDER_COHORTS})
SELECT cohort, period, count(DISTINCT customer_unique_id) AS customers, cohort_size,
    customers / cohort_size AS retention
FROM labelled JOIN (
    SELECT cohort, count(DISTINCT customer_unique_id) AS cohort_size FROM labelled GROUP BY 1
) USING (cohort)
GROUP BY cohort, period, cohort_size"""

_PERIOD_COLUMNS = ", ".join(
    f"count(DISTINCT customer_unique_id) FILTER (period = {period}) AS period_{period}"
    for period in range(13)
)

RETENTION_PIVOT = f"""
SELECT cohort, {_PERIOD_COLUMNS}, count(DISTINCT customer_unique_id) FILTER (period > 12) AS later
FROM ({ORDER_COHORTS}) GROUP BY cohort"""

RETENTION_SUMMARY = f"""
WITH cells AS (
    SELECT *, period = 3 AND retention = max(retention) OVER (PARTITION BY period) AS is_best
    FROM ({COHORT_RETENTION}))
SELECT count(*) FILTER (period = 1) AS period_1_cohorts,
    median(retention) FILTER (period = 1) AS median_period_1,
    max(retention) FILTER (is_best) AS best_period_3, count(*) FILTER (is_best) AS tied_cohorts,
    min(cohort) FILTER (is_best) AS best_cohort
FROM cells"""

REPEAT_SHARE = """
WITH people AS (
    SELECT CASE WHEN count(*) = 1 THEN 'one_order' ELSE 'repeat' END AS segment, customer_unique_id
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL GROUP BY 2)
SELECT segment, count(customer_unique_id) AS customers,
    customers / nullif((SELECT count(*) FROM people), 0) AS share
FROM (SELECT unnest(['one_order', 'repeat']) AS segment) LEFT JOIN people USING (segment)
GROUP BY 1"""

CUSTOMER_LIFETIME_UPSERT = f"""
SELECT customer_unique_id, min(purchased_at) AS first_purchase, max(purchased_at) AS last_purchase,
    count(*) AS orders, {days_between_sql("last_purchase", "first_purchase")} AS lifetime_days
FROM ({_DELIVERED_ORDERS}) WHERE customer_unique_id IS NOT NULL GROUP BY 1"""

CUSTOMER_RFM_SEGMENTS = f"""
SELECT *, concat(r_score, f_score, m_score) AS segment FROM (
    SELECT * REPLACE (monetary::DOUBLE AS monetary),
        1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
        least(frequency, 5) AS f_score,
        1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
    FROM (
        SELECT customer_unique_id, DATE '2018-11-01' - max(purchased_at)::DATE AS recency_days,
            count(*) AS frequency, coalesce(sum(price), 0) AS monetary
        FROM ({_DELIVERED_ORDERS})
        WHERE customer_unique_id IS NOT NULL AND purchased_at < '2018-11-01' GROUP BY 1))"""

MONTHLY_UNIT_ECONOMICS = f"""
WITH lifetimes AS ({CUSTOMER_LIFETIME_UPSERT}),
months AS (
    SELECT date_trunc('month', purchased_at)::DATE AS order_month, count(*) AS orders,
        sum(greatest(item_rows, 1))::BIGINT AS order_rows, coalesce(sum(price), 0)::DOUBLE AS gmv,
        count(DISTINCT customer_unique_id) AS customers
    FROM ({_DELIVERED_ORDERS}) GROUP BY 1)
SELECT *, arppu * mean_lifetime_days AS ltv FROM (
    SELECT *,
        (SELECT count(*) FROM lifetimes WHERE date_trunc('month', first_purchase) = order_month)
            AS new_customers,
        gmv / nullif(customers, 0) AS arppu,
        (SELECT avg(lifetime_days) FROM lifetimes) AS mean_lifetime_days
    FROM months)"""
