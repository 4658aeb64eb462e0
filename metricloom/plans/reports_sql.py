"""DuckDB SQL equivalents of the daily reports."""

from metricloom.plans.shared_sql import LIKES, VIEWS, round_half_even_sql

DAILY_FEED_KPIS = f"""
SELECT time::DATE AS event_date, count(DISTINCT user_id) AS dau,
    {VIEWS} AS views, {LIKES} AS likes, likes / nullif(views, 0) AS ctr
FROM feed_actions GROUP BY 1"""

_DIGEST = f"""concat_ws(chr(10), 'Feed report for ' || event_date, 'DAU: ' || dau,
    'Views: ' || views, 'Likes: ' || likes,
    'CTR: ' || coalesce(
        printf('%.4f', {round_half_even_sql("10000 * likes", "views")} / 10000), 'no data'))"""

FEED_WEEK_REPORT = f"""
SELECT *, CASE WHEN event_date = '2025-05-21' THEN {_DIGEST} END AS digest
FROM ({DAILY_FEED_KPIS}) WHERE event_date BETWEEN '2025-05-15' AND '2025-05-21'"""

REPORT_OUTBOX = f"""
SELECT 'feed_daily' AS report, event_date + 1 AS as_of, {_DIGEST} AS body
FROM ({DAILY_FEED_KPIS}) WHERE event_date < '2025-05-22'"""

DAILY_APP_KPIS = f"""
SELECT time::DATE AS event_date, count(DISTINCT user_id) FILTER (action IS NOT NULL) AS feed_users,
    {VIEWS} AS views, {LIKES} AS likes, likes / nullif(views, 0) AS ctr,
    count(receiver_id) AS messages_sent,
    count(DISTINCT user_id) FILTER (action IS NULL) AS users_sent,
    count(DISTINCT receiver_id) AS users_received
FROM (FROM feed_actions UNION ALL BY NAME FROM message_actions) GROUP BY 1"""

_METRIC_FRACTIONS = f"""
metrics AS (SELECT unnest(['feed_users', 'views', 'likes', 'ctr', 'messages_sent', 'users_sent',
    'users_received']) AS metric),
kpis AS ({DAILY_APP_KPIS}),
fractions AS (
    SELECT *, 1 AS bottom
    FROM (UNPIVOT (SELECT * EXCLUDE ctr FROM kpis) ON COLUMNS(* EXCLUDE event_date)
        INTO NAME metric VALUE top)
    UNION ALL SELECT event_date, 'ctr', likes, views FROM kpis WHERE views > 0)"""

APP_DAILY_REPORT = f"""
WITH {_METRIC_FRACTIONS},
compared AS (
    SELECT metric, coalesce(c.top / c.bottom, 0) AS current_value,
        coalesce(p.top / p.bottom, 0) AS previous_value, p.top * coalesce(c.bottom, 1) AS base,
        coalesce(c.top, 0) * p.bottom - base AS change
    FROM metrics
    LEFT JOIN (FROM fractions WHERE event_date = '2025-05-21') c USING (metric)
    LEFT JOIN (FROM fractions WHERE event_date = '2025-05-20') p USING (metric))
SELECT DATE '2025-05-21' AS report_date, metric, current_value, previous_value,
    100 * (current_value - previous_value) / nullif(previous_value, 0) AS change_pct,
    coalesce(CASE WHEN change < 0 THEN '-' ELSE '+' END
        || printf('%.1f%%', {round_half_even_sql("1000 * abs(change)", "base")} / 10), 'no data')
        AS change_text
FROM compared"""

WEEK_OVER_WEEK = f"""
WITH {_METRIC_FRACTIONS},
days AS (SELECT metric, unnest(range(7))::INT AS weekday FROM metrics)
SELECT d.metric, DATE '2025-05-19' + weekday AS event_date, weekday,
    c.top / c.bottom AS current_value, p.top / p.bottom AS previous_value
FROM days d
LEFT JOIN fractions c ON c.metric = d.metric AND c.event_date = DATE '2025-05-19' + weekday
    AND c.event_date < '2025-05-22'
LEFT JOIN fractions p ON p.metric = d.metric AND p.event_date = DATE '2025-05-12' + weekday"""

DAILY_METRIC_CORRELATION = f"""
WITH metrics AS (SELECT unnest(['dau', 'views', 'likes']) AS metric),
days AS (
    UNPIVOT (FROM ({DAILY_FEED_KPIS}) WHERE event_date BETWEEN '2025-03-01' AND '2025-05-21')
    ON dau, views, likes INTO NAME metric VALUE amount)
SELECT mx.metric AS metric_x, my.metric AS metric_y, count(x.amount) AS days,
    coalesce(sum(x.amount), 0)::BIGINT AS total_x,
    nullif(corr(x.amount, y.amount), 'NaN'::DOUBLE) AS correlation
FROM metrics mx JOIN metrics my ON true
LEFT JOIN days x ON x.metric = mx.metric
LEFT JOIN days y ON y.metric = my.metric AND y.event_date = x.event_date
GROUP BY 1, 2"""
