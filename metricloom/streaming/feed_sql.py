"""DuckDB reference queries for the feed streams' expected output once all rows have arrived."""

from metricloom.plans.audience_sql import WEEKLY_AUDIENCE
from metricloom.plans.shared_sql import LIKES, VIEWS, build_welch_test_sql

STREAM_WEEKLY_AUDIENCE = f"""
SELECT week_start, coalesce(max(users) FILTER (status = 'new'), 0) AS new_users,
    coalesce(max(users) FILTER (status = 'retained'), 0) AS retained_users,
    coalesce(max(users) FILTER (status = 'gone'), 0) AS gone_users
FROM ({WEEKLY_AUDIENCE}) GROUP BY 1"""

STREAM_CTR_MONITOR = f"""
WITH units AS (
    SELECT through_date, exp_group AS side, user_id, {LIKES} / nullif({VIEWS}, 0) AS ctr
    FROM (SELECT DATE '2025-03-28' + unnest(range(7))::INT AS through_date)
    LEFT JOIN (FROM feed_actions WHERE exp_group IN (1, 2) AND time >= '2025-03-28')
        ON time::DATE <= through_date
    GROUP BY ALL)
SELECT through_date, n_1, n_2, mean_1, mean_2, t, df, p_value
FROM ({build_welch_test_sql("units", "through_date,")})"""
