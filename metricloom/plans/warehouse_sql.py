"""DuckDB reference queries for the event log load and the default SQL extract."""

from metricloom.plans.shared_sql import LIKES, VIEWS

SQL_EXTRACT = f"""
SELECT user_id, {LIKES} AS likes, {VIEWS} AS views, likes / nullif(views, 0) AS ctr
FROM feed_actions WHERE time::DATE BETWEEN '2025-03-21' AND '2025-03-27' GROUP BY 1"""

EVENT_LOG_LOAD = """
SELECT log_name, time::DATE AS event_date, count(*) AS stored_rows,
    count(DISTINCT user_id) AS users, count(*) FILTER (loaded_at::DATE > time::DATE) AS late_rows,
    max(loaded_at) AS last_loaded_at
FROM (
    SELECT 'feed_actions' AS log_name, user_id, time, loaded_at FROM feed_actions
    UNION ALL SELECT 'message_actions', user_id, time, loaded_at FROM message_actions)
GROUP BY 1, 2"""
