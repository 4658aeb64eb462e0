"""DuckDB reference queries for exact audience metrics."""

_VISITS = (
    "SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS week FROM feed_actions"
)

WEEKLY_AUDIENCE = f"""
WITH visits AS ({_VISITS})
SELECT coalesce(now.week, earlier.week + 7) AS week_start,
    CASE WHEN now.week IS NULL THEN 'gone' WHEN earlier.week IS NULL THEN 'new' ELSE 'retained' END
        AS status,
    CASE WHEN status = 'gone' THEN -count(*) ELSE count(*) END AS users
FROM visits now
FULL JOIN visits earlier ON now.user_id = earlier.user_id AND now.week = earlier.week + 7
WHERE week_start >= '2025-03-01' AND week_start < '2025-05-19' GROUP BY 1, 2"""

USER_VISIT_WEEKS = f"""
SELECT user_id, list(week ORDER BY week) AS weeks, count(*)::INT AS week_count,
    min(week) AS first_week, max(week) AS last_week, (count(*) FILTER (gap > 7))::INT AS comebacks
FROM (SELECT *, week - lag(week) OVER (PARTITION BY user_id ORDER BY week) AS gap FROM ({_VISITS}))
GROUP BY user_id"""

EXACT_ACTIVE_USERS = """
SELECT product, grain, date_trunc(grain, time)::DATE AS period_start,
    count(*) AS events, count(DISTINCT user_id) AS users
FROM (
    SELECT *, unnest(['day', 'week', 'month']) AS grain FROM (
        SELECT user_id, time, unnest(['feed', 'app']) AS product FROM feed_actions
        UNION ALL SELECT user_id, time, unnest(['messages', 'app']) FROM message_actions))
GROUP BY ALL"""
