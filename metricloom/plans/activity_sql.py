"""DuckDB reference queries for the activity jobs."""

from metricloom.plans.shared_sql import LIKES, VIEWS

_RECEIVED_MESSAGES = """
SELECT time::DATE AS event_date, receiver_id AS user_id,
    count(*) AS messages_received, count(DISTINCT message_actions.user_id) AS users_received
FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY 1, 2"""

USER_DAY_MESSAGES = f"""
SELECT event_date, user_id, coalesce(COLUMNS('_sent|_received'), 0)
FROM (
    SELECT time::DATE AS event_date, user_id,
        count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM message_actions GROUP BY ALL
) FULL JOIN ({_RECEIVED_MESSAGES}) USING (event_date, user_id)"""

USER_DAY_ACTIVITY = f"""
WITH own AS (
    SELECT event_date, user_id, os, gender, age, {VIEWS} AS views, {LIKES} AS likes,
        count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent,
        row_number() OVER (PARTITION BY event_date, user_id
            ORDER BY os NULLS LAST, gender NULLS LAST, age NULLS LAST) AS place
    FROM (SELECT *, time::DATE AS event_date
        FROM (FROM feed_actions UNION ALL BY NAME FROM message_actions))
    GROUP BY event_date, user_id, os, gender, age)
SELECT event_date, user_id, os, gender, age, coalesce(COLUMNS('views|likes|_sent|_received'), 0)
FROM own FULL JOIN (SELECT *, 1 AS place FROM ({_RECEIVED_MESSAGES})) USING (event_date, user_id, place)"""

DAILY_SLICES_BACKFILL = f"""
SELECT event_date, dimension,
    coalesce(CASE dimension WHEN 'os' THEN os WHEN 'gender' THEN gender::TEXT ELSE age::TEXT END,
        'unknown') AS dimension_value,
    sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
    sum(messages_sent)::BIGINT AS messages_sent,
    sum(messages_received)::BIGINT AS messages_received,
    sum(users_sent)::BIGINT AS users_sent, sum(users_received)::BIGINT AS users_received
FROM (SELECT *, unnest(['os', 'gender', 'age']) AS dimension FROM ({USER_DAY_ACTIVITY}))
WHERE event_date < '2025-05-22' GROUP BY 1, 2, 3"""

DAILY_SLICES_ETL = f"FROM ({DAILY_SLICES_BACKFILL}) WHERE event_date = '2025-05-21'"

USER_DAY_FEED_MERGE = f"""
SELECT time::DATE AS event_date, user_id, os, gender, age,
    {VIEWS} AS views, {LIKES} AS likes, max(loaded_at) AS last_loaded_at
FROM feed_actions GROUP BY ALL"""

DISTINCT_FEED_ACTIONS = """
SELECT user_id, post_id, action, time, count(*) AS copies, min(loaded_at) AS first_loaded_at
FROM feed_actions GROUP BY ALL"""
