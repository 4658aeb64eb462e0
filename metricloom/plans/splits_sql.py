"""DuckDB reference queries for hash-based group assignment and its A/A tests."""

from metricloom.plans.shared_sql import (
    LIKES,
    VIEWS,
    build_ctr_histogram_sql,
    build_welch_test_sql,
)


def _hash_group_sql(salt: str) -> str:
    """Build SQL for a user's hash group. Modulo 4, only the digest's last hex digit matters."""
    return f"('0x' || right(md5(user_id || '-' || {salt}), 1))::INT % 4"


HASH_GROUP_ASSIGNMENT = f"""
SELECT *, count(*) OVER (PARTITION BY hash_group) AS group_users
FROM (SELECT DISTINCT user_id, {_hash_group_sql("'exp_mess_1'")} AS hash_group FROM feed_actions)"""

UNTREATED_USERS = f"""
SELECT user_id, {_hash_group_sql("'exp_mess_1'")} AS hash_group,
    {LIKES} AS likes, {VIEWS} AS views, likes / views AS ctr
FROM feed_actions
WHERE time::DATE BETWEEN '2025-03-21' AND '2025-03-27' GROUP BY user_id HAVING views > 0"""

AA_CTR_HISTOGRAM = build_ctr_histogram_sql(UNTREATED_USERS, "hash_group")

_GROUP_COLUMNS = "w.n_1 AS n_2, w.n_2 AS n_3, w.mean_1 AS mean_2, w.mean_2 AS mean_3"

AA_SPLIT_TEST = f"""
WITH users AS (SELECT hash_group - 1 AS side, ctr FROM ({UNTREATED_USERS}))
SELECT {_GROUP_COLUMNS}, t, df, p_value, significant,
    (SELECT avg((a.ctr > b.ctr)::INT) FROM users a, users b WHERE a.side = 1 AND b.side = 2)
        AS win_share
FROM ({build_welch_test_sql("users")}) w"""

AA_SALT_SWEEP = f"""
WITH users AS (
    SELECT salt, {_hash_group_sql("salt")} - 1 AS side, ctr
    FROM (SELECT 'exp_mess_' || unnest(range(1, 101)) AS salt)
    LEFT JOIN ({UNTREATED_USERS}) ON true)
SELECT salt, {_GROUP_COLUMNS}, t, p_value, significant FROM ({build_welch_test_sql("users", "salt,")}) w"""
