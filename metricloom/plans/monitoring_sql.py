"""DuckDB SQL equivalents of the 15-minute metrics, IQR bands and anomaly alerts."""

from metricloom.plans.shared_sql import LIKES, VIEWS, round_half_even_sql

_CLOSED_SLOT_FILTER = "time < '2025-05-22 19:00'"


def slots(predicate: str, keys: str = "") -> str:
    """Build the slot metrics query for rows matching `predicate`.

    `keys` is an optional comma-separated list of grouping columns, with a trailing comma.
    """
    return f"""
    SELECT {keys} ts, count(DISTINCT user_id) FILTER (action IS NOT NULL) AS users_feed,
        count(DISTINCT user_id) FILTER (action IS NULL) AS users_message,
        {VIEWS} AS views, {LIKES} AS likes, {round_half_even_sql("10000 * likes", "views")} / 100 AS ctr,
        count(*) FILTER (action IS NULL) AS messages_sent
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, time) AS ts
        FROM (FROM feed_actions UNION ALL BY NAME FROM message_actions))
    WHERE {predicate} GROUP BY {keys} ts HAVING users_feed > 0"""


def _build_iqr_bands_sql(predicate: str, keys: str = "") -> str:
    window_spec = f"PARTITION BY {keys} metric ORDER BY ts"

    def build_quantile_sql(probability: float) -> str:
        return f"""CASE WHEN count(current_value) OVER recent = 4
            THEN quantile_cont(current_value, {probability}) OVER recent END"""

    return f"""
    SELECT *, avg(q25 - 6 * (q75 - q25)) OVER centred AS low,
        avg(q75 + 6 * (q75 - q25)) OVER centred AS up,
        avg(q25 - 6 * (q75 - q25)) OVER causal AS causal_low,
        avg(q75 + 6 * (q75 - q25)) OVER causal AS causal_up
    FROM (
        SELECT {keys} metric, ts, current_value,
            lag(current_value) OVER ({window_spec}) AS previous_value,
            {build_quantile_sql(0.25)} AS q25, {build_quantile_sql(0.75)} AS q75
        FROM ({slots(predicate, keys)}) UNPIVOT INCLUDE NULLS (current_value
            FOR metric IN (users_feed, users_message, views, likes, ctr, messages_sent))
        WINDOW recent AS ({window_spec} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))
    WINDOW centred AS ({window_spec} ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING),
        causal AS ({window_spec} ROWS 2 PRECEDING)"""


def _build_anomaly_flags_sql(predicate: str, keys: str = "") -> str:
    return f"""
    SELECT {keys} metric, ts, current_value, previous_value, causal_low AS low, causal_up AS up,
        100 * (1 - current_value / nullif(previous_value, 0)) AS deviation_pct,
        coalesce(current_value NOT BETWEEN causal_low - 1e-9 AND causal_up + 1e-9, false)
            AS is_alert
    FROM ({_build_iqr_bands_sql(predicate, keys)})"""


def build_alerts_sql(predicate: str, keys: str = "") -> str:
    return f"SELECT * EXCLUDE is_alert FROM ({_build_anomaly_flags_sql(predicate, keys)}) WHERE is_alert"


SLOT_METRICS = f"""
SELECT ts, ts::DATE AS event_date, strftime(ts, '%H:%M') AS hm, * EXCLUDE ts
FROM ({slots(_CLOSED_SLOT_FILTER)})"""

SLOT_IQR_BANDS = f"SELECT * EXCLUDE previous_value FROM ({_build_iqr_bands_sql(_CLOSED_SLOT_FILTER)})"

ANOMALY_ALERT_CHECK = f"""
FROM ({_build_anomaly_flags_sql(f"time >= '2025-05-21' AND {_CLOSED_SLOT_FILTER}")}) QUALIFY ts = max(ts) OVER ()"""

ANOMALY_REPLAY_BY_CITY = build_alerts_sql(
    f"city IS NOT NULL AND {_CLOSED_SLOT_FILTER}", "city,"
)
