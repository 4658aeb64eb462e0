"""DuckDB SQL equivalents of the feed experiment jobs."""

from metricloom.plans.shared_sql import (
    LIKES,
    VIEWS,
    build_ctr_histogram_sql,
    build_rank_summary_sql,
    t_p_value_sql,
    build_two_sample_summary_sql,
    build_welch_test_sql,
    xxhash64_sql,
)

_CTR_AGGREGATES = f"{LIKES} AS likes, {VIEWS} AS views, likes / nullif(views, 0) AS ctr"
_IN_EXPERIMENT = (
    "exp_group IN (1, 2) AND time::DATE BETWEEN '2025-03-28' AND '2025-04-03'"
)
_POOLED_CTR = "sum(likes) / nullif(sum(views), 0)"
_Q90 = "(list(ctr ORDER BY ctr) FILTER (ctr IS NOT NULL))[9 * count(ctr) // 10 + 1]"

USER_SMOOTHED_CTR = f"""
SELECT *, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS arm_ctr,
    (likes + 5 * arm_ctr) / (views + 5) AS smoothed_ctr
FROM (SELECT exp_group, user_id, {_CTR_AGGREGATES} FROM feed_actions WHERE {_IN_EXPERIMENT} GROUP BY 1, 2)
WINDOW arm AS (PARTITION BY exp_group)"""

CTR_BUCKETS = f"""
SELECT exp_group, ({xxhash64_sql("user_id")} % 50::UHUGEINT)::INT AS bucket, count(*) AS users,
    {_POOLED_CTR} AS bucket_ctr, {_Q90} AS ctr_q90
FROM ({USER_SMOOTHED_CTR}) GROUP BY 1, 2"""

_VARIANT_CTES = f"""
units AS ({USER_SMOOTHED_CTR}),
samples AS (
    SELECT 'raw' AS label, exp_group AS side, ctr AS x FROM units
    UNION ALL SELECT 'smoothed', exp_group, smoothed_ctr FROM units
    UNION ALL SELECT 'bucket', exp_group, bucket_ctr FROM ({CTR_BUCKETS})
    UNION ALL SELECT unnest(['raw', 'smoothed', 'bucket']), 1, NULL)"""

CTR_EXPERIMENT = f"""
WITH {_VARIANT_CTES},
summary AS ({build_two_sample_summary_sql("samples")}),
tests AS (
    SELECT label, 'levene' AS test, levene_t * levene_t AS statistic,
        {t_p_value_sql("levene_t", "pooled_df")} AS p_value FROM summary
    UNION ALL SELECT label, 'welch', t, p_value
        FROM ({build_welch_test_sql("(SELECT *, x AS ctr FROM samples)", "label,")})
    UNION ALL SELECT label, 'mann_whitney', u, p_value FROM ({build_rank_summary_sql("samples")}))
SELECT label AS variant, test, n_1, n_2, median_1, median_2, statistic, p_value,
    p_value < 0.05 AS significant
FROM summary JOIN tests USING (label)"""

CTR_SUPERIORITY = f"""
WITH {_VARIANT_CTES}
SELECT label AS variant, n_1, n_2, wins / nullif(n_1 * n_2, 0) AS win_share,
    ties / nullif(n_1 * n_2, 0) AS tie_share,
    (n_1 * n_2 - wins - ties) / nullif(n_1 * n_2, 0) AS loss_share,
    NOT (win_share > 0.45 AND win_share < 0.55) AS differs
FROM ({build_rank_summary_sql("samples")}) WHERE label <> 'smoothed'"""

CTR_HISTOGRAM = build_ctr_histogram_sql(USER_SMOOTHED_CTR, "exp_group")

CTR_WELCH_BY_SEGMENT = f"""
WITH units AS (
    SELECT dimension, dimension_value, exp_group AS side, user_id, {_CTR_AGGREGATES}
    FROM (
        SELECT *, unnest(['os', 'gender', 'age', 'city']) AS dimension,
            unnest([os, gender::TEXT, age::TEXT, city]) AS dimension_value
        FROM feed_actions WHERE {_IN_EXPERIMENT})
    WHERE dimension_value IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT dimension, dimension_value, n_1, n_2, mean_1, mean_2, t, df, p_value, significant
FROM ({build_welch_test_sql("units", "dimension, dimension_value,")})"""

DAILY_USER_CTR = f"""
SELECT time::DATE AS event_date, exp_group, user_id, {_CTR_AGGREGATES}
FROM feed_actions WHERE exp_group IS NOT NULL GROUP BY 1, 2, 3"""

CTR_MANN_WHITNEY_BY_DAY = f"""
WITH samples AS (
    SELECT event_date AS label, exp_group AS side, ctr AS x
    FROM ({DAILY_USER_CTR}) WHERE exp_group IN (1, 2))
SELECT label AS event_date, n_1, n_2, u, p_value, p_value < 0.05 AS significant
FROM ({build_rank_summary_sql("samples")})"""

_WEEKLY_USER_CTR = f"""
SELECT date_trunc('week', time)::DATE AS week_start, exp_group, user_id, {_CTR_AGGREGATES}
FROM feed_actions WHERE exp_group IS NOT NULL GROUP BY 1, 2, 3"""

CTR_LEVENE_BY_WEEK = f"""
WITH units AS (FROM ({_WEEKLY_USER_CTR}) WHERE views > 0),
arms AS (SELECT week_start, exp_group AS arm FROM units GROUP BY ALL HAVING count(*) >= 2),
samples AS (
    SELECT struct_pack(week_start := a.week_start, arm_1 := a.arm, arm_2 := b.arm) AS label,
        CASE WHEN exp_group = a.arm THEN 1 ELSE 2 END AS side, ctr AS x
    FROM arms a JOIN arms b ON a.week_start = b.week_start AND a.arm < b.arm
    JOIN units u ON u.week_start = a.week_start AND exp_group IN (a.arm, b.arm))
SELECT label.*, n_1, n_2, median_1, median_2, levene_t * levene_t AS w,
    {t_p_value_sql("levene_t", "pooled_df")} AS p_value, p_value < 0.05 AS significant
FROM ({build_two_sample_summary_sql("samples")})"""

ARM_CTR_SUMMARY = f"""
SELECT week_start, exp_group, count(*) AS users, count(ctr) AS rated_users,
    sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views, {_POOLED_CTR} AS pooled_ctr,
    avg(ctr) AS mean_ctr, median(ctr) AS median_ctr, {_Q90} AS ctr_q90
FROM ({_WEEKLY_USER_CTR}) GROUP BY 1, 2"""
