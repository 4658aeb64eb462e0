"""DuckDB SQL equivalents of the forecasting jobs that require no model fitting."""

from metricloom.plans.shared_sql import LIKES, VIEWS

CITY_DAILY_SERIES = f"""
WITH daily AS (
    SELECT city, time::DATE AS event_date, count(DISTINCT user_id) AS dau,
        {VIEWS} AS views, {LIKES} AS likes
    FROM feed_actions
    WHERE city IS NOT NULL AND time::DATE BETWEEN '2025-03-01' AND '2025-05-21' GROUP BY ALL)
SELECT city, event_date, event_date >= '2025-05-22' AS is_future,
    CASE WHEN NOT is_future THEN coalesce(COLUMNS('dau|views|likes'), 0) END,
    (event_date = '2025-04-10')::INT AS adv,
    (event_date BETWEEN '2025-04-11' AND '2025-04-17')::INT AS flashmob,
    (event_date = '2025-04-19')::INT AS fall
FROM (
    SELECT city, DATE '2025-03-01' + unnest(range(96))::INT AS event_date
    FROM (SELECT DISTINCT city FROM daily)
) LEFT JOIN daily USING (city, event_date)"""

CITY_VIEWS = f"""
SELECT city, event_date, (event_date - DATE '2025-02-28')::INT AS day, views
FROM ({CITY_DAILY_SERIES}) QUALIFY sum(views) OVER (PARTITION BY city) > 0"""

DAMPED_TREND_SMOOTHING = f"""
WITH RECURSIVE series AS ({CITY_VIEWS}),
steps AS (
    SELECT city, 0 AS day, NULL::DOUBLE AS prediction, avg(views) AS level, 0::DOUBLE AS slope,
        [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS week
    FROM series WHERE day <= 7 GROUP BY city
    UNION ALL
    SELECT city, next_day, expected, next_level, 0.1 * (next_level - level) + 0.9 * 0.8 * slope,
        week[2:] || [0.2 * (y - next_level) + 0.8 * week[1]]
    FROM (
        SELECT steps.*, series.day AS next_day, level + 0.8 * slope + week[1] AS expected,
            coalesce(views, expected) AS y,
            0.3 * (y - week[1]) + 0.7 * (level + 0.8 * slope) AS next_level
        FROM steps JOIN series ON series.city = steps.city AND series.day = steps.day + 1))
SELECT city, event_date, views, prediction, level FROM series JOIN steps USING (city, day)"""

_FOLD_CTES = f"""
series AS ({CITY_VIEWS}),
folds AS (
    SELECT *, CASE window_type WHEN 'rolling' THEN fold ELSE 1 END AS first_day,
        fold + 29 AS last_day
    FROM (SELECT unnest(['expanding', 'rolling']) AS window_type),
        (SELECT unnest(range(1, 40))::INT AS fold))"""

BACKTEST_SPLITS = f"""
WITH {_FOLD_CTES}
SELECT city, window_type, fold, min(event_date) AS train_start,
    max(event_date) FILTER (day <= last_day) AS train_end,
    min(event_date) FILTER (day > last_day) AS test_start, max(event_date) AS test_end,
    (sum(views) FILTER (day <= last_day))::BIGINT AS train_views,
    (sum(views) FILTER (day > last_day))::BIGINT AS test_views
FROM folds JOIN series ON day BETWEEN first_day AND last_day + 14 GROUP BY ALL"""

BACKTEST_BASELINE_SCORES = f"""
WITH {_FOLD_CTES},
points AS (
    SELECT test.city, window_type, test.views AS y, train.views AS p, abs(y - p) AS e
    FROM folds JOIN series test ON test.day BETWEEN last_day + 1 AND last_day + 14
    JOIN series train ON train.city = test.city AND train.day % 7 = test.day % 7
        AND train.day BETWEEN last_day - 6 AND last_day),
scales AS (
    SELECT city, window_type, avg(change * change) AS scale
    FROM folds JOIN (
        SELECT *, views - lag(views) OVER (PARTITION BY city ORDER BY day) AS change FROM series
    ) ON day > first_day AND day <= last_day GROUP BY ALL)
SELECT city, window_type, avg(2 * e / (y + p)) FILTER (y + p > 0) AS smape,
    sum(e) / nullif(sum(y), 0) AS wmape, avg(e / y) FILTER (y > 0) AS mape, avg(e * e) AS mse,
    avg(e) AS mae, sqrt(mse / nullif(min(scale), 0)) AS rmsse
FROM points JOIN scales USING (city, window_type) GROUP BY 1, 2"""
