"""Daily app KPIs, period-over-period comparisons and report formatting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import ONE_DAY, ONE_WEEK, DateRange, truncate_to_week
from metricloom.functions.ratios import wide
from metricloom.functions.text import (
    format_percent_change,
    concat_sorted_lines,
    fill_no_data,
    format_percent,
    format_ratio,
)
from metricloom.operators.ctr import action_counts, with_ctr
from metricloom.operators.groups import build_sum_aggregates

# App metrics and their display labels, in daily report order.
APP_METRICS = {
    "feed_users": "DAU",
    "views": "Views",
    "likes": "Likes",
    "ctr": "CTR",
    "messages_sent": "Messages sent",
    "users_sent": "Senders",
    "users_received": "Receivers",
}
_COUNT_METRICS = [metric for metric in APP_METRICS if metric != "ctr"]


def compute_daily_feed_kpis(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute active users (`dau`), views, likes and CTR for each day with data."""
    per_day = feed.groupBy(*by, "event_date")
    return with_ctr(
        per_day.agg(F.count_distinct("user_id").alias("dau"), *action_counts())
    )


def aggregate_feed_by_user_day(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count views and likes per day and user, as input to both daily KPIs and audience metrics."""
    return feed.groupBy(*by, "event_date", "user_id").agg(*action_counts())


def compute_kpis_from_user_days(user_days: DataFrame) -> DataFrame:
    """Roll up `aggregate_feed_by_user_day` output to the same KPIs as `compute_daily_feed_kpis`."""
    per_day = user_days.groupBy("event_date")
    return with_ctr(
        per_day.agg(
            F.count("user_id").alias("dau"), *build_sum_aggregates("views", "likes")
        )
    )


def compute_daily_message_kpis(messages: DataFrame) -> DataFrame:
    """Count delivered messages and distinct senders and receivers for each day with data."""
    return messages.groupBy("event_date").agg(
        F.count("receiver_id").alias("messages_sent"),
        F.count_distinct("user_id").alias("users_sent"),
        F.count_distinct("receiver_id").alias("users_received"),
    )


def compute_daily_app_kpis(feed_kpis: DataFrame, messages: DataFrame) -> DataFrame:
    """Join feed and messenger KPIs by date, zero-filling counts for days missing from one side."""
    return (
        feed_kpis.withColumnRenamed("dau", "feed_users")
        .join(compute_daily_message_kpis(messages), "event_date", "full")
        .fillna(0, _COUNT_METRICS)
    )


def compare_day_over_day(kpis: DataFrame, report_date: date) -> DataFrame:
    """Compare `report_date` with the previous day, one row per app metric; missing values are 0.

    Values are represented as integer fractions so that the formatted output is rounded exactly.
    """

    def build_fraction(metric: str, day: date) -> Column:
        def get_count(column: str) -> Column:
            return F.zeroifnull(
                F.max(F.when(F.col("event_date") == day, F.col(column)))
            )

        if metric == "ctr":
            numerator = F.when(get_count("views") > 0, get_count("likes")).otherwise(0)
            denominator = F.greatest(get_count("views"), F.lit(1))
        else:
            numerator = get_count(metric)
            denominator = F.lit(1)
        return F.struct(wide(numerator).alias("top"), wide(denominator).alias("bottom"))

    metrics = [
        F.struct(
            F.lit(metric).alias("metric"),
            build_fraction(metric, report_date).alias("current"),
            build_fraction(metric, report_date - ONE_DAY).alias("previous"),
        )
        for metric in APP_METRICS
    ]
    current = F.col("current")
    previous = F.col("previous")
    baseline = previous.top * current.bottom
    change = current.top * previous.bottom - baseline
    value_text = F.when(
        F.col("metric") == "ctr", format_percent(current.top, current.bottom, 2)
    )
    return (
        kpis.agg(F.array(*metrics).alias("metrics"))
        .select(F.inline("metrics"))
        .select(
            F.lit(report_date).alias("report_date"),
            "metric",
            (current.top.cast("double") / current.bottom).alias("current_value"),
            (previous.top.cast("double") / previous.bottom).alias("previous_value"),
            F.try_divide(100 * change.cast("double"), baseline).alias("change_pct"),
            format_percent_change(change, baseline).alias("change_text"),
            value_text.otherwise(current.top.cast("string")).alias("value_text"),
        )
    )


def week_over_week(kpis: DataFrame, run_date: date) -> DataFrame:
    """Compare each app metric on each day of the run date's week with its value a week earlier.

    Values are null for days on or after `run_date` and for days without data.
    """
    monday = truncate_to_week(run_date)
    week = DateRange(monday, monday + 6 * ONE_DAY)
    values = F.array(*(F.col(metric).cast("double") for metric in APP_METRICS))
    values_by_day = F.map_from_entries(F.collect_list(F.struct("event_date", values)))
    recent_kpis = kpis.filter(
        DateRange(monday - ONE_WEEK, run_date - ONE_DAY).has_date("event_date")
    )

    def get_metric_value(day: Column) -> Column:
        return F.try_element_at("days", day)[F.col("position")]

    return (
        recent_kpis.agg(values_by_day.alias("days"))
        .withColumn("event_date", F.explode(week.dates()))
        .select("*", F.posexplode(F.lit(list(APP_METRICS))).alias("position", "metric"))
        .select(
            "metric",
            "event_date",
            F.weekday("event_date").alias("weekday"),
            get_metric_value(F.col("event_date")).alias("current_value"),
            get_metric_value(F.date_sub("event_date", 7)).alias("previous_value"),
        )
    )


def format_feed_digest() -> Column:
    """Format a `compute_daily_feed_kpis` row as a report message."""
    return F.format_string(
        "Feed report for %s\nDAU: %d\nViews: %d\nLikes: %d\nCTR: %s",
        F.col("event_date").cast("string"),
        "dau",
        "views",
        "likes",
        fill_no_data(format_ratio(F.col("likes"), F.col("views"), 4)),
    )


def format_app_digest(changes: DataFrame) -> DataFrame:
    """Format the output of `compare_day_over_day` as a single message in the `body` column."""
    position = F.array_position(F.lit(list(APP_METRICS)), F.col("metric")).cast("int")
    caption = F.element_at(F.lit(list(APP_METRICS.values())), position)
    line = F.format_string(
        "%s: %s (%s day over day)", caption, "value_text", "change_text"
    )
    day = F.max("report_date").cast("string")
    body = F.format_string(
        "App report for %s\n%s", day, concat_sorted_lines(line, position)
    )
    return changes.agg(body.alias("body"))
