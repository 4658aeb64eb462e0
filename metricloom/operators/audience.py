"""Active user counts and week-over-week retention and churn.

A user is `retained` if active in both the current and previous week, `new` if active only in the
current week (including reactivated users), and `gone` (churned) if active only in the previous
week. Churned counts are negated so that they plot below the axis.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import (
    ONE_DAY,
    ONE_WEEK,
    DateRange,
    truncate_to_week,
    month_start,
    week_start,
)
from metricloom.operators.groups import build_sum_aggregates, union_all

STATUSES = ("new", "retained", "gone")

# Number of intermediate groups used to merge each key's partial sketches.
_PARTIAL_MERGE_GROUPS = 256


def full_weeks(start: date, run_date: date) -> DateRange:
    """Return the Monday-to-Sunday weeks that begin on or after `start` and end before `run_date`."""
    return DateRange(
        truncate_to_week(start + 6 * ONE_DAY), truncate_to_week(run_date) - ONE_DAY
    )


def include_previous_week(weeks: DateRange) -> DateRange:
    """Extend `weeks` with the one-week lookback needed to compute user statuses."""
    return DateRange(weeks.first - ONE_WEEK, weeks.last)


def visit_weeks(events: DataFrame) -> DataFrame:
    """Collect each user's active `weeks`, ascending. The date range bounds the array size."""
    visits = events.select("user_id", week_start("event_date").alias("week")).distinct()
    return visits.groupBy("user_id").agg(
        F.sort_array(F.collect_list("week")).alias("weeks")
    )


def visit_history(events: DataFrame) -> DataFrame:
    """Extend `visit_weeks` with week count, first and last week, and reactivations (`comebacks`)."""
    weeks = F.col("weeks")
    streak_starts = F.filter(
        weeks, lambda week: ~_is_active_in_week(F.date_sub(week, 7))
    )
    return visit_weeks(events).withColumns(
        {
            "week_count": F.size(weeks),
            "first_week": F.array_min(weeks),
            "last_week": F.array_max(weeks),
            "comebacks": F.size(streak_starts) - 1,
        }
    )


def weekly_audience(events: DataFrame, weeks: DateRange | None = None) -> DataFrame:
    """Return exact `users` counts per `week_start` and `status`, omitting empty groups."""
    per_status = _user_statuses(events, weeks).groupBy("week_start", "status")
    return per_status.agg(_negate_if_churned(F.count("*")).alias("users"))


def audience_by_status(audience: DataFrame) -> DataFrame:
    """Pivot `weekly_audience` to one `<status>_users` column per status for a stacked bar chart."""
    pivoted = (
        audience.groupBy("week_start")
        .pivot("status", list(STATUSES))
        .sum("users")
        .fillna(0)
    )
    return pivoted.withColumnsRenamed(
        {status: f"{status}_users" for status in STATUSES}
    )


def approximate_weekly_audience(
    events: DataFrame, weeks: DateRange, sketch_bits: int = 14
) -> DataFrame:
    """Estimate weekly user counts for all three statuses, using one Theta sketch per status.

    This keeps the error (0.8% by default) relative to each status's count, however small. With a
    set difference of two weekly sketches, estimation error would dominate small counts.
    """
    sketches = _user_sketches(
        _user_statuses(events, weeks), ["week_start", "status"], sketch_bits
    )
    counts = sketches.withColumn(
        "users", _negate_if_churned(F.theta_sketch_estimate("users"))
    )
    pivoted = audience_by_status(counts).toDF("week_start", *STATUSES)
    return pivoted.unpivot("week_start", list(STATUSES), "status", "users")


def approximate_active_users(
    logs: Mapping[str, DataFrame], sketch_bits: int = 14
) -> DataFrame:
    """Count events and estimate DAU, WAU and MAU for each product and for the whole `app`.

    Each log is aggregated once into daily Theta sketches, which are unioned for the rollups. The
    default size gives a standard error of 0.8%, and exact counts up to 16,384 users.
    """
    events = union_all(
        log.withColumn("product", F.lit(product)) for product, log in logs.items()
    )
    daily_sketches = _user_sketches(events, ["product", "event_date"], sketch_bits)
    periods = F.create_map(
        *(F.lit("day"), F.col("event_date")),
        *(F.lit("week"), week_start("event_date")),
        *(F.lit("month"), month_start("event_date")),
    )
    user_count = F.theta_sketch_estimate(F.theta_union_agg("users", sketch_bits))
    return (
        daily_sketches.withColumn(
            "product", F.explode(F.array("product", F.lit("app")))
        )
        .select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("product", "grain", "period_start")
        .agg(*build_sum_aggregates("events"), user_count.alias("users"))
    )


def _user_statuses(events: DataFrame, weeks: DateRange | None) -> DataFrame:
    """Return one row per user and `week_start` with a non-null `status`."""
    week = F.col("week")
    next_week = F.date_add("week", 7)
    status = F.when(_is_active_in_week(F.date_sub(week, 7)), "retained").otherwise(
        "new"
    )
    next_status = F.when(~_is_active_in_week(next_week), "gone")
    stacked = F.stack(F.lit(2), week, status, next_week, next_status).alias(
        "week_start", "status"
    )
    statuses = (
        visit_weeks(events)
        .withColumn("week", F.explode("weeks"))
        .select("user_id", stacked)
        .dropna(subset="status")
    )
    return statuses if weeks is None else statuses.filter(weeks.has_date("week_start"))


def _negate_if_churned(user_count: Column) -> Column:
    return F.when(F.col("status") == "gone", -user_count).otherwise(user_count)


def _user_sketches(events: DataFrame, by: Sequence[str], sketch_bits: int) -> DataFrame:
    """Count `events` and build a Theta sketch of `users` for each group.

    Each scan task produces a partial sketch. Merging them in two stages avoids shuffling all of a
    group's partial sketches to a single task.
    """
    return (
        events.select(
            *by,
            "user_id",
            (F.spark_partition_id() % _PARTIAL_MERGE_GROUPS).alias("merge"),
        )
        .groupBy(*by, "merge")
        .agg(
            F.count("*").alias("events"),
            F.theta_sketch_agg("user_id", sketch_bits).alias("part"),
        )
        .groupBy(*by)
        .agg(
            *build_sum_aggregates("events"),
            F.theta_union_agg("part", sketch_bits).alias("users"),
        )
    )


def _is_active_in_week(week: Column) -> Column:
    return F.array_contains("weeks", week)
