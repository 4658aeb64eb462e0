"""Jobs for active user counts, weekly retention and churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metricloom import defaults
from metricloom.operators import audience
from metricloom.sources.tables import read_feed, read_messages


def weekly_audience(
    spark: SparkSession,
    source: str,
    *,
    start: date = defaults.LAUNCH_DATE,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Return exact counts of new, retained and churned feed users per full week since `start`.

    Shows whether growth comes from retention or acquisition. Any user inactive in the previous week
    counts as `new`. Churned (`gone`) users are reported as negative counts.
    """
    weeks = audience.full_weeks(start, run_date)
    feed = read_feed(spark, source, audience.include_previous_week(weeks))
    return audience.weekly_audience(feed, weeks)


def weekly_audience_approx(
    spark: SparkSession,
    source: str,
    *,
    start: date = defaults.LAUNCH_DATE,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Estimate new, retained and churned feed users per full week since `start` using sketches.

    Every week includes all three statuses. Each count is exact up to 16,384 users and has a
    relative standard error of 0.8% above that.
    """
    weeks = audience.full_weeks(start, run_date)
    feed = read_feed(spark, source, audience.include_previous_week(weeks))
    return audience.approximate_weekly_audience(feed, weeks)


def user_visit_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's active feed weeks and number of reactivations after a gap.

    `weeks` lists week start dates (Mondays). `weekly_audience` counts each reactivation as `new`.
    """
    return audience.visit_history(read_feed(spark, source))


def active_users_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for the feed, messenger and whole app.

    `users` has a standard error of 0.8%, and `events` is exact. Users of both products are counted
    once for `app`. Receiving a message does not count as activity.
    """
    logs = {"feed": read_feed(spark, source), "messages": read_messages(spark, source)}
    return audience.approximate_active_users(logs)
