"""Daily reporting jobs for feed and app KPIs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom import defaults
from metricloom.functions.dates import ONE_DAY, DateRange
from metricloom.operators import kpis
from metricloom.operators.audience import (
    audience_by_status,
    full_weeks,
    weekly_audience,
)
from metricloom.operators.profiling import compute_correlations
from metricloom.sources.files import write_csv
from metricloom.sources.outbox import ReportOutbox
from metricloom.sources.sinks import (
    get_run_date_path,
    write_and_reload,
    write_table,
    write_concurrently,
)
from metricloom.sources.storage import materialize, resolve_output_folder
from metricloom.sources.tables import read_feed, read_messages

FEED_REPORT = "feed_daily"
APP_REPORT = "app_daily"


def feed_week_report(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = defaults.RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Return feed KPIs for the last seven full days, with a `digest` for the previous day.

    Writes the rows to `feed_week` for charting and posts the digest to the outbox. If the previous
    day has no rows, posts a message reporting the missing data instead.
    """
    output = resolve_output_folder(spark, output, "feed_week_report")
    week = DateRange.before(run_date, days=7)
    daily_kpis = kpis.compute_daily_feed_kpis(
        read_feed(spark, source, week)
    ).withColumn(
        "digest", F.when(F.col("event_date") == week.last, kpis.format_feed_digest())
    )
    daily_kpis = write_and_reload(
        daily_kpis, get_run_date_path(f"{output}/feed_week", run_date)
    )
    body = F.coalesce(
        F.max("digest"), F.lit(f"Feed report for {week.last}\nNo rows were logged.")
    )
    ReportOutbox(spark, output).post(
        FEED_REPORT, run_date, daily_kpis.agg(body.alias("body"))
    )
    return daily_kpis


def report_outbox(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = DateRange.before(defaults.RUN_DATE),
    output: str | None = None,
) -> DataFrame:
    """Post a feed digest for each day in `period` and return all feed messages in the outbox.

    Each message's `as_of` date is the day after its event date. Use this job to backfill after
    downtime or to correct old messages. Reposting a day overwrites only that day's message.
    """
    outbox = ReportOutbox(spark, resolve_output_folder(spark, output, "report_outbox"))
    messages = kpis.compute_daily_feed_kpis(read_feed(spark, source, period)).select(
        F.date_add("event_date", 1).alias("as_of"),
        kpis.format_feed_digest().alias("body"),
    )
    outbox.post_all(FEED_REPORT, messages)
    return outbox.read().filter(F.col("report") == FEED_REPORT).drop("part")


def app_daily_report(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = defaults.RUN_DATE,
    start: date = defaults.LAUNCH_DATE,
    output: str | None = None,
) -> DataFrame:
    """Return day-over-day changes in the seven app KPIs for the day before `run_date`.

    Posts a digest to the outbox, exports all daily KPIs to `app_report_csv`, and writes the chart
    tables `week_over_week` and `weekly_audience` (from `start`). A retry overwrites the outputs
    for that run date.
    """
    output = resolve_output_folder(spark, output, "app_daily_report")
    user_days = materialize(kpis.aggregate_feed_by_user_day(read_feed(spark, source)))
    feed_kpis = kpis.compute_kpis_from_user_days(user_days)
    daily_kpis = materialize(
        kpis.compute_daily_app_kpis(feed_kpis, read_messages(spark, source))
    )
    daily_changes = kpis.compare_day_over_day(daily_kpis, run_date - ONE_DAY)
    weekly_comparison = kpis.week_over_week(daily_kpis, run_date)
    audience_counts = audience_by_status(
        weekly_audience(user_days, full_weeks(start, run_date))
    )
    write_concurrently(
        spark,
        lambda: _export_kpis(
            daily_kpis, get_run_date_path(f"{output}/app_report_csv", run_date)
        ),
        lambda: write_table(
            weekly_comparison, get_run_date_path(f"{output}/week_over_week", run_date)
        ),
        lambda: write_table(
            audience_counts, get_run_date_path(f"{output}/weekly_audience", run_date)
        ),
    )
    # Post the message last so that a notifier never reads it before its attachments exist.
    ReportOutbox(spark, output).post(
        APP_REPORT, run_date, kpis.format_app_digest(daily_changes)
    )
    return daily_changes.drop("value_text")


def daily_app_kpis(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Return daily feed and messenger KPIs and export them to `app_kpis.csv`, sorted by date.

    `users_sent` and `users_received` count each day's distinct senders and receivers. Data for the
    latest day may be incomplete.
    """
    daily_kpis = materialize(_load_app_kpis(spark, source))
    _export_kpis(
        daily_kpis,
        f"{resolve_output_folder(spark, output, 'daily_app_kpis')}/app_kpis.csv",
    )
    return daily_kpis


def week_over_week(
    spark: SparkSession, source: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Compare the seven app KPIs for each day of this week with the same weekday last week.

    Matching weekdays controls for weekly seasonality. Rows cover Monday to Sunday, and
    `current_value` is null on and after the run date.
    """
    return kpis.week_over_week(
        _load_app_kpis(spark, source, DateRange.before(run_date, 14)), run_date
    )


def daily_metric_correlation(
    spark: SparkSession,
    source: str,
    *,
    start: date = defaults.LAUNCH_DATE,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Correlate DAU, daily views and daily likes to assess whether one forecast covers them all."""
    daily_kpis = kpis.compute_daily_feed_kpis(
        read_feed(spark, source, DateRange(start, run_date - ONE_DAY))
    )
    return compute_correlations(
        daily_kpis, ["dau", "views", "likes"]
    ).withColumnRenamed("rows", "days")


def _load_app_kpis(
    spark: SparkSession, source: str, period: DateRange | None = None
) -> DataFrame:
    feed = read_feed(spark, source, period)
    messages = read_messages(spark, source, period)
    return kpis.compute_daily_app_kpis(kpis.compute_daily_feed_kpis(feed), messages)


def _export_kpis(days: DataFrame, path: str) -> None:
    write_csv(days.orderBy("event_date"), path)
