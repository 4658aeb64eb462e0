"""Streaming jobs for daily metrics, weekly audience and experiment results from the feed log.

Late rows are always counted, so no watermark could evict state. These queries are therefore
stateless and keep per-user data in a table partitioned by day, week or hash bucket. Each batch is
merged into the partitions it touches, and only their aggregates are recomputed.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricloom import defaults
from metricloom.functions.dates import ONE_WEEK, DateRange, week_start
from metricloom.operators import audience
from metricloom.operators.arms import Arms, pivot_arms, partial_moments, pooled_moments
from metricloom.operators.ctr import cumulative_user_ctr
from metricloom.operators.groups import (
    create_labels_df,
    build_sum_aggregates,
    union_all,
)
from metricloom.operators.kpis import (
    aggregate_feed_by_user_day,
    compute_kpis_from_user_days,
)
from metricloom.operators.significance import apply_test
from metricloom.sources.merged_table import NUM_BUCKETS, UpsertTable, hash_bucket_sql
from metricloom.sources.sinks import write_table
from metricloom.sources.storage import HadoopFolder, resolve_output_folder
from metricloom.sources.tables import with_event_date
from metricloom.streaming.replay import DEFAULT_BATCHES, replay_logs
from metricloom.streaming.runner import merge_batch, start_stream

_USER_DAYS_SCHEMA = "event_date date, user_id bigint, views bigint, likes bigint"
_MOMENTS_SCHEMA = """
    bucket string, through_date date, exp_group int, n bigint, mean double, squares double,
    low double, high double"""


def daily_kpis_table(spark: SparkSession, output: str) -> UpsertTable:
    schema = "event_date date, dau bigint, views bigint, likes bigint, ctr double"
    return UpsertTable(spark, f"{output}/daily_kpis", schema)


def start_daily_kpis(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each day's exact DAU, views, likes and CTR into `daily_kpis`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        path = f"{output}/daily_kpis/users"
        users = UpsertTable(spark, path, _USER_DAYS_SCHEMA, _sum_actions, "event_date")
        merge_batch(
            users, aggregate_feed_by_user_day(with_event_date(batch_df)), batch_id
        )

        def recompute_kpis(days: list[str]) -> DataFrame:
            return compute_kpis_from_user_days(users.read(days))

        _refresh(daily_kpis_table(spark, output), "event_date", users, recompute_kpis)

    return start_stream(
        feed, "append", upsert_batch, f"{output}/daily_kpis/checkpoint", interval
    )


def stream_daily_kpis(
    spark: SparkSession,
    source: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Replay the feed log through the daily metrics stream and return its output table.

    The table holds each day's exact DAU, views, likes and CTR, computed without rescanning the log.
    """
    output = resolve_output_folder(spark, output, "stream_daily_kpis")
    columns = {"feed_actions": ("user_id", "action", "time")}
    folder = f"{output}/daily_kpis/replay"
    replay_logs(
        spark,
        source,
        columns,
        folder,
        batches,
        partial(start_daily_kpis, output=output),
    )
    return daily_kpis_table(spark, output).read()


def weekly_audience_table(spark: SparkSession, output: str) -> UpsertTable:
    count_fields = ", ".join(f"{status}_users bigint" for status in audience.STATUSES)
    return UpsertTable(
        spark, f"{output}/audience_flow", f"week_start date, {count_fields}"
    )


def start_weekly_audience(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts weekly new, retained and churned user counts into `audience_flow`.

    An event affects the user's status in its own week and the next, so both are recomputed.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        path = f"{output}/audience_flow/users"
        users = UpsertTable(spark, path, "week date, user_id bigint", part="week")
        merge_batch(
            users,
            batch_df.select(week_start("time").alias("week"), "user_id"),
            batch_id,
        )

        def recompute_audience(changed_weeks: list[str]) -> DataFrame:
            weeks = {
                date.fromisoformat(week) + offset * ONE_WEEK
                for week in changed_weeks
                for offset in (0, 1)
            }
            visits = users.read(
                weeks | {week - ONE_WEEK for week in weeks - {date.min}}
            )
            counts = audience.weekly_audience(
                visits.withColumnRenamed("week", "event_date")
            )
            return audience.audience_by_status(
                counts.filter(F.col("week_start").isin(weeks))
            )

        _refresh(
            weekly_audience_table(spark, output),
            "week_start",
            users,
            recompute_audience,
        )

    return start_stream(
        feed, "append", upsert_batch, f"{output}/audience_flow/checkpoint", interval
    )


def stream_weekly_audience(
    spark: SparkSession,
    source: str,
    *,
    start: date = defaults.LAUNCH_DATE,
    run_date: date = defaults.RUN_DATE,
    batches: int = DEFAULT_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Replay the feed log through the audience stream and return the full weeks since `start`.

    The counts match `weekly_audience`, pivoted to one column per status.
    """
    output = resolve_output_folder(spark, output, "stream_weekly_audience")
    columns = {"feed_actions": ("user_id", "time")}
    folder = f"{output}/audience_flow/replay"
    start_query = partial(start_weekly_audience, output=output)
    replay_logs(spark, source, columns, folder, batches, start_query)
    weeks = audience.full_weeks(start, run_date)
    return (
        weekly_audience_table(spark, output).read().filter(weeks.has_date("week_start"))
    )


def start_ctr_monitor(
    feed: DataFrame,
    output: str,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Start a query that writes a daily Welch's t-test on cumulative CTR to `ctr_monitor/rows`.

    Users are hashed into `buckets` partitions, and the test pools the per-bucket moments. The
    p-values are not corrected for sequential testing.
    """
    experiment_arms = Arms("exp_group", *arms)
    folder = f"{output}/ctr_monitor"

    def write_test_results(moments: UpsertTable) -> None:
        write_table(
            _compute_daily_welch_tests(moments.read(), period, experiment_arms),
            f"{folder}/rows",
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        schema = f"exp_group int, {_USER_DAYS_SCHEMA}"
        bucket_expr = hash_bucket_sql("user_id", buckets)
        users = UpsertTable(spark, f"{folder}/users", schema, _sum_actions, bucket_expr)
        merge_batch(
            users,
            aggregate_feed_by_user_day(with_event_date(batch_df), ["exp_group"]),
            batch_id,
        )

        def recompute_moments(changed_buckets: list[str]) -> DataFrame:
            user_ctr = cumulative_user_ctr(
                users.read(changed_buckets), period, ["exp_group"]
            )
            user_ctr = user_ctr.withColumn("bucket", F.expr(users.part).cast("string"))
            return partial_moments(
                user_ctr, "ctr", ["bucket", "through_date", "exp_group"]
            )

        moments = UpsertTable(spark, f"{folder}/moments", _MOMENTS_SCHEMA)
        _refresh(moments, "bucket", users, recompute_moments)
        write_test_results(moments)

    if not HadoopFolder(feed.sparkSession, f"{folder}/rows").has("_SUCCESS"):
        write_test_results(
            UpsertTable(feed.sparkSession, f"{folder}/moments", _MOMENTS_SCHEMA)
        )
    experiment_events = feed.filter(experiment_arms.has_row() & period.has_time("time"))
    return start_stream(
        experiment_events, "append", upsert_batch, f"{folder}/checkpoint", interval
    )


def stream_ctr_monitor(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
    batches: int = DEFAULT_BATCHES,
    buckets: int = NUM_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Replay the feed log through the experiment monitor and return its test results.

    Each row is Welch's t-test on user CTR from the first day of the experiment through that day.
    """
    output = resolve_output_folder(spark, output, "stream_ctr_monitor")
    columns = {"feed_actions": ("user_id", "action", "time", "exp_group")}
    start_query = partial(
        start_ctr_monitor, output=output, period=period, arms=arms, buckets=buckets
    )
    replay_logs(
        spark, source, columns, f"{output}/ctr_monitor/replay", batches, start_query
    )
    return spark.read.parquet(f"{output}/ctr_monitor/rows")


def _sum_actions(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.drop("views", "likes").columns).agg(
        *build_sum_aggregates("views", "likes")
    )


def _refresh(
    target: UpsertTable,
    key: str,
    users: UpsertTable,
    recompute: Callable[[list[str]], DataFrame],
) -> None:
    """Recompute aggregates for changed `users` partitions and upsert them into `target` by `key`.

    `target` records the last `users` version it processed, so it catches up after an interruption.
    """
    if changed_partitions := users.changed_since(
        target.progress.get("users_version", 0)
    ):
        updates = recompute(changed_partitions).withColumn("is_fresh", F.lit(True))
        combined = updates.unionByName(
            target.read().withColumn("is_fresh", F.lit(False))
        )
        is_current = F.col("is_fresh") == F.max("is_fresh").over(
            Window.partitionBy(key)
        )
        rows = combined.withColumn("is_current", is_current).filter("is_current")
        target.replace(rows, users_version=users.version)


def _compute_daily_welch_tests(
    moments: DataFrame, period: DateRange, arms: Arms
) -> DataFrame:
    """Run Welch's t-test for every day of the experiment, including days with no users yet."""
    date_spine = create_labels_df(moments.sparkSession, "through_date", period)
    arm_moments = union_all(
        [pooled_moments(moments, ["through_date", arms.column]), date_spine]
    )
    results = apply_test(pivot_arms(arm_moments, arms, ["through_date"]), "welch")
    t_stat = F.col("statistic").alias("t")
    return results.select(
        "through_date", "n_1", "n_2", "mean_1", "mean_2", t_stat, "df", "p_value"
    )
