"""Streaming jobs for 15-minute metrics and anomaly alerts from the feed and messenger logs.

Late rows are accepted or dropped based only on their own `time` and `loaded_at`, so results do not
depend on micro-batch boundaries. Each log must arrive in `loaded_at` order, but one may lag behind
the other by any amount.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricloom.functions.dates import (
    ONE_DAY,
    SLOT_DURATION,
    month_start,
    ordinal_seconds,
    truncate_to_slot,
    slot_start,
    timestamp_ntz_literal,
)
from metricloom.operators import anomalies
from metricloom.operators.anomalies import DEFAULT_RULE, BandRule
from metricloom.operators.ctr import action_counts
from metricloom.operators.groups import build_sum_aggregates, union_all
from metricloom.sources.merged_table import UpsertTable
from metricloom.sources.outbox import AlertOutbox, StallOutbox
from metricloom.sources.storage import resolve_output_folder
from metricloom.streaming.replay import DEFAULT_BATCHES, replay_logs
from metricloom.streaming.runner import (
    merge_batch,
    start_stream,
    aggregate_users_and_totals,
)

# How long to wait for late rows after a slot ends before evaluating it.
GRACE_PERIOD = timedelta(minutes=15)

# A log is considered stalled when it lags this far behind the other.
STALL_TIMEOUT = timedelta(hours=1)

_REPLAYED_COLUMNS = {
    "feed_actions": ("user_id", "action", "time"),
    "message_actions": ("user_id", "time"),
}
_SLOTS_SCHEMA = """
    ts timestamp_ntz, users_feed bigint, users_message bigint, views bigint, likes bigint,
    ctr double, messages_sent bigint, feed_loaded_at timestamp_ntz,
    messages_loaded_at timestamp_ntz, month date"""
_LOADED_AT_COLUMNS = ("feed_loaded_at", "messages_loaded_at")
_RUNNING_TOTAL_COLUMNS = ("views", "likes", "messages_sent", *_LOADED_AT_COLUMNS)


def start_slot_metrics(
    feed: DataFrame, messages: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts one row per slot into `slot_metrics`.

    A row is counted if it is loaded no later than the day after its event date. A slot's state is
    evicted once both logs' watermarks, within one run of the query, rule out any more such rows.
    """
    is_on_time = F.datediff(F.to_date("loaded_at"), F.to_date("ts")) <= 1
    updates = _aggregate_slot_updates(
        feed, messages, is_on_time, longest_wait=2 * ONE_DAY
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            _slots_table(batch_df.sparkSession, f"{output}/slot_metrics"),
            batch_df,
            batch_id,
        )

    return start_stream(
        updates, "update", upsert_batch, f"{output}/slot_metrics/checkpoint", interval
    )


def read_slot_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored metrics for slots with feed activity."""
    return _select_slot_metrics(_slots_table(spark, f"{output}/slot_metrics").read())


def stream_slot_metrics(
    spark: SparkSession,
    source: str,
    *,
    batches: int = DEFAULT_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Replay both logs through the 15-minute metrics stream and return its output table.

    The metrics match `slot_metrics`, excluding rows loaded later than the day after the event.
    """
    output = resolve_output_folder(spark, output, "stream_slot_metrics")
    start_query = partial(start_slot_metrics, output=output)
    replay_logs(
        spark,
        source,
        _REPLAYED_COLUMNS,
        f"{output}/slot_metrics/replay",
        batches,
        start_query,
    )
    return read_slot_metrics(spark, output)


def live_alerts(spark: SparkSession, output: str) -> AlertOutbox:
    return AlertOutbox(spark, f"{output}/live_alerts")


def start_anomaly_alerts(
    feed: DataFrame,
    messages: DataFrame,
    output: str,
    rule: BandRule = DEFAULT_RULE,
    interval: str | None = None,
    stall_after: timedelta = STALL_TIMEOUT,
) -> StreamingQuery:
    """Start a query that detects anomalous slots and posts alerts to `live_alerts`.

    Each slot is evaluated once, after both logs have passed its grace period. An idle log blocks
    evaluation, as its rows may still arrive. When it lags the other by `stall_after`, one message
    is posted to `stalled_logs`. Evaluation resumes when the log catches up, or can be forced with
    `evaluate_pending_slots`.
    """
    is_on_time = F.col("loaded_at") <= F.col("ts") + (SLOT_DURATION + GRACE_PERIOD)
    updates = _aggregate_slot_updates(
        feed, messages, is_on_time, longest_wait=SLOT_DURATION + GRACE_PERIOD
    )

    def upsert_and_evaluate(batch_df: DataFrame, batch_id: int) -> None:
        table = _slots_table(batch_df.sparkSession, f"{output}/alert_slots")
        merge_batch(table, batch_df, batch_id)
        slots = table.read()
        first_loaded_at, *high_watermarks = slots.agg(
            F.min(F.least(*_LOADED_AT_COLUMNS)), *map(F.max, _LOADED_AT_COLUMNS)
        ).first()
        for log_name, high_watermark in zip(
            _REPLAYED_COLUMNS, high_watermarks, strict=True
        ):
            if (
                first_loaded_at
                and max(filter(None, high_watermarks))
                - (high_watermark or first_loaded_at)
                >= stall_after
            ):
                StallOutbox(batch_df.sparkSession, output).post(
                    log_name, high_watermark or first_loaded_at
                )
        if all(high_watermarks):
            # More rows with the same `loaded_at` may still arrive, so exclude that timestamp.
            complete_through = min(high_watermarks) - timedelta.resolution
            _post_slot_alerts(
                slots,
                output,
                rule,
                through=truncate_to_slot(
                    complete_through - GRACE_PERIOD - SLOT_DURATION
                ),
            )

    checkpoint = f"{output}/alert_slots/checkpoint"
    return start_stream(updates, "update", upsert_and_evaluate, checkpoint, interval)


def evaluate_pending_slots(
    spark: SparkSession,
    output: str,
    rule: BandRule = DEFAULT_RULE,
    through: datetime | None = None,
) -> None:
    """Evaluate pending slots up to the one containing `through`. The stream must be stopped.

    Omit `through` only after the input has ended: the default includes future-dated slots caused
    by clock skew, and slots earlier than an evaluated one are never revisited.
    """
    slots = _slots_table(spark, f"{output}/alert_slots").read()
    through = through or slots.agg(F.max("ts")).first()[0]
    if through is not None:
        _post_slot_alerts(slots, output, rule, truncate_to_slot(through))


def stream_anomaly_alerts(
    spark: SparkSession,
    source: str,
    *,
    rule: BandRule = DEFAULT_RULE,
    batches: int = DEFAULT_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Replay both logs through the alert stream, evaluate pending slots and return the alerts.

    Each slot is evaluated once, after a 15-minute grace period for late rows.
    """
    output = resolve_output_folder(spark, output, "stream_anomaly_alerts")
    start_query = partial(start_anomaly_alerts, output=output, rule=rule)
    replay_logs(
        spark,
        source,
        _REPLAYED_COLUMNS,
        f"{output}/alert_slots/replay",
        batches,
        start_query,
    )
    evaluate_pending_slots(spark, output, rule)
    return live_alerts(spark, output).read().select(*anomalies.ALERT_COLUMNS)


def _aggregate_slot_updates(
    feed: DataFrame, messages: DataFrame, is_on_time: Column, longest_wait: timedelta
) -> DataFrame:
    """Compute each log's newly seen users and the running totals per slot for each batch."""
    logs = (
        feed.select(
            "time", "loaded_at", "user_id", "action", F.lit(True).alias("in_feed")
        ),
        messages.select("time", "loaded_at", "user_id", F.lit(False).alias("in_feed")),
    )
    filtered_logs = (
        log.withColumn("ts", slot_start("time")).filter(is_on_time) for log in logs
    )
    events = union_all(
        _with_watermark(log, longest_wait + SLOT_DURATION) for log in filtered_logs
    )

    in_feed = F.col("in_feed")
    loaded_at = F.col("loaded_at")
    new_users = F.col("new_users")
    return aggregate_users_and_totals(
        events,
        ["expiry_clock", "ts", "in_feed"],
        *action_counts(),
        F.count_if(~in_feed).alias("messages_sent"),
        F.max(F.when(in_feed, loaded_at)).alias("feed_loaded_at"),
        F.max(F.when(~in_feed, loaded_at)).alias("messages_loaded_at"),
    ).withColumns(
        {
            "users_feed": F.when(in_feed, new_users),
            "users_message": F.when(~in_feed, new_users),
        }
    )


def _with_watermark(log: DataFrame, delay: timedelta) -> DataFrame:
    """Add a watermark to one log. Spark evicts state using the minimum watermark across logs.

    Rows timestamped after their load time are caused by device clock skew. They are counted but
    do not advance the watermark, as a single one could evict slots that are still open.
    """
    # A watermark needs a zoned timestamp and starts at the Unix epoch, so map every slot after it.
    log = log.withColumn("expiry_clock", F.timestamp_seconds(ordinal_seconds("ts")))
    has_valid_ts = F.col("ts") <= F.col("loaded_at")
    threshold = f"{delay.total_seconds():.0f} seconds"
    return (
        log.filter(has_valid_ts)
        .withWatermark("expiry_clock", threshold)
        .union(log.filter(~has_valid_ts))
    )


def _slots_table(spark: SparkSession, path: str) -> UpsertTable:
    def merge_slot_rows(df: DataFrame) -> DataFrame:
        totals = [F.max(column).alias(column) for column in _RUNNING_TOTAL_COLUMNS]
        slots = df.groupBy("ts").agg(
            *build_sum_aggregates("users_feed", "users_message"), *totals
        )
        return anomalies.with_ctr_percent(slots).withColumn("month", month_start("ts"))

    return UpsertTable(spark, path, _SLOTS_SCHEMA, merge_slot_rows, part="month")


def _select_slot_metrics(slots: DataFrame) -> DataFrame:
    return slots.filter(F.col("users_feed") > 0).select("ts", *anomalies.SLOT_METRICS)


def _post_slot_alerts(
    slots: DataFrame, output: str, rule: BandRule, through: datetime
) -> None:
    """Post alerts for slots since the last evaluation, up to the one starting at `through`."""
    outbox = live_alerts(slots.sparkSession, output)
    last_evaluated = outbox.judged_through() or datetime.min
    if through <= last_evaluated:
        return
    metrics = _select_slot_metrics(slots)
    is_due = (F.col("ts") > timestamp_ntz_literal(last_evaluated)) & (
        F.col("ts") <= timestamp_ntz_literal(through)
    )
    evaluated_slots = metrics.filter(
        F.col("ts") <= timestamp_ntz_literal(last_evaluated)
    )
    lookback_slots = evaluated_slots.orderBy(F.desc("ts")).limit(rule.history)
    bands = anomalies.iqr_bands(lookback_slots.union(metrics.filter(is_due)), rule=rule)
    outbox.post(
        anomalies.format_alert_messages(
            anomalies.flag_anomalous_slots(bands).filter(is_due)
        ),
        through,
    )
