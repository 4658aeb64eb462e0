"""Batch 15-minute metrics and anomaly alerts. See `metricloom.streaming.slots` for streaming."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom import defaults
from metricloom.functions.dates import (
    ONE_DAY,
    DateRange,
    format_hour_minute,
    truncate_to_slot,
    timestamp_ntz_literal,
)
from metricloom.operators import anomalies
from metricloom.operators.anomalies import DEFAULT_RULE, BandRule
from metricloom.sources.outbox import AlertOutbox
from metricloom.sources.sinks import write_table
from metricloom.sources.storage import materialize, resolve_output_folder
from metricloom.sources.tables import read_feed, read_messages


def slot_metrics(
    spark: SparkSession, source: str, *, now: datetime = defaults.NOW
) -> DataFrame:
    """Compute six feed and messenger metrics for each 15-minute slot that has closed by `now`.

    These time series are the input to anomaly detection. `ctr` is a percentage. Slots with no feed
    rows are excluded.
    """
    return anomalies.slot_metrics(*_read_closed_slot_logs(spark, source, now)).select(
        "ts",
        F.to_date("ts").alias("event_date"),
        format_hour_minute("ts").alias("hm"),
        *anomalies.SLOT_METRICS,
    )


def slot_iqr_bands(
    spark: SparkSession,
    source: str,
    *,
    now: datetime = defaults.NOW,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute centred and causal IQR bands for each metric over the full history.

    The centred bounds `low` and `up` look one slot ahead and are intended for charts. `causal_low`
    and `causal_up` have no look-ahead and match the bounds used by a live check.
    """
    slots = anomalies.slot_metrics(*_read_closed_slot_logs(spark, source, now))
    return anomalies.iqr_bands(slots, rule=rule).drop("previous_value")


def anomaly_alert_check(
    spark: SparkSession,
    source: str,
    *,
    now: datetime = defaults.NOW,
    rule: BandRule = DEFAULT_RULE,
    output: str | None = None,
) -> DataFrame:
    """Check each metric's latest closed slot for anomalies, using data since the start of yesterday.

    Posts one message per alert to `alerts` and writes the alerting metrics' time series and bands
    to `alert_charts`. Both outputs are keyed by slot, so reruns are idempotent.
    """
    logs = _read_closed_slot_logs(spark, source, now, since_yesterday=True)
    bands = materialize(anomalies.iqr_bands(anomalies.slot_metrics(*logs), rule=rule))
    anomaly_flags = anomalies.flag_anomalous_slots(bands)
    (latest_ts,) = bands.agg(F.max("ts")).first()
    if latest_ts is None:
        return anomaly_flags

    anomaly_flags = anomaly_flags.filter(
        F.col("ts") == timestamp_ntz_literal(latest_ts)
    )
    alerts = anomalies.format_alert_messages(anomaly_flags)
    output = resolve_output_folder(spark, output, "anomaly_alert_check")
    charts_path = f"{output}/alert_charts/{AlertOutbox.check_name(latest_ts)}"
    write_table(bands.join(alerts, "metric", "left_semi"), charts_path)
    AlertOutbox(spark, f"{output}/alerts").post(alerts, latest_ts)
    return anomaly_flags


def anomaly_replay_by_city(
    spark: SparkSession,
    source: str,
    *,
    now: datetime = defaults.NOW,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Backtest `rule` per city and return every alert it would have raised.

    Use this to assess how noisy a rule is before deploying it. A positive `deviation_pct` means
    the metric decreased.
    """
    feed, messages = (
        df.dropna(subset="city") for df in _read_closed_slot_logs(spark, source, now)
    )
    slots = anomalies.slot_metrics(feed, messages, ["city"])
    bands = anomalies.iqr_bands(slots, ["city"], rule=rule)
    return (
        anomalies.flag_anomalous_slots(bands, ["city"])
        .filter("is_alert")
        .drop("is_alert")
    )


def _read_closed_slot_logs(
    spark: SparkSession, source: str, now: datetime, *, since_yesterday: bool = False
) -> list[DataFrame]:
    """Read the feed and messenger rows that precede the currently open slot."""
    period = DateRange(now.date() - ONE_DAY if since_yesterday else None, now.date())
    is_closed = F.col("time") < timestamp_ntz_literal(truncate_to_slot(now))
    return [
        reader(spark, source, period).filter(is_closed)
        for reader in (read_feed, read_messages)
    ]
