"""App metrics per 15-minute slot, with anomaly detection based on the interquartile range (IQR)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import SLOT_DURATION, format_hour_minute, slot_start
from metricloom.functions.ratios import divide_half_even
from metricloom.functions.text import NO_DATA, format_metric_value
from metricloom.operators.ctr import action_counts

SLOT_METRICS = ("users_feed", "users_message", "views", "likes", "ctr", "messages_sent")
ALERT_COLUMNS = (
    "metric",
    "ts",
    "current_value",
    "previous_value",
    "low",
    "up",
    "deviation_pct",
)

# Prevents floating-point error at a band boundary from triggering an alert.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BandRule:
    """Settings for a band extending `width` IQRs beyond the quartiles of the last `slots` values.

    The bounds are smoothed with a moving average of the same window size to limit sudden changes.
    """

    width: float = 6
    slots: int = 4

    @property
    def history(self) -> int:
        """Number of preceding slots required to evaluate a slot."""
        return self.slots + self.slots // 2


DEFAULT_RULE = BandRule()


def slot_metrics(
    feed: DataFrame, messages: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the six metrics for each slot with feed events; `ts` is the slot start."""

    def aggregate_by_slot(
        events: DataFrame, users_alias: str, *counters: Column
    ) -> DataFrame:
        slots = events.withColumn("ts", slot_start("time")).groupBy(*by, "ts")
        return slots.agg(F.count_distinct("user_id").alias(users_alias), *counters)

    feed_counts = aggregate_by_slot(feed, "users_feed", *action_counts())
    message_counts = aggregate_by_slot(
        messages, "users_message", F.count("*").alias("messages_sent")
    )
    counts = feed_counts.join(message_counts, [*by, "ts"], "left")
    return with_ctr_percent(
        counts.fillna(0, ["users_message", "messages_sent"])
    ).select(*by, "ts", *SLOT_METRICS)


def with_ctr_percent(counts: DataFrame) -> DataFrame:
    """Add `ctr` as a percentage rounded to two decimals, or null if there are no views."""
    return counts.withColumn(
        "ctr", divide_half_even(10_000 * F.col("likes"), F.col("views")) / 100
    )


def iqr_bands(
    slots: DataFrame,
    by: Sequence[str] = (),
    metrics: Sequence[str] = SLOT_METRICS,
    rule: BandRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute rolling quartiles and two smoothed IQR bands per `metric` and slot.

    `low` and `up` use a centred window, which suits charts but looks one slot ahead. `causal_low`
    and `causal_up` use a trailing window for live checks, so later slots never change them. Windows
    are row-based, so gaps are skipped. A series has at most 96 rows a day, regardless of traffic.
    """
    values = [F.col(metric).cast("double").alias(metric) for metric in metrics]
    series_window = Window.partitionBy(*by, "metric").orderBy("ts")
    lags = [
        F.lag("current_value", offset).over(series_window)
        for offset in range(1, rule.slots + 1)
    ]
    margin = rule.width * (F.col("q75") - F.col("q25"))
    lower_bound = F.col("q25") - margin
    upper_bound = F.col("q75") + margin
    centred_window = series_window.rowsBetween(
        -(rule.slots // 2), (rule.slots - 1) // 2
    )
    trailing_window = series_window.rowsBetween(-(rule.slots // 2), 0)
    return (
        slots.unpivot([*by, "ts"], values, "metric", "current_value")
        .withColumns(
            {"previous_value": lags[0], "recent": F.sort_array(F.array(*lags))}
        )
        .withColumns(
            {"q25": _quantile(0.25, rule.slots), "q75": _quantile(0.75, rule.slots)}
        )
        .select(*by, "metric", "ts", "current_value", "previous_value", "q25", "q75")
        .withColumns(
            {
                "low": F.avg(lower_bound).over(centred_window),
                "up": F.avg(upper_bound).over(centred_window),
                "causal_low": F.avg(lower_bound).over(trailing_window),
                "causal_up": F.avg(upper_bound).over(trailing_window),
            }
        )
    )


def _quantile(probability: float, size: int) -> Column:
    """Return an interpolated quantile of the sorted array `recent`, or null if it has any nulls."""
    recent = F.col("recent")
    position = probability * (size - 1)
    lower = recent[math.floor(position)]
    upper = recent[math.ceil(position)]
    return F.when(recent[0].isNotNull(), lower + (upper - lower) * (position % 1))


def flag_anomalous_slots(bands: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag `iqr_bands` rows outside their causal band; null values or bands are never flagged.

    `deviation_pct` is the percentage decrease from the previous value, so an increase is negative.
    """
    value = F.col("current_value")
    lower_bound = F.col("causal_low")
    upper_bound = F.col("causal_up")
    is_outlier = (value < lower_bound - _TOLERANCE) | (value > upper_bound + _TOLERANCE)
    return bands.select(
        *by,
        "metric",
        "ts",
        value,
        "previous_value",
        lower_bound.alias("low"),
        upper_bound.alias("up"),
        (100 * (1 - F.try_divide(value, "previous_value"))).alias("deviation_pct"),
        F.coalesce(is_outlier, F.lit(False)).alias("is_alert"),
    )


def format_alert_messages(flagged_slots: DataFrame) -> DataFrame:
    """Filter `flag_anomalous_slots` output to alerts and add the message text as `body`."""
    deviation = F.col("deviation_pct")
    body = F.format_string(
        "Anomaly on %s, %s-%s\nMetric: %s\nCurrent value: %s\nPrevious value: %s\nDeviation: %s",
        F.to_date("ts").cast("string"),
        format_hour_minute("ts"),
        format_hour_minute(F.col("ts") + SLOT_DURATION),
        "metric",
        format_metric_value(F.col("current_value")),
        format_metric_value(F.col("previous_value")),
        F.when(deviation.isNull(), NO_DATA).otherwise(
            F.concat(format_metric_value(deviation), F.lit("%"))
        ),
    )
    return flagged_slots.filter("is_alert").drop("is_alert").withColumn("body", body)
