"""Damped-trend exponential smoothing as a Spark expression, with fixed weights and no fitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.operators.forecasting.model import DAMPING, SEASON
from metricloom.operators.forecasting.series import array_mean


def smooth_series(
    series: DataFrame,
    by: Sequence[str],
    horizon: int,
    *,
    damping: float = DAMPING,
    level_weight: float = 0.3,
    slope_weight: float = 0.1,
    season_weight: float = 0.2,
) -> DataFrame:
    """Return the `actual` value, `prediction` and updated `level` per series and `event_date`.

    The level is initialised to the first week's mean, and the slope and seasonal terms to 0. The
    forecast extends `horizon` days past the history, where `actual` is null and the error is 0.
    """

    def build_state(level: Column, slope: Column, week: Column, days: Column) -> Column:
        return F.struct(
            level.alias("level"),
            slope.alias("slope"),
            week.alias("week"),
            days.alias("days"),
        )

    def update_state(state: Column, actual: Column) -> Column:
        """Advance one day. `week` is a queue of seasonal terms, with the current day's first."""
        trend = state.level + damping * state.slope
        prediction = trend + state.week[0]
        error = F.coalesce(actual - prediction, F.lit(0.0))
        level = trend + level_weight * error
        season = state.week[0] + (1 - level_weight) * season_weight * error
        day_result = F.struct(
            actual.alias("actual"), prediction.alias("prediction"), level.alias("level")
        )
        return build_state(
            level,
            damping * state.slope + level_weight * slope_weight * error,
            F.concat(F.slice(state.week, 2, SEASON - 1), F.array(season)),
            F.concat(state.days, F.array(day_result)),
        )

    initial_state = build_state(
        array_mean(F.slice("history", 1, SEASON)),
        F.lit(0.0),
        F.array_repeat(F.lit(0.0), SEASON),
        F.array().cast(
            "array<struct<actual: double, prediction: double, level: double>>"
        ),
    )
    values = F.concat("history", F.array_repeat(F.lit(None).cast("double"), horizon))
    days = F.posexplode(F.aggregate(values, initial_state, update_state).days).alias(
        "offset", "day"
    )
    return series.select(*by, "start", days).select(
        *by, F.date_add("start", "offset").alias("event_date"), "day.*"
    )
