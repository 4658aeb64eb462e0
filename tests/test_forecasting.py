from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom import defaults
from metricloom.functions.dates import DateRange
from metricloom.operators.forecasting import posterior

START_DATE = defaults.LAUNCH_DATE
HISTORY_DAYS = 82
WEEKLY_SEASONALITY = np.array([90, 60, -50, -40, -30, -30, 0])
EVENT_EFFECTS = {"adv": 300, "flashmob": 500, "fall": -400}
EVENT_DAYS = {name: (days.first, days.last) for name, days in defaults.EVENTS.items()}


def make_noiseless_series(num_days):
    """Build a noiseless series with a linear trend, weekly seasonality and three event effects."""
    day = np.arange(num_days)
    values = 1000 + 4.0 * day + WEEKLY_SEASONALITY[day % 7]
    for name, (first, last) in EVENT_DAYS.items():
        values[
            (first - START_DATE).days : (last - START_DATE).days + 1
        ] += EVENT_EFFECTS[name]
    return values


def make_noisy_series(seed, num_days=HISTORY_DAYS):
    return make_noiseless_series(num_days) + np.random.default_rng(seed).normal(
        0, 15, num_days
    )


def make_random_walk(seed):
    return 500 + np.random.default_rng(seed).normal(0, 20, HISTORY_DAYS).cumsum()


def make_series_df(spark, histories):
    rows = [
        (key, START_DATE, [float(value) for value in history])
        for key, history in histories.items()
    ]
    return spark.createDataFrame(rows, "key int, start date, history array<double>")


def test_posterior_is_calibrated_and_chains_converge(spark):
    full_series = {key: make_noisy_series(key, HISTORY_DAYS + 14) for key in range(30)}
    series = make_series_df(
        spark, {key: values[:HISTORY_DAYS] for key, values in full_series.items()}
    )
    draws = posterior.sample_posterior(series, ["key"], defaults.EVENTS, 14, seed=1)
    rows = posterior.summarise_posterior(draws, ["key"], defaults.EVENTS, 14).collect()

    forecasts = [row for row in rows if row.quantity == "forecast"]
    actuals = [
        full_series[row.key][(row.forecast_date - START_DATE).days] for row in forecasts
    ]
    effects = [row for row in rows if row.quantity in EVENT_EFFECTS]
    covered = [
        row.lower <= actual <= row.upper
        for row, actual in zip(forecasts, actuals, strict=True)
    ]
    assert 0.85 < np.mean(covered) < 0.97
    assert (
        np.mean(
            [row.lower <= EVENT_EFFECTS[row.quantity] <= row.upper for row in effects]
        )
        > 0.8
    )
    assert all(
        row.converged and row.effective_draws > 50 for row in forecasts + effects
    )


def test_flags_unconverged_chains(spark):
    series = make_series_df(spark, {1: make_noisy_series(1)})
    draws = posterior.sample_posterior(series, ["key"], {}, 1, 1, warmup=50, samples=50)
    scaled_draws = draws.withColumn("sigma", F.col("sigma") * F.col("chain"))
    summary = posterior.summarise_posterior(scaled_draws, ["key"], {}, 1, samples=50)
    assert not summary.filter("quantity = 'sigma'").first().converged
