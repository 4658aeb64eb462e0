from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from metricloom.operators.anomalies import BandRule, iqr_bands
from metricloom.plans.monitoring import anomaly_alert_check
from metricloom.sources.outbox import AlertOutbox
from tests.support import make_action


@pytest.mark.parametrize("rule", [BandRule(), BandRule(width=1.5, slots=5)])
def test_causal_band_matches_centred_band_of_truncated_series(spark, rule):
    values = pd.Series(np.random.default_rng(2).integers(0, 50, 25), dtype=float)
    values[11] = np.nan
    rows = [
        (end, ts, None if np.isnan(values[ts]) else float(values[ts]))
        for end in range(25)
        for ts in range(end + 1)
    ]
    slots = spark.createDataFrame(rows, "end int, ts int, x double")
    bands = iqr_bands(slots, ["end"], ["x"], rule).orderBy("end", "ts").toPandas()
    full_series = bands[bands.end == 24]
    last_slots = bands[bands.end == bands.ts]

    trailing_window = values.rolling(rule.slots, closed="left")
    assert np.allclose(full_series.q25, trailing_window.quantile(0.25), equal_nan=True)
    assert np.allclose(full_series.q75, trailing_window.quantile(0.75), equal_nan=True)
    assert np.allclose(
        full_series[["causal_low", "causal_up"]],
        last_slots[["low", "up"]],
        equal_nan=True,
    )


def test_spike_raises_one_alert_across_repeated_runs(spark, source_of, output):
    start = datetime(2025, 5, 22, 17, 45)
    feed = [
        make_action(1, start + timedelta(minutes=15 * slot))
        for slot, views in enumerate([10, 12, 11, 13, 100])
        for _ in range(views)
    ]
    source = source_of(feed_actions=feed)

    check_results = anomaly_alert_check(spark, source, output=output).collect()
    anomaly_alert_check(spark, source, now=datetime(2025, 5, 22, 19, 20), output=output)

    (alert,) = (row for row in check_results if row.is_alert)
    assert (alert.metric, alert.low, alert.up) == ("views", 1.75, 21.25)
    outbox_df = AlertOutbox(spark, f"{output}/alerts").read()
    assert [row.body.splitlines() for row in outbox_df.collect()] == [
        [
            "Anomaly on 2025-05-22, 18:45-19:00",
            "Metric: views",
            "Current value: 100",
            "Previous value: 13",
            "Deviation: -669.23%",
        ]
    ]
    charts = spark.read.parquet(f"{output}/alert_charts")
    assert [row.metric for row in charts.collect()] == ["views"] * 5
