import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metricloom.operators import resampling
from metricloom.operators.arms import Arms
from metricloom.plans import feed_experiment, splits
from metricloom.plans.feed_experiment_sql import (
    CTR_BUCKETS,
    DAILY_USER_CTR,
    USER_SMOOTHED_CTR,
)
from metricloom.plans.splits_sql import UNTREATED_USERS
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def test_calibration_matches_sampling_without_replacement(spark, large_source, output):
    result = splits.aa_calibration(spark, large_source, output=output).toPandas()
    users = run_sql(large_source, UNTREATED_USERS).to_pandas()

    assert sorted(result.replicate) == list(range(1, 10_001))
    for group in (2, 3):
        values = users.ctr[users.hash_group == group]
        means = result[f"mean_{group}"]
        variance = values.var() / 500 * (1 - 500 / len(values))
        assert set(result[f"n_{group}"]) == {500}
        assert abs(means.mean() - values.mean()) < 5 * np.sqrt(variance / 10_000)
        assert means.var() == pytest.approx(variance, rel=0.08)
    assert abs(result.mean_2.corr(result.mean_3)) < 0.05
    assert set(result.false_positive_rate) == {(result.p_value < 0.05).mean()}

    histogram = (
        spark.read.parquet(f"{output}/p_value_histogram").orderBy("bin").toPandas()
    )
    assert list(histogram.replicates) == list(
        np.histogram(result.p_value, 50, (0, 1))[0]
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_samples_have_no_duplicates_and_use_half_of_small_arm(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(resampling, "_BROADCAST_UNITS", broadcast_limit)
    units_df = spark.range(19).select(
        "id", (F.col("id") < 12).alias("big"), F.col("id").alias("x")
    )
    arms = Arms("big", True, False)
    samples_df = resampling.draw_repeated_samples(
        units_df, arms, "id", "x", 200, 10, seed=-4
    )
    sizes_df = samples_df.groupBy("replicate", "big").agg(
        F.count("x"), F.count_distinct("x")
    )

    assert {row[1:] for row in collect_sorted_rows(sizes_df)} == {
        (True, 10, 10),
        (False, 3, 3),
    }
    assert samples_df.select("x").distinct().count() == 19


def test_bootstrap_sums_have_poisson_moments(spark, odd_source):
    result = feed_experiment.ctr_poisson_bootstrap(spark, odd_source).toPandas()
    units = run_sql(odd_source, USER_SMOOTHED_CTR).to_pandas()

    assert sorted(result.replicate) == list(range(1, 2001))
    for arm in (1, 2):
        counts = units.loc[units.exp_group == arm, ["likes", "views"]].to_numpy()
        sums = result[[f"likes_{arm}", f"views_{arm}"]].to_numpy()
        covariance = counts.T @ counts
        assert np.all(
            abs(sums.mean(0) - counts.sum(0))
            < 5 * np.sqrt(covariance.diagonal() / 2000)
        )
        assert np.allclose(np.cov(sums.T), covariance, rtol=0.2)
    assert np.allclose(result.ctr_diff, result.likes_2 / result.views_2 - result.ctr_1)


def test_bootstrap_interval_summarises_the_replicates(spark, sample_source):
    replicates = feed_experiment.ctr_poisson_bootstrap(spark, sample_source).toPandas()
    rows = feed_experiment.ctr_bootstrap_interval(spark, sample_source).collect()

    assert len(rows) == 3
    for row in rows:
        values = replicates[row.quantity]
        expected = (2000, values.mean(), values.std(), *values.quantile([0.025, 0.975]))
        assert row[1:] == pytest.approx(expected)


def test_empty_input_still_produces_replicates(spark, empty_source):
    bootstrap_df = feed_experiment.ctr_poisson_bootstrap(
        spark, empty_source, replicates=2
    )
    calibration_df = splits.aa_calibration(spark, empty_source, replicates=2)

    assert collect_sorted_rows(bootstrap_df) == [
        (replicate, 0, 0, 0, 0, None, None, None) for replicate in (1, 2)
    ]
    assert collect_sorted_rows(calibration_df) == [
        (replicate, 0, 0, *[None] * 6, 0.0) for replicate in (1, 2)
    ]


def test_user_sample_is_unbiased_within_each_arm(spark, large_source):
    samples = splits.arm_user_sample(spark, large_source).toPandas()
    assignments = run_sql(
        large_source, "SELECT DISTINCT exp_group, user_id FROM feed_actions"
    )

    for arm, users in assignments.to_pandas().groupby("exp_group").user_id:
        sample = samples[samples.exp_group == arm]
        assert sorted(sample.draw_no) == list(range(1, 501))
        assert sample.user_id.is_unique and sample.user_id.isin(users).all()
        assert set(sample.arm_users) == {len(users)}
        assert 0.4 < (sample.user_id < users.median()).mean() < 0.6


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (splits.arm_user_sample, {"sample_size": 5}),
        (splits.aa_calibration, {"replicates": 40}),
        (feed_experiment.ctr_poisson_bootstrap, {"replicates": 40}),
    ],
)
def test_sampling_depends_on_seed_not_row_order(
    spark, odd_source, source_of, job, options
):
    reversed_rows = pq.read_table(f"{odd_source}/feed_actions.parquet").to_pylist()[
        ::-1
    ]
    baseline = job(spark, odd_source, seed=1, **options).toArrow()

    assert_same_rows(
        job(spark, source_of(feed_actions=reversed_rows), seed=1, **options), baseline
    )
    with pytest.raises(AssertionError):
        assert_same_rows(job(spark, odd_source, seed=2, **options), baseline)


@pytest.mark.parametrize("tables", ["large_source", "odd_source"])
def test_approximate_quantiles_are_within_rank_error_bound(spark, request, tables):
    source = request.getfixturevalue(tables)
    units = run_sql(source, f"FROM ({DAILY_USER_CTR}) WHERE views > 0").to_pandas()
    samples = dict(list(units.groupby(["event_date", "exp_group"]).ctr))
    result = collect_sorted_rows(feed_experiment.ctr_quantiles_approx(spark, source))

    assert [row[:2] for row in result] == sorted(samples)
    for day, arm, user_count, *quantiles in result:
        values = np.sort(samples[day, arm])
        assert user_count == len(values)
        for probability, quantile in zip(
            (0.25, 0.5, 0.75, 0.9), quantiles, strict=True
        ):
            ranks = np.flatnonzero(values == quantile) + 1
            assert abs(ranks - probability * user_count).min() <= 0.001 * user_count + 1


def test_variant_histograms_match_numpy(spark, odd_source):
    result = feed_experiment.ctr_variant_histograms(
        spark, odd_source, bins=7
    ).toPandas()
    variants = {"smoothed": USER_SMOOTHED_CTR, "bucket": CTR_BUCKETS}

    for variant, sql in variants.items():
        values = run_sql(
            odd_source, f"SELECT exp_group, {variant}_ctr AS x FROM ({sql})"
        )
        values = values.to_pandas().dropna()
        edges = np.histogram_bin_edges(values.x, 7)
        for arm, sample in values.groupby("exp_group").x:
            bins = result[(result.variant == variant) & (result.exp_group == arm)]
            counts = np.bincount(bins["bin"], bins["count"], minlength=7)
            assert list(counts) == list(np.histogram(sample, edges)[0])


def test_bootstrap_histograms_count_every_replicate(spark, sample_source):
    options = {"replicates": 300, "seed": 7}
    samples = feed_experiment.ctr_poisson_bootstrap(
        spark, sample_source, **options
    ).toPandas()
    bins_df = feed_experiment.ctr_bootstrap_histograms(
        spark, sample_source, bins=10, **options
    )
    counts = {(row.quantity, row.bin): row.replicates for row in bins_df.collect()}

    for chart_columns in (["ctr_1", "ctr_2"], ["ctr_diff"]):
        edges = np.histogram_bin_edges(samples[chart_columns], 10)
        for quantity in chart_columns:
            actual_counts = [
                counts.get((quantity, bin_index), 0) for bin_index in range(10)
            ]
            assert actual_counts == np.histogram(samples[quantity], edges)[0].tolist()
            assert sum(actual_counts) == 300
