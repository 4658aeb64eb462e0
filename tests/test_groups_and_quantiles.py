from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricloom.operators import groups
from metricloom.operators.profiling import compute_correlations, compute_histogram
from metricloom.operators.quantiles import (
    QUARTILES,
    Quantile,
    compute_exact_quantiles,
    count_value_frequencies,
)
from tests.support import collect_sorted_rows

VALUES = st.floats(-1e12, 1e12) | st.integers(-3, 3).map(float) | st.floats(1, 1.0001)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    samples=st.lists(
        st.lists(VALUES, min_size=1, max_size=30), min_size=15, max_size=25
    )
)
def test_quantiles_match_numpy(spark, samples):
    rows = [(group, value) for group, sample in enumerate(samples) for value in sample]
    frequencies = count_value_frequencies(
        spark.createDataFrame(rows, "g int, x double"), "x", ["g"]
    )
    quantile_specs = QUARTILES | {"q90": Quantile(Fraction(9, 10), interpolated=False)}

    result = collect_sorted_rows(
        compute_exact_quantiles(frequencies, quantile_specs, ["g"])
    )

    for sample, (_, *quantiles) in zip(samples, result, strict=True):
        expected = [
            *np.quantile(sample, [0.25, 0.5, 0.75]),
            sorted(sample)[9 * len(sample) // 10],
        ]
        assert quantiles == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_quantile_without_interpolation_returns_input_value(spark):
    quantile_specs = {
        f"q{decile}": Quantile(Fraction(decile, 10), False) for decile in (0, 9, 10)
    }
    frequencies = count_value_frequencies(spark.range(1, 11), "id")
    assert compute_exact_quantiles(frequencies, quantile_specs).first() == (1, 10, 10)


def test_null_keys_form_their_own_group(spark):
    rows = [(None, 1, 5), (None, 2, 3), ("a", 3, 9)]
    df = spark.createDataFrame(rows, "g string, id int, x int")
    result = groups.with_group_minimum(df, ["g"], "x", "least", row_id="id")
    assert collect_sorted_rows(result.select("id", "least")) == [(1, 3), (2, 3), (3, 9)]


def test_dense_index_has_no_gaps_and_ignores_partitioning(spark):
    df = spark.range(9000).withColumn("g", F.col("id") % 3 == 0)
    indexed = collect_sorted_rows(groups.with_dense_index(df, ["g"], "id"))

    assert sorted(index for _, g, index in indexed if g) == list(range(3000))
    assert sorted(index for _, g, index in indexed if not g) == list(range(6000))
    assert (
        collect_sorted_rows(groups.with_dense_index(df.repartition(5), ["g"], "id"))
        == indexed
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_for_small_and_large_k(spark, k):
    df = spark.range(4000).withColumn("g", F.col("id") % 2)
    top_rows = collect_sorted_rows(
        groups.top_k(df, [F.desc("id")], k, ["g"]).select("g", "place", "id")
    )
    assert top_rows == [
        (g, rank, 4000 + g - 2 * rank) for g in (0, 1) for rank in range(1, k + 1)
    ]


def test_ratio_on_bin_edge_is_assigned_to_upper_bin(spark):
    rows = [(k, 49) for k in range(50)] + [(3, 0)]
    df = spark.createDataFrame(rows, "likes long, views long")
    result = compute_histogram(df, "likes", 49, per="views")
    assert collect_sorted_rows(result.select("bin", "count")) == [
        *((k, 1) for k in range(48)),
        (48, 2),
    ]


def test_histogram_of_doubles_matches_numpy(spark):
    values = np.random.default_rng(3).normal(size=500)
    counts, edges = np.histogram(values, 12)
    result = collect_sorted_rows(
        compute_histogram(
            spark.createDataFrame(zip(values.tolist()), "x double"), "x", 12
        )
    )
    expected = [
        (k, edges[k], edges[k + 1], count) for k, count in enumerate(counts) if count
    ]
    assert np.allclose(result, expected)


def test_constant_values_are_assigned_to_first_bin(spark):
    df = spark.range(4).withColumn("x", F.lit(7))
    assert collect_sorted_rows(compute_histogram(df, "x", 50)) == [(0, 7.0, 7.0, 4)]


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(5).select(
        "id", (-F.col("id")).alias("falling"), F.lit(3).alias("flat")
    )
    correlations = {
        row[:2]: row[-1]
        for row in collect_sorted_rows(compute_correlations(df, df.columns))
    }
    assert correlations["id", "falling"] == pytest.approx(-1)
    assert correlations["id", "flat"] is None and correlations["flat", "flat"] is None
