import numpy as np
import pytest

from metricloom.operators import significance
from metricloom.operators.arms import Arms
from metricloom.operators.ctr import smoothed_ctr, with_ctr

ARMS = Arms("arm", "a", "b")
VALUE_BASED_TESTS = [
    significance.welch_test,
    significance.student_test,
    significance.levene_test,
    significance.mann_whitney_test,
]


def make_experiment_units(spark, **samples):
    """Build a DataFrame of units from keywords mapping each experiment to its per-arm values."""
    rows = [
        (case, arm, None if value is None else float(value))
        for case, arms in samples.items()
        for arm, values in zip("abc", arms, strict=False)
        for value in values
    ]
    return spark.createDataFrame(rows, "case string, arm string, x double")


def run_test_by_case(test, units_df, arms=ARMS):
    return {row.case: row for row in test(units_df, arms, "x", ["case"]).collect()}


@pytest.mark.parametrize(
    ("test", "statistic", "df", "p_value"),
    [
        (significance.welch_test, -1.897367, 5.882353, 0.107531),
        (significance.student_test, -1.897367, 8, 0.094350),
        (significance.levene_test, 2.057143, 8, 0.189404),
        (significance.mann_whitney_test, 5, None, 0.141238),
    ],
)
def test_matches_reference_ignoring_missing_values_and_third_arm(
    spark, test, statistic, df, p_value
):
    units_df = make_experiment_units(
        spark, only=([1, 2, 3, 4, 5, None], [2, 4, 6, 8, 10, np.nan], [3, 100])
    )
    row = test(units_df, ARMS, "x").first()

    assert (row.n_1, row.n_2, row.significant) == (5, 5, False)
    assert (row.statistic, row.df, row.p_value) == pytest.approx(
        (statistic, df, p_value), abs=1e-6
    )


def test_proportions(spark):
    units_df = make_experiment_units(
        spark, usual=([1] * 30 + [0] * 70, [1] * 20 + [0] * 80), nobody=([0, 0], [0, 0])
    )
    rows = run_test_by_case(significance.proportion_test, units_df)

    assert (rows["usual"].statistic, rows["usual"].p_value) == pytest.approx(
        (1.632993, 0.1024704)
    )
    assert rows["nobody"].p_value is None


@pytest.mark.parametrize("test", VALUE_BASED_TESTS)
def test_degenerate_samples_return_null_results(spark, test):
    units_df = make_experiment_units(
        spark,
        single=([1], [1, 2, 3]),
        missing=([None], [1, 2]),
        constant=([0.1] * 77, [0.1] * 49),
    )
    rows = run_test_by_case(test, units_df.repartition(7))

    assert len(rows) == 3
    assert {(r.statistic, r.df, r.p_value, r.significant) for r in rows.values()} == {
        (None,) * 4
    }


def test_levene_is_undefined_for_two_values_per_arm_despite_rounding_error(spark):
    units_df = make_experiment_units(
        spark, small=([0.1, 0.7], [1 / 3, 0.9]), large=([0.1, 7e9 / 3], [0.7, 1e10 / 7])
    )
    assert {
        row.statistic
        for row in run_test_by_case(significance.levene_test, units_df).values()
    } == {None}


@pytest.mark.parametrize("test", VALUE_BASED_TESTS)
def test_p_value_is_invariant_to_arm_order_and_constant_shift(spark, test):
    sample_a, sample_b = np.random.default_rng(5).integers(0, 9, (2, 60))
    units_df = make_experiment_units(
        spark, plain=(sample_a, sample_b), shifted=(sample_a + 1e8, sample_b + 1e8)
    )
    original = run_test_by_case(test, units_df)
    swapped = run_test_by_case(test, units_df, Arms("arm", "b", "a"))

    assert swapped["plain"].p_value == pytest.approx(original["plain"].p_value)
    assert original["shifted"].p_value == pytest.approx(original["plain"].p_value)


def test_superiority_counts_every_pair(spark):
    rng = np.random.default_rng(8)
    sample_a, sample_b = (np.round(rng.normal(shift, 1, 400), 2) for shift in (0.4, 0))
    row = significance.compute_superiority(
        make_experiment_units(spark, only=(sample_a, sample_b)), ARMS, "x"
    ).first()

    expected = [
        compare.outer(sample_a, sample_b).mean()
        for compare in (np.greater, np.equal, np.less)
    ]
    assert [row.win_share, row.tie_share, row.loss_share] == pytest.approx(expected)
    assert row.differs


def test_smoothed_ctr_is_defined_for_user_without_views(spark):
    units_df = spark.createDataFrame(
        [("a", 1, 0), ("a", 1, 10)], "arm string, likes long, views long"
    )
    row = smoothed_ctr(with_ctr(units_df), ARMS).filter("views = 0").first()
    assert (row.ctr, row.arm_ctr, row.smoothed_ctr) == (None, 0.2, 0.4)


def test_arm_cannot_be_compared_with_itself():
    with pytest.raises(ValueError, match="itself"):
        Arms("arm", 1, 1)
