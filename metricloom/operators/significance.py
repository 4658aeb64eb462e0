"""Two-sample significance tests.

All tests are two-sided and compute differences as the first arm minus the second. Each returns one
row per `by` group with `statistic`, `df`, `p_value` and `significant` added. All four are null if
an arm has fewer than two values or the test would divide by zero. `df` is also null for tests
without degrees of freedom.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.defaults import ALPHA
from metricloom.functions.distributions import NORMAL_DF, with_p_value
from metricloom.operators.arms import (
    Arms,
    centred_moments,
    pivot_arms,
    paired_moments,
    paired_ranks,
)
from metricloom.operators.groups import create_labels_df, merge_on_keys
from metricloom.operators.quantiles import count_value_frequencies

# Levene's test is undefined when the deviations have a pooled variance below this.
_VARIANCE_EPSILON = 1e-20


def welch_test(
    units: DataFrame,
    arms: Arms,
    value: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare means using Welch's t-test, which does not assume equal variances."""
    return apply_test(paired_moments(units, arms, value, by), "welch", alpha)


def student_test(
    units: DataFrame,
    arms: Arms,
    value: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare means using Student's t-test with a pooled variance."""
    return apply_test(paired_moments(units, arms, value, by), "student", alpha)


def proportion_test(
    units: DataFrame,
    arms: Arms,
    success: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a pooled two-proportion z-test on a boolean or 0/1 column."""
    return apply_test(paired_moments(units, arms, success, by), "z", alpha)


def levene_test(
    units: DataFrame,
    arms: Arms,
    value: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare variances using Levene's W on absolute deviations from each arm's median."""
    keys = [*by, arms.column]
    arm_moments = centred_moments(
        count_value_frequencies(units.filter(arms.has_row()), value, keys), keys
    )
    return apply_test(pivot_arms(arm_moments, arms, by), "levene", alpha)


def mann_whitney_test(
    units: DataFrame,
    arms: Arms,
    value: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run the Mann-Whitney test with tie and continuity corrections, reporting the first arm's U."""
    return apply_test(paired_ranks(units, arms, value, by), "mann_whitney", alpha)


def compute_superiority(
    units: DataFrame,
    arms: Arms,
    value: str,
    by: Sequence[str] = (),
    equivalence_bounds: tuple[float, float] = (0.45, 0.55),
) -> DataFrame:
    """Compute the first arm's exact win, tie and loss shares over all cross-arm pairs.

    `differs` is false when the win share lies strictly within `equivalence_bounds`.
    """
    pair_count = F.col("n_1").cast("double") * F.col("n_2")
    win_share = F.try_divide("wins", pair_count)
    return paired_ranks(units, arms, value, by).select(
        *by,
        "n_1",
        "n_2",
        win_share.alias("win_share"),
        F.try_divide("ties", pair_count).alias("tie_share"),
        F.try_divide(pair_count - F.col("wins") - F.col("ties"), pair_count).alias(
            "loss_share"
        ),
        (
            (win_share <= equivalence_bounds[0]) | (win_share >= equivalence_bounds[1])
        ).alias("differs"),
    )


def run_significance_tests(
    frequencies: DataFrame,
    arms: Arms,
    metric: str,
    tests: Mapping[str, Sequence[str]],
    alpha: float = ALPHA,
) -> DataFrame:
    """Run multiple tests from shared aggregates, returning one row per metric and `test`.

    `frequencies` is the output of `count_value_frequencies`, grouped by the `metric` column and the
    arm. `tests` maps each metric to its test names. Metrics with no values still appear in the result.
    """
    summaries = [
        create_labels_df(frequencies.sparkSession, metric, tests),
        pivot_arms(centred_moments(frequencies, [metric, arms.column]), arms, [metric]),
    ]
    requested_tests = sorted(set().union(*tests.values()))
    if "mann_whitney" in requested_tests:
        summaries.append(
            paired_ranks(frequencies, arms, "value", [metric], weight="frequency")
        )
    metric_tests = F.coalesce(
        *(
            F.when(F.col(metric) == name, F.lit(list(test_names)))
            for name, test_names in tests.items()
        )
    )
    test_inputs = (
        merge_on_keys(summaries, [metric])
        .fillna(0, ["n_1", "n_2"])
        .withColumn("test", F.explode(metric_tests))
    )
    test_result = F.coalesce(
        *(
            F.when(F.col("test") == test, _TEST_FUNCTIONS[test]())
            for test in requested_tests
        )
    )
    return _with_significance(test_inputs, test_result, alpha)


def apply_test(summary: DataFrame, test: str, alpha: float = ALPHA) -> DataFrame:
    """Run `welch`, `student`, `z`, `levene` or `mann_whitney` on both arms' summary statistics."""
    return _with_significance(summary, _TEST_FUNCTIONS[test](), alpha)


def _with_significance(
    summary: DataFrame, test_result: Column, alpha: float
) -> DataFrame:
    has_min_samples = (F.col("n_1") >= 2) & (F.col("n_2") >= 2)
    results = summary.withColumn("_outcome", F.when(has_min_samples, test_result))
    score = F.col("_outcome.score")
    dof = F.col("_outcome.df")
    return (
        with_p_value(results, score, F.coalesce(dof, F.lit(NORMAL_DF)))
        .withColumns(
            {
                "statistic": F.when(score.isNotNull(), F.col("_outcome.statistic")),
                "df": F.when(score.isNotNull(), dof),
                "significant": F.col("p_value") < alpha,
            }
        )
        .drop("_outcome")
    )


def _build_test_result(
    statistic: Column, score: Column, dof: Column | None = None
) -> Column:
    """Build a test result struct.

    `score` follows Student's t-distribution with `dof` degrees of freedom, or the standard normal
    distribution if `dof` is None.
    """
    dof_col = F.lit(dof).cast("double")
    return F.struct(
        statistic.alias("statistic"), score.alias("score"), dof_col.alias("df")
    )


def _get_arm_columns(name: str) -> tuple[Column, Column]:
    return F.col(f"{name}_1").cast("double"), F.col(f"{name}_2").cast("double")


def _pooled_variance(variance_prefix: str) -> Column:
    (n_1, n_2), (var_1, var_2) = _get_arm_columns("n"), _get_arm_columns(
        variance_prefix
    )
    return F.try_divide((n_1 - 1) * var_1 + (n_2 - 1) * var_2, n_1 + n_2 - 2)


def _standardised_difference(mean_prefix: str, variance: Column) -> Column:
    (n_1, n_2), (mean_1, mean_2) = _get_arm_columns("n"), _get_arm_columns(mean_prefix)
    return (mean_1 - mean_2) * F.sqrt(F.try_divide(n_1 * n_2, variance * (n_1 + n_2)))


def _welch_t_test() -> Column:
    (n_1, n_2), (mean_1, mean_2), (var_1, var_2) = (
        _get_arm_columns("n"),
        _get_arm_columns("mean"),
        _get_arm_columns("var"),
    )
    se_squared_1 = F.try_divide(var_1, n_1)
    se_squared_2 = F.try_divide(var_2, n_2)
    t = F.try_divide(mean_1 - mean_2, F.sqrt(se_squared_1 + se_squared_2))
    dof_denominator = F.try_divide(se_squared_1**2, n_1 - 1) + F.try_divide(
        se_squared_2**2, n_2 - 1
    )
    return _build_test_result(
        t, t, F.try_divide((se_squared_1 + se_squared_2) ** 2, dof_denominator)
    )


def _student_t_test() -> Column:
    n_1, n_2 = _get_arm_columns("n")
    t = _standardised_difference("mean", _pooled_variance("var"))
    return _build_test_result(t, t, n_1 + n_2 - 2)


def _proportions_z_test() -> Column:
    (n_1, n_2), (p_1, p_2) = _get_arm_columns("n"), _get_arm_columns("mean")
    p_pooled = F.try_divide(n_1 * p_1 + n_2 * p_2, n_1 + n_2)
    z = _standardised_difference("mean", p_pooled * (1 - p_pooled))
    return _build_test_result(z, z)


def _levene_test() -> Column:
    """Compute Levene's W, which for two arms is Student's t on the absolute deviations, squared."""
    n_1, n_2 = _get_arm_columns("n")
    variance = _pooled_variance("deviation_var")
    t = _standardised_difference(
        "deviation_mean", F.when(variance >= _VARIANCE_EPSILON, variance)
    )
    return _build_test_result(t**2, t, n_1 + n_2 - 2)


def _mann_whitney_u_test() -> Column:
    n_1, n_2 = _get_arm_columns("n")
    n = n_1 + n_2
    u = F.col("wins") + F.col("ties") / 2
    variance = n_1 * n_2 / 12 * (n + 1 - F.try_divide("tie_term", n * (n - 1)))
    corrected_deviation = F.greatest(F.abs(u - n_1 * n_2 / 2) - 0.5, F.lit(0.0))
    z = F.when(
        F.col("distinct_values") > 1,
        F.try_divide(corrected_deviation, F.sqrt(variance)),
    )
    return _build_test_result(u, z)


_TEST_FUNCTIONS = {
    "welch": _welch_t_test,
    "student": _student_t_test,
    "z": _proportions_z_test,
    "levene": _levene_test,
    "mann_whitney": _mann_whitney_u_test,
}
