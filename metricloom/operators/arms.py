"""Sufficient statistics per experiment arm, used as input to the significance tests.

A *paired* summary has one row per `by` group, with the first arm's columns suffixed `_1` and the
second arm's `_2`. Missing values and other arms are ignored throughout.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.operators.groups import build_sum_aggregates, with_group_summary
from metricloom.operators.quantiles import (
    MEDIAN,
    compute_exact_quantiles,
    to_nullable_double,
    get_value_bucket,
)

# Tolerance, relative to the values, within which deviations differ only by floating-point error.
_ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Arms:
    """The arm assignment column and the two arms to compare."""

    column: str
    first: int | str
    second: int | str

    def __post_init__(self):
        if self.first == self.second:
            raise ValueError(f"cannot compare arm {self.first!r} with itself")

    def has_row(self) -> Column:
        return F.col(self.column).isin(self.first, self.second)

    def sides(self) -> dict[int, Column]:
        """Return each arm's membership predicate, keyed by side (1 or 2)."""
        return {
            1: F.col(self.column) == self.first,
            2: F.col(self.column) == self.second,
        }

    def labelled(self, *statistics: str) -> list[Column]:
        """Alias paired summary columns with arm labels: `n_1` becomes `n_a` for arm A."""
        return [
            F.col(f"{statistic}_{side}").alias(f"{statistic}_{arm}".lower())
            for statistic in statistics
            for side, arm in ((1, self.first), (2, self.second))
        ]


def sample_variance(value: Column) -> Column:
    """Return `var_samp`, forced to 0 for constant input, where partial merges add rounding error."""
    return F.var_samp(value) * (F.min(value) < F.max(value)).cast("int")


def paired_moments(
    units: DataFrame, arms: Arms, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute count `n`, `mean` and sample variance `var` for both arms in one aggregation."""
    moments = []
    for side, in_arm in arms.sides().items():
        arm_value = F.when(in_arm, to_nullable_double(value))
        moments += [
            F.count(arm_value).alias(f"n_{side}"),
            F.avg(arm_value).alias(f"mean_{side}"),
            sample_variance(arm_value).alias(f"var_{side}"),
        ]
    return units.groupBy(*by).agg(*moments)


def partial_moments(units: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute partial moments per subgroup, to be merged by `pooled_moments`."""
    value = to_nullable_double(value)
    return units.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        (F.var_pop(value) * F.count(value)).alias("squares"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )


def pooled_moments(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge a few `partial_moments` rows per group into `n`, `mean` and sample variance `var`."""
    n = F.col("n")
    mean = F.col("mean")
    group_window = Window.partitionBy(*by)
    grand_mean = F.try_divide(
        F.sum(n * mean).over(group_window), F.sum(n).over(group_window)
    )
    sum_of_squares = F.sum(F.col("squares") + n * (mean - F.col("overall")) ** 2)
    has_variance = (F.min("low") < F.max("high")).cast("int")
    return (
        partials.withColumn("overall", grand_mean)
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n"),
            F.max("overall").alias("mean"),
            F.try_divide(sum_of_squares * has_variance, F.sum(n) - 1).alias("var"),
        )
    )


def centred_moments(frequencies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute moments about each group's exact median from `count_value_frequencies` output.

    Returns `n`, `median`, `mean` and `var` of the values, and `deviation_mean` and `deviation_var`
    of their absolute deviations from the median.
    """
    medians = compute_exact_quantiles(frequencies, {"median": MEDIAN}, by)
    offset = F.col("value") - F.col("median")
    deviation = F.abs(offset)
    n = F.sum("frequency")

    def weighted_sum(term: Column) -> Column:
        return F.sum(term * F.col("frequency"))

    def variance(term: Column) -> Column:
        sum_of_squares = (
            weighted_sum(F.pow(offset, 2)) - F.pow(weighted_sum(term), 2) / n
        )
        return F.try_divide(F.greatest(sum_of_squares, F.lit(0.0)), n - 1)

    deviations_vary = F.max(deviation) - F.min(deviation) > _ROUNDING_TOLERANCE * F.max(
        F.abs("value")
    )
    return (
        with_group_summary(frequencies, medians, by, salt_by=["value"])
        .groupBy(*by)
        .agg(
            n.alias("n"),
            F.max("median").alias("median"),
            (F.max("median") + weighted_sum(offset) / n).alias("mean"),
            variance(offset).alias("var"),
            (weighted_sum(deviation) / n).alias("deviation_mean"),
            (variance(deviation) * deviations_vary.cast("int")).alias("deviation_var"),
        )
    )


def pivot_arms(arm_stats: DataFrame, arms: Arms, by: Sequence[str] = ()) -> DataFrame:
    """Pivot a summary with one row per group and arm into a paired summary."""
    statistics = [
        column for column in arm_stats.columns if column not in (*by, arms.column)
    ]
    aggregates = [
        F.max(F.when(in_arm, F.col(statistic))).alias(f"{statistic}_{side}")
        for side, in_arm in arms.sides().items()
        for statistic in statistics
    ]
    return arm_stats.groupBy(*by).agg(*aggregates).fillna(0, ["n_1", "n_2"])


def pair_all_arms(arm_stats: DataFrame, arm: str, by: Sequence[str]) -> DataFrame:
    """Build paired summaries for all `arm_1` < `arm_2` in each group from per-arm summaries."""
    statistics = [column for column in arm_stats.columns if column not in (*by, arm)]
    summary = F.struct(F.col(arm).alias("arm"), *statistics)
    following_window = (
        Window.partitionBy(*by).orderBy(arm).rowsBetween(1, Window.unboundedFollowing)
    )
    pairs = arm_stats.select(
        *by,
        summary.alias("side_1"),
        F.collect_list(summary).over(following_window).alias("later"),
    ).withColumn("side_2", F.explode("later"))
    return pairs.select(
        *by,
        *(
            F.col(f"side_{side}.{name}").alias(f"{name}_{side}")
            for side in (1, 2)
            for name in ("arm", *statistics)
        ),
    )


def paired_ranks(
    units: DataFrame,
    arms: Arms,
    value: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute Mann-Whitney rank statistics over all cross-arm pairs without a cross join.

    Returns `n_1`, `n_2`, `wins` (pairs where the first arm's value is greater), `ties`, the number
    of `distinct_values`, and `tie_term`, the sum of t^3 - t over groups of t tied values. Wins are
    counted in two stages: within each value bucket, then across the bucket totals.
    """
    row_weight = F.when(
        to_nullable_double(value).isNotNull(), F.col(weight) if weight else F.lit(1)
    )
    sizes = [
        F.zeroifnull(F.sum(F.when(in_arm, row_weight))).alias(f"n_{side}")
        for side, in_arm in arms.sides().items()
    ]
    n_1 = F.col("n_1").cast("double")
    n_2 = F.col("n_2")
    value_stats = (
        units.groupBy(*by, to_nullable_double(value).alias("_value"))
        .agg(*sizes)
        .withColumns(
            {
                "_range": get_value_bucket("_value"),
                "wins": F.lit(0.0),
                "ties": n_1 * n_2,
                "tie_term": F.pow(n_1 + n_2, 3) - (n_1 + n_2),
                "distinct_values": (n_1 + n_2 > 0).cast("int"),
            }
        )
    )

    def merge_rank_stats(
        partials: DataFrame, keys: Sequence[str], order_by: str
    ) -> DataFrame:
        n_2_below = F.sum(n_2).over(Window.partitionBy(*keys).orderBy(order_by)) - n_2
        return (
            partials.withColumn("wins", F.col("wins") + n_1 * n_2_below)
            .groupBy(*keys)
            .agg(
                *build_sum_aggregates(
                    "n_1", "n_2", "wins", "ties", "tie_term", "distinct_values"
                )
            )
        )

    return merge_rank_stats(
        merge_rank_stats(value_stats, [*by, "_range"], "_value"), by, "_range"
    )
