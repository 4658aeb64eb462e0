"""Exact quantiles without sorting a whole group in one task.

Values are aggregated into frequencies, then assigned to narrow buckets. Cumulative bucket counts
identify the buckets containing the target ranks, and only those are sorted. Each sort therefore
covers only the distinct values of one bucket, regardless of their frequencies.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.ratios import integer_divide
from metricloom.operators.groups import null_safe_join

_BUCKETS_PER_DOUBLING = 1024
# log2(x) > -_SMALLEST_EXPONENT for every positive double x.
_SMALLEST_EXPONENT = 1075


@dataclass(frozen=True)
class Quantile:
    """A quantile of n values sorted in ascending order.

    If `interpolated`, it lies at zero-based position share * (n - 1), with linear interpolation
    between adjacent values. Otherwise it is the value at position min(floor(share * n), n - 1).
    """

    share: Fraction
    interpolated: bool = True

    def position(self, n: Column) -> Column:
        numerator, denominator = self.share.as_integer_ratio()
        if self.interpolated:
            return (n - 1) * numerator / denominator
        return F.least(integer_divide(n * numerator, F.lit(denominator)), n - 1)


MEDIAN = Quantile(Fraction(1, 2))
QUARTILES = {
    "q25": Quantile(Fraction(1, 4)),
    "q50": MEDIAN,
    "q75": Quantile(Fraction(3, 4)),
}


def to_nullable_double(value: str) -> Column:
    """Cast a numeric or boolean column to double, converting NaN to null."""
    return F.nanvl(F.col(value).cast("double"), F.lit(None))


def get_value_bucket(value: str) -> Column:
    """Return the value's log-scale bucket id. Buckets are 0.07% wide, numbered in ascending order.

    The id depends only on the value, so it needs no sampling pass and is stable across task retries.
    """
    magnitude = (F.log2(F.abs(value)) + _SMALLEST_EXPONENT) * _BUCKETS_PER_DOUBLING
    return F.coalesce(F.floor(F.signum(value) * magnitude), F.lit(0))


def count_value_frequencies(
    df: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `frequency` of each distinct non-null `value`, cast to double, per group."""
    return (
        df.filter(to_nullable_double(value).isNotNull())
        .groupBy(*by, to_nullable_double(value).alias("value"))
        .agg(F.count("*").alias("frequency"))
    )


def compute_exact_quantiles(
    frequencies: DataFrame, quantiles: Mapping[str, Quantile], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with a column for each named quantile.

    `frequencies` is a frequency table as returned by `count_value_frequencies`.
    """
    positions = {
        name: quantile.position(F.col("_n")) for name, quantile in quantiles.items()
    }
    bucketed_df = frequencies.withColumn("_range", get_value_bucket("value"))
    target_buckets = _find_quantile_buckets(bucketed_df, list(positions.values()), by)

    bucket_window = Window.partitionBy(*by, "_range").orderBy("value")
    ranked_df = null_safe_join(bucketed_df, target_buckets, [*by, "_range"]).withColumn(
        "_through", F.col("_before") + F.sum("frequency").over(bucket_window)
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_through") > rank, F.col("value")))

    def interpolate(position: Column) -> Column:
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked_df.groupBy(*by).agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def _find_quantile_buckets(
    bucketed_df: DataFrame, positions: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    """Return the buckets containing the floor or ceiling rank of any position.

    `_before` is the number of values in preceding buckets, and `_n` is the group's total count.
    """
    cumulative_window = Window.partitionBy(*by).orderBy("_range")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset, size = F.col("_before"), F.col("_size")
    return (
        bucketed_df.groupBy(*by, "_range")
        .agg(F.sum("frequency").alias("_size"))
        .withColumns(
            {
                "_before": F.sum(size).over(cumulative_window) - size,
                "_n": F.sum(size).over(group_window),
            }
        )
        .filter(
            reduce(
                or_, ((pos > offset - 1) & (pos < offset + size) for pos in positions)
            )
        )
        .drop("_size")
    )
