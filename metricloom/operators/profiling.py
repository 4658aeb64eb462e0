"""Descriptive statistics: profiles, frequency tables, summaries, correlations and histograms."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from metricloom.functions.ratios import integer_divide, wide
from metricloom.operators.groups import (
    merge_on_keys,
    with_group_summary,
    with_running_total,
)
from metricloom.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    to_nullable_double,
    count_value_frequencies,
)


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Compute the position, data type and null rate of every column in a single pass."""
    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("total_rows"),
            F.count(f"column_{position}").alias("non_null_rows"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    null_count = F.col("total_rows") - F.col("non_null_rows")
    return (
        df.toDF(*(f"column_{position + 1}" for position in range(len(column_profiles))))
        .agg(F.array(*column_profiles).alias("columns"))
        .select(F.lit(table).alias("table_name"), F.inline("columns"))
        .withColumn("null_share", F.try_divide(null_count, "total_rows"))
    )


def profile_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Return a one-row profile of a join key's completeness, cardinality and duplication."""
    rows_per_key = F.when(F.col(key).isNotNull(), F.col("count"))
    return (
        df.groupBy(key)
        .count()
        .agg(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.zeroifnull(F.sum("count")).alias("total_rows"),
            F.zeroifnull(F.sum(rows_per_key)).alias("non_null_keys"),
            F.count(key).alias("distinct_keys"),
            F.try_divide(F.count(key), F.sum(rows_per_key)).alias("uniqueness"),
            F.max(rows_per_key).alias("max_repeats"),
        )
    )


def count_categories(df: DataFrame, category: str, count_col: str) -> DataFrame:
    """Return the count, `share` and rank (`place`) of each non-null value, most frequent first."""
    non_null_df = df.filter(F.col(category).isNotNull())
    counts = non_null_df.groupBy(category).agg(F.count("*").alias(count_col))
    ranked_df = with_running_total(
        counts, [F.desc(count_col), category], F.lit(1), "place"
    )
    share = F.col(count_col) / ranked_df.select(F.sum(count_col)).scalar()
    rank = F.col("place").cast("int")
    return ranked_df.select(category, count_col, share.alias("share"), rank).orderBy(
        "place"
    )


def describe(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and `measure`."""
    keys = [*by, "measure"]
    double_columns = [
        to_nullable_double(measure).alias(measure) for measure in measures
    ]
    values = df.unpivot(list(by), double_columns, "measure", "value").dropna(
        subset="value"
    )
    moments = values.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = compute_exact_quantiles(
        count_value_frequencies(values, "value", keys), QUARTILES, keys
    )
    return merge_on_keys([moments, quartiles], keys).select(
        *keys, "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def compute_correlations(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation and the sum of x for every ordered column pair (x, y)."""

    def pearson(x: str, y: str) -> Column:
        both_non_constant = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.when(both_non_constant, F.lit(1.0) if x == y else correlation)

    pair_stats = [
        F.struct(
            F.lit(x).alias("metric_x"),
            F.lit(y).alias("metric_y"),
            F.count("*").alias("rows"),
            F.zeroifnull(F.sum(x)).alias("total_x"),
            pearson(*sorted((x, y))).alias("correlation"),
        )
        for x, y in product(metrics, repeat=2)
    ]
    return df.agg(F.array(*pair_stats).alias("cells")).select(F.inline("cells"))


def compute_histogram(
    df: DataFrame,
    value: str,
    bins: int,
    *,
    per: str | None = None,
    by: Sequence[str] = (),
    split: Sequence[str] = (),
) -> DataFrame:
    """Count rows in equal-width bins between the minimum and maximum value.

    Bin edges are computed per `by` group and shared by its `split` groups. Bins are left-closed and
    right-open, except the last, which includes both edges. If `per` is set, the ratio `value / per`
    is binned. Integers, decimals and their ratios are binned exactly, without floating point.
    """
    value_type = df.schema[value].dataType
    numerator = wide(value) if isinstance(value_type, IntegralType) else F.col(value)
    denominator = wide(per) if per else F.lit(1)
    counts = (
        df.select(*by, *split, numerator.alias("top"), denominator.alias("bottom"))
        .filter(F.col("top").isNotNull() & (F.col("bottom") > 0))
        .groupBy(*by, *split, "top", "bottom")
        .count()
    )
    numerator = F.col("top")
    denominator = F.col("bottom")
    ratio = F.struct(
        (numerator.cast("double") / denominator).alias("value"), numerator, denominator
    )
    bounds = counts.groupBy(*by).agg(
        F.struct(F.min(ratio).alias("low"), F.max(ratio).alias("high")).alias("ends")
    )
    if by:
        counts = with_group_summary(counts, bounds, by, salt_by=["top", "bottom"])
    else:
        counts = counts.withColumn("ends", bounds.scalar())

    low, high = F.col("ends.low"), F.col("ends.high")
    offset = bins * (numerator * low.bottom - low.top * denominator) * high.bottom
    span = (high.top * low.bottom - low.top * high.bottom) * denominator
    if isinstance(value_type, DoubleType | FloatType):
        bin_index = F.floor(F.try_divide(offset, span))
    else:
        bin_index = integer_divide(offset, span)
    bin_width = (high.value - low.value) / bins
    return (
        counts.withColumn(
            "bin", F.least(F.zeroifnull(bin_index), F.lit(bins - 1)).cast("int")
        )
        .groupBy(*by, *split, "bin")
        .agg(
            F.min(low.value + F.col("bin") * bin_width).alias("bin_low"),
            F.min(low.value + (F.col("bin") + 1) * bin_width).alias("bin_high"),
            F.sum("count").alias("count"),
        )
    )
