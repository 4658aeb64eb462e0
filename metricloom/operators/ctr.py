"""Click-through rate (likes per view) by user, bucket and experiment arm."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange
from metricloom.functions.hashing import xxhash_bucket
from metricloom.operators.arms import Arms
from metricloom.operators.groups import (
    null_safe_join,
    merge_on_keys,
    build_sum_aggregates,
    union_all,
)
from metricloom.operators.quantiles import (
    MEDIAN,
    Quantile,
    compute_exact_quantiles,
    count_value_frequencies,
)

BUCKETS = 50
PRIOR_VIEWS = 5
VARIANTS = ("raw", "smoothed", "bucket")


def action_counts() -> list[Column]:
    """Build aggregates that count feed `views` and `likes`. Action names must match exactly."""
    return [
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    ]


def with_ctr(counts: DataFrame) -> DataFrame:
    """Add `ctr`, which is null if there are no views."""
    return counts.withColumn("ctr", F.try_divide("likes", "views"))


def user_ctr(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute likes, views and CTR per user (the experiment unit) within each group."""
    views, likes = action_counts()
    return with_ctr(feed.groupBy(*by, "user_id").agg(likes, views))


def cumulative_user_ctr(
    daily_counts: DataFrame, period: DateRange, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each user's cumulative `ctr` within `period` as of each day (`through_date`)."""

    def build_ctr_to_date(day: date) -> Column:
        is_on_or_before = F.col("event_date") <= day
        likes, views = (
            F.sum(F.when(is_on_or_before, F.col(column)))
            for column in ("likes", "views")
        )
        return F.struct(
            F.lit(day).alias("through_date"), F.try_divide(likes, views).alias("ctr")
        )

    return (
        daily_counts.filter(period.has_date("event_date"))
        .groupBy(*by, "user_id")
        .agg(F.array(*map(build_ctr_to_date, period)).alias("days"))
        .select(*by, "user_id", F.inline("days"))
    )


def pooled_ctr(units: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute total likes divided by total views per group, which weights users by view count."""
    return with_ctr(units.groupBy(*by).agg(*build_sum_aggregates("views", "likes")))


def smoothed_ctr(
    units: DataFrame, arms: Arms, prior_views: float = PRIOR_VIEWS
) -> DataFrame:
    """Add `arm_ctr` and `smoothed_ctr`, using a pseudocount of `prior_views` at the arm's CTR.

    Additive smoothing reduces variance for users with few views and defines CTR for those with none.
    """
    units = units.filter(arms.has_row())
    arm_ctrs = pooled_ctr(units, [arms.column]).select(
        arms.column, F.col("ctr").alias("arm_ctr")
    )
    smoothed_likes = F.col("likes") + prior_views * F.col("arm_ctr")
    return null_safe_join(units, F.broadcast(arm_ctrs), [arms.column]).withColumn(
        "smoothed_ctr", F.try_divide(smoothed_likes, F.col("views") + prior_views)
    )


def with_bucket(units: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    return units.withColumn("bucket", xxhash_bucket("user_id", buckets))


def ctr_variants(
    units: DataFrame, arms: Arms, variants: Sequence[str] = VARIANTS
) -> DataFrame:
    """Union the CTR variants as (`variant`, arm, `ctr`) rows so they can be tested together.

    `raw` and `smoothed` have one row per user; `bucket` has one pooled CTR per user hash bucket.
    """
    builders = {
        "raw": lambda: units,
        "smoothed": lambda: smoothed_ctr(units, arms).withColumn(
            "ctr", F.col("smoothed_ctr")
        ),
        "bucket": lambda: pooled_ctr(with_bucket(units), [arms.column, "bucket"]),
    }
    return union_all(
        builders[variant]().select(F.lit(variant).alias("variant"), arms.column, "ctr")
        for variant in variants
    )


def ctr_summary(units: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's size, pooled CTR, and the mean, median and 0.9 quantile of user CTR."""
    totals = units.groupBy(*by).agg(
        F.count("*").alias("users"),
        F.count("ctr").alias("rated_users"),
        *build_sum_aggregates("likes", "views"),
        F.try_divide(F.sum("likes"), F.sum("views")).alias("pooled_ctr"),
        F.avg("ctr").alias("mean_ctr"),
    )
    quantiles = {
        "median_ctr": MEDIAN,
        "ctr_q90": Quantile(Fraction(9, 10), interpolated=False),
    }
    ctr_quantiles = compute_exact_quantiles(
        count_value_frequencies(units, "ctr", by), quantiles, by
    )
    return merge_on_keys([totals, ctr_quantiles], by)
