"""A/B test analysis of the new feed ranking's effect on CTR (likes per view).

The unit of analysis is a (user, arm) pair, so a user logged under both arms is counted in both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom import defaults
from metricloom.functions.dates import DateRange, week_start
from metricloom.operators import ctr, significance
from metricloom.operators.activity import unpivot_dimensions
from metricloom.operators.arms import Arms, centred_moments, pair_all_arms
from metricloom.operators.groups import create_labels_df, merge_on_keys
from metricloom.operators.profiling import compute_histogram
from metricloom.operators.quantiles import count_value_frequencies
from metricloom.operators.resampling import poisson_bootstrap
from metricloom.sources.storage import materialize
from metricloom.sources.tables import read_feed

_ARM_COLUMN = "exp_group"
_SEGMENT_DIMENSIONS = ("os", "gender", "age", "city")
_SIGNIFICANCE_COLUMNS = ("p_value", "significant")


def ctr_experiment(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
    alpha: float = defaults.ALPHA,
) -> DataFrame:
    """Run Levene, Welch and Mann-Whitney tests on raw, smoothed and bucketed CTR.

    User CTR is far from normally distributed, so base decisions on several tests that agree.
    """
    arm_pair = Arms(_ARM_COLUMN, *arms)
    variants_df = ctr.ctr_variants(
        _load_user_ctr(spark, source, period, arm_pair), arm_pair
    )
    frequencies_df = materialize(
        count_value_frequencies(variants_df, "ctr", ["variant", _ARM_COLUMN])
    )
    tests = dict.fromkeys(ctr.VARIANTS, ("levene", "welch", "mann_whitney"))
    return significance.run_significance_tests(
        frequencies_df, arm_pair, "variant", tests, alpha
    ).select(
        "variant",
        "test",
        "n_1",
        "n_2",
        "median_1",
        "median_2",
        "statistic",
        *_SIGNIFICANCE_COLUMNS,
    )


def user_smoothed_ctr(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
    prior_views: float = ctr.PRIOR_VIEWS,
) -> DataFrame:
    """Return raw CTR and CTR smoothed toward the arm's pooled rate for each user and arm.

    Raw CTR is unreliable for users with few views. `smoothed_ctr` treats each user as having
    `prior_views` additional views at the arm's pooled rate.
    """
    arm_pair = Arms(_ARM_COLUMN, *arms)
    return ctr.smoothed_ctr(
        _load_user_ctr(spark, source, period, arm_pair), arm_pair, prior_views
    )


def ctr_buckets(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
    buckets: int = ctr.BUCKETS,
) -> DataFrame:
    """Compute pooled CTR and the 0.9 quantile of user CTR per arm and hash bucket.

    Bucket CTR is approximately normal, as a t-test requires, even when user CTR is not.
    """
    bucketed_df = ctr.with_bucket(
        _load_user_ctr(spark, source, period, Arms(_ARM_COLUMN, *arms)), buckets
    )
    return ctr.ctr_summary(bucketed_df, [_ARM_COLUMN, "bucket"]).select(
        _ARM_COLUMN,
        "bucket",
        "users",
        F.col("pooled_ctr").alias("bucket_ctr"),
        "ctr_q90",
    )


def ctr_poisson_bootstrap(
    spark: SparkSession,
    source: str,
    *,
    replicates: int = 2000,
    seed: int = defaults.SEED,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
) -> DataFrame:
    """Generate bootstrap replicates of each arm's pooled CTR and the difference `ctr_2 - ctr_1`.

    Pooled CTR is a single value per arm, so its variance is estimated by resampling: each replicate
    assigns every unit a Poisson(1) weight.
    """
    arm_pair = Arms(_ARM_COLUMN, *arms)
    user_ctr_df = _load_user_ctr(spark, source, period, arm_pair)
    ctr_columns = {
        f"ctr_{side}": F.try_divide(f"likes_{side}", f"views_{side}") for side in (1, 2)
    }
    return (
        poisson_bootstrap(user_ctr_df, arm_pair, ["likes", "views"], replicates, seed)
        .withColumns(ctr_columns)
        .withColumn("ctr_diff", F.col("ctr_2") - F.col("ctr_1"))
    )


def ctr_bootstrap_histograms(
    spark: SparkSession,
    source: str,
    *,
    bins: int = 50,
    replicates: int = 2000,
    seed: int = defaults.SEED,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
) -> DataFrame:
    """Compute bootstrap histograms of both arms' CTR (on shared bins) and of their difference.

    Less overlap between the arms and a difference further from 0 are stronger evidence of an effect.
    """
    replicates_df = ctr_poisson_bootstrap(
        spark, source, replicates=replicates, seed=seed, period=period, arms=arms
    )
    unpivoted_df = materialize(
        replicates_df.unpivot([], ["ctr_1", "ctr_2", "ctr_diff"], "quantity", "value")
    )
    flagged_df = unpivoted_df.withColumn(
        "is_difference", F.col("quantity") == "ctr_diff"
    )
    histogram_df = compute_histogram(
        flagged_df, "value", bins, by=["is_difference"], split=["quantity"]
    )
    return histogram_df.drop("is_difference").withColumnRenamed("count", "replicates")


def ctr_bootstrap_interval(
    spark: SparkSession,
    source: str,
    *,
    replicates: int = 2000,
    seed: int = defaults.SEED,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
    alpha: float = defaults.ALPHA,
) -> DataFrame:
    """Compute 1 - `alpha` bootstrap confidence intervals for each arm's CTR and their difference.

    Returns three rows. The difference is significant if the `ctr_diff` interval excludes 0.
    """
    replicates_df = ctr_poisson_bootstrap(
        spark, source, replicates=replicates, seed=seed, period=period, arms=arms
    )
    return (
        replicates_df.unpivot([], ["ctr_1", "ctr_2", "ctr_diff"], "quantity", "value")
        .groupBy("quantity")
        .agg(
            F.count("value").alias("replicates"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("standard_error"),
            F.percentile("value", alpha / 2).alias("lower"),
            F.percentile("value", 1 - alpha / 2).alias("upper"),
        )
    )


def ctr_superiority(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
) -> DataFrame:
    """Compute the first arm's exact probability of superiority for user and bucket CTR.

    This measures effect size rather than significance. `differs` is true unless the first arm has
    the higher CTR in between 45% and 55% of all cross-arm pairs.
    """
    arm_pair = Arms(_ARM_COLUMN, *arms)
    variants = ["raw", "bucket"]
    variants_df = ctr.ctr_variants(
        _load_user_ctr(spark, source, period, arm_pair), arm_pair, variants
    )
    superiority_df = significance.compute_superiority(
        variants_df, arm_pair, "ctr", ["variant"]
    )
    all_variants_df = merge_on_keys(
        [superiority_df, create_labels_df(spark, "variant", variants)], ["variant"]
    )
    return all_variants_df.fillna(0, ["n_1", "n_2"])


def ctr_histogram(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
    bins: int = 50,
) -> DataFrame:
    """Compute a histogram of user CTR for both arms, using shared bins.

    A change that raises CTR for some users and lowers it for others appears as a bimodal
    distribution, even if the mean is unchanged. Users without views and empty bins are excluded.
    """
    user_ctr_df = _load_user_ctr(spark, source, period, Arms(_ARM_COLUMN, *arms))
    histogram_df = compute_histogram(
        user_ctr_df, "likes", bins, per="views", split=[_ARM_COLUMN]
    )
    return histogram_df.withColumnRenamed("count", "users")


def ctr_variant_histograms(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
    bins: int = 50,
) -> DataFrame:
    """Compute histograms of smoothed and bucketed CTR to check their suitability for a t-test."""
    arm_pair = Arms(_ARM_COLUMN, *arms)
    user_ctr_df = _load_user_ctr(spark, source, period, arm_pair)
    variants_df = ctr.ctr_variants(user_ctr_df, arm_pair, ["smoothed", "bucket"])
    return compute_histogram(
        variants_df, "ctr", bins, by=["variant"], split=[_ARM_COLUMN]
    )


def ctr_welch_by_segment(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = defaults.EXPERIMENT_PERIOD,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
    alpha: float = defaults.ALPHA,
) -> DataFrame:
    """Run Welch's t-test on user CTR for each OS, gender, age and city segment.

    There is no multiple-testing correction, so some segments will be significant by chance.
    Treat the results as exploratory.
    """
    arm_pair = Arms(_ARM_COLUMN, *arms)
    segment_keys = ["dimension", "dimension_value"]
    feed_df = read_feed(spark, source, period).filter(arm_pair.has_row())
    unpivoted_df = unpivot_dimensions(feed_df, _SEGMENT_DIMENSIONS).dropna(
        subset="dimension_value"
    )
    user_ctr_df = ctr.user_ctr(unpivoted_df, [*segment_keys, _ARM_COLUMN])
    return significance.welch_test(
        user_ctr_df, arm_pair, "ctr", segment_keys, alpha
    ).select(
        *segment_keys,
        "n_1",
        "n_2",
        "mean_1",
        "mean_2",
        F.col("statistic").alias("t"),
        "df",
        *_SIGNIFICANCE_COLUMNS,
    )


def ctr_mann_whitney_by_day(
    spark: SparkSession,
    source: str,
    *,
    arms: tuple[int, int] = defaults.EXPERIMENT_ARMS,
    alpha: float = defaults.ALPHA,
) -> DataFrame:
    """Run a Mann-Whitney U test on user CTR for every day in the event log.

    A real effect should appear only during the experiment period.
    """
    arm_pair = Arms(_ARM_COLUMN, *arms)
    user_ctr_df = ctr.user_ctr(
        read_feed(spark, source).filter(arm_pair.has_row()), ["event_date", _ARM_COLUMN]
    )
    return significance.mann_whitney_test(
        user_ctr_df, arm_pair, "ctr", ["event_date"], alpha
    ).select(
        "event_date",
        "n_1",
        "n_2",
        F.col("statistic").alias("u"),
        *_SIGNIFICANCE_COLUMNS,
    )


def ctr_levene_by_week(
    spark: SparkSession, source: str, *, alpha: float = defaults.ALPHA
) -> DataFrame:
    """Run Levene's test for equal variance of user CTR for each week and pair of arms.

    A difference outside the experiment period suggests a randomization or logging problem.
    """
    group_keys = ["week_start", _ARM_COLUMN]
    frequencies_df = materialize(
        count_value_frequencies(_load_weekly_user_ctr(spark, source), "ctr", group_keys)
    )
    arm_moments_df = centred_moments(frequencies_df, group_keys).filter(F.col("n") >= 2)
    pairs_df = pair_all_arms(arm_moments_df, _ARM_COLUMN, ["week_start"])
    return significance.apply_test(pairs_df, "levene", alpha).select(
        "week_start",
        *(f"{name}_{side}" for name in ("arm", "n", "median") for side in (1, 2)),
        F.col("statistic").alias("w"),
        *_SIGNIFICANCE_COLUMNS,
    )


def arm_ctr_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute pooled CTR and the mean, median and 0.9 quantile of user CTR per week and arm.

    Pooled CTR is dominated by the most active users. The other three statistics weight all
    `rated_users` (users with views) equally.
    """
    return ctr.ctr_summary(
        _load_weekly_user_ctr(spark, source), ["week_start", _ARM_COLUMN]
    )


def ctr_quantiles_approx(
    spark: SparkSession, source: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Approximate the quartiles and 0.9 quantile of user CTR per day and arm.

    The relative rank error is 1/`accuracy`.
    """
    group_keys = ["event_date", _ARM_COLUMN]
    probabilities = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}
    quantiles = F.percentile_approx("ctr", list(probabilities.values()), accuracy)
    return (
        ctr.user_ctr(read_feed(spark, source).dropna(subset=_ARM_COLUMN), group_keys)
        .dropna(subset="ctr")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("users"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def _load_user_ctr(
    spark: SparkSession, source: str, period: DateRange, arms: Arms
) -> DataFrame:
    return ctr.user_ctr(
        read_feed(spark, source, period).filter(arms.has_row()), [_ARM_COLUMN]
    )


def _load_weekly_user_ctr(spark: SparkSession, source: str) -> DataFrame:
    feed_df = read_feed(spark, source).dropna(subset=_ARM_COLUMN)
    return ctr.user_ctr(
        feed_df.withColumn("week_start", week_start("time")),
        ["week_start", _ARM_COLUMN],
    )
