"""Assign users to experiment groups and validate the split with A/A tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom import defaults
from metricloom.functions.dates import DateRange
from metricloom.functions.hashing import md5_group
from metricloom.operators.arms import Arms
from metricloom.operators.ctr import user_ctr
from metricloom.operators.groups import (
    explode_literals,
    null_safe_join,
    create_labels_df,
    merge_on_keys,
    repartition_for_parallelism,
    union_all,
)
from metricloom.operators.profiling import compute_histogram
from metricloom.operators.resampling import (
    draw_repeated_samples,
    create_replicate_ids,
    sample_exact,
)
from metricloom.operators.significance import compute_superiority, welch_test
from metricloom.sources.sinks import write_table
from metricloom.sources.storage import materialize, resolve_output_folder
from metricloom.sources.tables import read_feed

# Broadcast the group sizes for up to this many groups. Above that, groups are small and evenly
# sized, so a shuffle join works well.
_MAX_BROADCAST_GROUPS = 100_000

_P_VALUE_BINS = 50


def hash_group_assignment(
    spark: SparkSession,
    source: str,
    *,
    salt: str = defaults.SPLIT_SALT,
    groups: int = defaults.SPLIT_GROUPS,
) -> DataFrame:
    """Assign each feed user to a group based only on their id and the salt, and add the group size.

    Any service can reproduce the assignment: the MD5 of `<user_id>-<salt>` modulo `groups`. A new
    salt gives an independent split for the next experiment.
    """
    users = read_feed(spark, source).select("user_id").distinct()
    users = users.withColumn("hash_group", md5_group("user_id", F.lit(salt), groups))
    group_sizes = users.groupBy("hash_group").agg(F.count("*").alias("group_users"))
    if groups <= _MAX_BROADCAST_GROUPS:
        group_sizes = F.broadcast(group_sizes)
    return null_safe_join(users, group_sizes, ["hash_group"])


def aa_split_test(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = defaults.AA_PERIOD,
    salt: str = defaults.SPLIT_SALT,
    groups: int = defaults.SPLIT_GROUPS,
    compare: tuple[int, int] = defaults.AA_GROUPS,
    alpha: float = defaults.ALPHA,
    output: str | None = None,
) -> DataFrame:
    """Run an A/A test on the CTR of two untreated groups, and write `group_sizes` for all groups.

    An unbiased split is not `significant`, and its first group wins about half of all user pairs.
    """
    arms = _build_split_arms(groups, compare)
    users = _load_users_with_hash_group(spark, source, period, salt, groups)
    users = materialize(users.select("hash_group", "ctr"))
    group_sizes = users.groupBy("hash_group").agg(
        F.count("*").alias("users"), F.count("ctr").alias("rated_users")
    )
    write_table(
        group_sizes,
        f"{resolve_output_folder(spark, output, 'aa_split_test')}/group_sizes",
    )

    win_share = compute_superiority(users, arms, "ctr").select("win_share")
    return merge_on_keys(
        [welch_test(users, arms, "ctr", alpha=alpha), win_share]
    ).select(
        *arms.labelled("n", "mean"),
        F.col("statistic").alias("t"),
        "df",
        "p_value",
        "significant",
        "win_share",
    )


def aa_ctr_histogram(
    spark: SparkSession,
    source: str,
    *,
    period: DateRange = defaults.AA_PERIOD,
    salt: str = defaults.SPLIT_SALT,
    groups: int = defaults.SPLIT_GROUPS,
    bins: int = 50,
) -> DataFrame:
    """Compute a histogram of user CTR for each group. The distributions should all be similar."""
    users = _load_users_with_hash_group(spark, source, period, salt, groups)
    histogram = compute_histogram(
        users, "likes", bins, per="views", split=["hash_group"]
    )
    return histogram.withColumnRenamed("count", "users")


def aa_calibration(
    spark: SparkSession,
    source: str,
    *,
    replicates: int = 10_000,
    sample_size: int = 500,
    seed: int = defaults.SEED,
    period: DateRange = defaults.AA_PERIOD,
    salt: str = defaults.SPLIT_SALT,
    groups: int = defaults.SPLIT_GROUPS,
    compare: tuple[int, int] = defaults.AA_GROUPS,
    alpha: float = defaults.ALPHA,
    output: str | None = None,
) -> DataFrame:
    """Run Welch's t-test on repeated random samples of two untreated groups, one row per replicate.

    If the split and the test are valid, `false_positive_rate` is near `alpha` and the written
    `p_value_histogram` is uniform. This requires groups much larger than `sample_size`; samples
    that cover most of a group vary less than the test assumes.
    """
    arms = _build_split_arms(groups, compare)
    users = _load_users_with_hash_group(spark, source, period, salt, groups).filter(
        arms.has_row()
    )
    users_with_ctr = materialize(users.select("user_id", "hash_group", "ctr").dropna())
    samples = draw_repeated_samples(
        users_with_ctr, arms, "user_id", "ctr", replicates, sample_size, seed
    )
    placeholders = create_replicate_ids(spark, replicates).withColumn(
        arms.column, F.lit(arms.first)
    )
    test_results = welch_test(
        union_all([samples, placeholders]), arms, "ctr", ["replicate"], alpha
    )
    test_results = materialize(
        test_results.select(
            "replicate", *arms.labelled("n", "mean", "var"), "p_value", "significant"
        )
    )
    histogram_path = (
        f"{resolve_output_folder(spark, output, 'aa_calibration')}/p_value_histogram"
    )
    write_table(_compute_p_value_histogram(test_results), histogram_path)
    false_positives = test_results.select(F.count_if("significant")).scalar()
    return test_results.withColumn("false_positive_rate", false_positives / replicates)


def aa_salt_sweep(
    spark: SparkSession,
    source: str,
    *,
    salt_prefix: str = "exp_mess_",
    salts: int = 100,
    period: DateRange = defaults.AA_PERIOD,
    groups: int = defaults.SPLIT_GROUPS,
    compare: tuple[int, int] = defaults.AA_GROUPS,
    alpha: float = defaults.ALPHA,
) -> DataFrame:
    """Run the A/A test for each of `salts` numbered salts, to rule out those that bias the split.

    The log is aggregated per user once. Users are exploded by salt within a single stage and
    partially aggregated to moments before the shuffle.
    """
    arms = _build_split_arms(groups, compare)
    users = user_ctr(read_feed(spark, source, period)).select("user_id", "ctr").dropna()
    # A placeholder user with a null CTR guarantees a row per salt even if the period has no views.
    salted_users = (
        union_all(
            [
                repartition_for_parallelism(users, "user_id"),
                create_labels_df(spark, "user_id", [0]),
            ]
        )
        .withColumn(
            "salt", explode_literals(f"{salt_prefix}{i}" for i in range(1, salts + 1))
        )
        .withColumn("hash_group", md5_group("user_id", F.col("salt"), groups))
    )
    return welch_test(salted_users, arms, "ctr", ["salt"], alpha).select(
        "salt",
        *arms.labelled("n", "mean"),
        F.col("statistic").alias("t"),
        "p_value",
        "significant",
    )


def arm_user_sample(
    spark: SparkSession,
    source: str,
    *,
    sample_size: int = 500,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Draw a reproducible, uniform random sample of users from each experiment group.

    Useful for surveys and manual checks. A group smaller than `sample_size` is returned in full.
    """
    members = (
        read_feed(spark, source).select("exp_group", "user_id").dropna().distinct()
    )
    return sample_exact(members, "user_id", ["exp_group"], sample_size, seed).select(
        "exp_group", "draw_no", "user_id", F.col("group_size").alias("arm_users")
    )


def _build_split_arms(groups: int, compare: tuple[int, int]) -> Arms:
    if not all(0 <= group < groups for group in compare):
        raise ValueError(f"a split into {groups} groups has no groups {compare}")
    return Arms("hash_group", *compare)


def _load_users_with_hash_group(
    spark: SparkSession, source: str, period: DateRange, salt: str, groups: int
) -> DataFrame:
    users = user_ctr(read_feed(spark, source, period))
    return users.withColumn("hash_group", md5_group("user_id", F.lit(salt), groups))


def _compute_p_value_histogram(test_results: DataFrame) -> DataFrame:
    """Count `replicates` in equal-width p-value bins from 0 to 1, including empty bins."""
    all_bins = test_results.sparkSession.range(_P_VALUE_BINS).select(
        F.col("id").alias("bin")
    )
    binned_df = test_results.dropna(subset="p_value").withColumn(
        "bin",
        F.least(F.floor(F.col("p_value") * _P_VALUE_BINS), F.lit(_P_VALUE_BINS - 1)),
    )
    return (
        union_all([binned_df, all_bins])
        .groupBy("bin")
        .agg(
            (F.col("bin") / _P_VALUE_BINS).alias("bin_low"),
            ((F.col("bin") + 1) / _P_VALUE_BINS).alias("bin_high"),
            F.count("replicate").alias("replicates"),
        )
    )
