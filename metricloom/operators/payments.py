"""Arm assignments and revenue metrics for the payment experiment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.defaults import ALPHA
from metricloom.functions.ratios import divide_half_even
from metricloom.operators.arms import Arms, sample_variance
from metricloom.operators.groups import union_all
from metricloom.operators.quantiles import count_value_frequencies
from metricloom.operators.significance import apply_test, run_significance_tests
from metricloom.sources.storage import materialize

# Control and treatment. Any other label, including alternative spellings of these, is invalid.
ARMS = Arms("grp", "A", "B")

ROSTER_SCHEMA = "id bigint, grp string, first_file_no int, in_both_arms boolean"

_TESTS_BY_METRIC = {
    "arpu": ("levene", "student"),
    "arppu": ("levene", "student"),
    "conversion": ("z",),
}


def is_valid_assignment() -> Column:
    """Return whether a row has a non-null `id` and a valid `grp`. The result is never null."""
    return F.col("id").isNotNull() & F.coalesce(ARMS.has_row(), F.lit(False))


def union_assignments(original_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Union original and late assignments as (`id`, `grp`), keeping duplicates and invalid rows."""
    return original_df.union(late_df.select("student", "test_grp"))


def deduplicate_assignments(rows: DataFrame) -> DataFrame:
    """Return distinct valid (`id`, `grp`) pairs. A student assigned to both arms stays in both."""
    return rows.filter(is_valid_assignment()).select("id", "grp").distinct()


def find_duplicate_assignments(rows: DataFrame) -> DataFrame:
    """Return ids with multiple valid assignment rows, along with their count of distinct `arms`."""
    return (
        rows.filter(is_valid_assignment())
        .groupBy("id")
        .agg(F.count("*").alias("assignments"), F.count_distinct("grp").alias("arms"))
        .filter(F.col("assignments") > 1)
    )


def roster(rows: DataFrame) -> DataFrame:
    """Return each (`id`, `grp`) pair with its earliest `first_file_no`.

    A null `first_file_no` denotes the original list and takes precedence. Merging rosters gives the
    same result as building one from all their input rows, so files can be merged in any order.
    """
    is_late_only = F.count("first_file_no") == F.count("*")
    return (
        rows.groupBy("id", "grp")
        .agg(F.when(is_late_only, F.min("first_file_no")).alias("first_file_no"))
        .withColumn("in_both_arms", F.count("*").over(Window.partitionBy("id")) > 1)
    )


def build_population(
    assignments: DataFrame, active_students: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add the `active` flag and total revenue `rev` to each assignment, preserving the row count.

    Activity and payments are aggregated to one row per student before the join.
    """
    per_student = (
        union_all([active_students.withColumn("active", F.lit(True)), payments])
        .groupBy(F.col("student_id").alias("id"))
        .agg(F.max("active").alias("active"), F.sum("rev").alias("rev"))
    )
    return assignments.join(per_student, "id", "left").withColumns(
        {"active": F.col("active").isNotNull(), "rev": F.zeroifnull("rev")}
    )


def is_payer() -> Column:
    return F.col("rev") > 0


def compute_population_checks(students: DataFrame) -> DataFrame:
    """Return one row of data quality metrics: id uniqueness and payers who were never active."""
    payers = F.count_if(is_payer())
    inactive_payers = F.count_if(is_payer() & ~F.col("active"))
    return students.agg(
        F.count("*").alias("students"),
        F.try_divide(F.count_distinct("id"), F.count("*")).alias("id_uniqueness"),
        payers.alias("payers"),
        inactive_payers.alias("inactive_payers"),
        (divide_half_even(100 * inactive_payers, payers) / 100).alias("inactive_share"),
    )


def compute_revenue_metrics(students: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute conversion, ARPU and ARPPU for the active students in each arm."""
    payers = F.count_if(is_payer())
    payer_revenue = F.sum(F.when(is_payer(), F.col("rev"))).cast("double")
    return (
        students.filter("active")
        .groupBy("grp")
        .agg(
            F.count("*").alias("students"),
            *extra_aggs,
            payers.alias("payers"),
            (payers / F.count("*")).alias("conversion"),
            (F.sum("rev").cast("double") / F.count("*")).alias("arpu"),
            F.try_divide(payer_revenue, payers).alias("arppu"),
        )
    )


def run_revenue_tests(students: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run Levene's test and Student's t-test on ARPU and ARPPU, and a z-test on conversion.

    Only active students are included.
    """
    revenue = F.col("rev").cast("double")
    metrics = [
        revenue.alias("arpu"),
        F.when(is_payer(), revenue).alias("arppu"),
        is_payer().cast("double").alias("conversion"),
    ]
    values = students.filter("active").unpivot("grp", metrics, "metric", "value")
    frequencies = materialize(
        count_value_frequencies(values, "value", ["metric", "grp"])
    )
    return run_significance_tests(frequencies, ARMS, "metric", _TESTS_BY_METRIC, alpha)


def run_subject_tests(students: DataFrame, payments: DataFrame) -> DataFrame:
    """Run conversion and ARPU tests per subject, using the same (`id`, `grp`) `students` for each.

    Most students have no purchases in a given subject. Their zero revenue is accounted for through
    the arm sizes, which avoids a cross join of students and subjects.
    """
    sides = ARMS.sides()
    arm_sizes = [
        F.count_if(in_arm).alias(f"n_{side}") for side, in_arm in sides.items()
    ]
    subject_stats = (
        payments.filter(F.col("subject").isNotNull())
        .groupBy("subject", F.col("student_id").alias("id"))
        .agg(F.sum("rev").alias("rev"))
        .join(students, "id", "left")
        .groupBy("subject")
        .agg(
            *(
                _aggregate_spender_stats(in_arm).alias(f"spenders_{side}")
                for side, in_arm in sides.items()
            )
        )
        .withColumn("sizes", students.agg(F.struct(*arm_sizes)).scalar())
        .select("*", "sizes.*")
    )
    for side in sides:
        subject_stats = subject_stats.withColumns(_pool_with_zero_spenders(side))

    def run_test(
        summary: DataFrame, test: str, metric: str, statistic_name: str
    ) -> DataFrame:
        means = {f"mean_{side}": F.col(f"{metric}_{side}") for side in sides}
        renames = {"statistic": statistic_name, "p_value": f"{statistic_name}_p_value"}
        return apply_test(summary.withColumns(means), test).withColumnsRenamed(renames)

    results = run_test(
        run_test(subject_stats, "z", "conversion", "z"), "student", "arpu", "t"
    )
    arm_columns = [
        f"{name}_{side}" for name in ("n", "payers", "arpu") for side in sides
    ]
    return results.select("subject", *arm_columns, "z", "z_p_value", "t", "t_p_value")


def _aggregate_spender_stats(in_arm: Column) -> Column:
    revenue = F.when(in_arm, F.col("rev"))
    return F.struct(
        F.count(revenue).alias("n"),
        F.count_if(revenue > 0).alias("payers"),
        F.zeroifnull(F.sum(revenue)).cast("double").alias("total"),
        F.zeroifnull(sample_variance(revenue)).alias("variance"),
    )


def _pool_with_zero_spenders(side: int) -> dict[str, Column]:
    """Compute an arm's moments by pooling its spenders with the remaining zero-revenue students."""
    spenders = F.col(f"spenders_{side}")
    n = F.col(f"n_{side}")
    ss_within = spenders.variance * (spenders.n - 1)
    ss_between = F.try_divide(
        spenders.total**2 * F.try_divide(n - spenders.n, n), spenders.n
    )
    return {
        f"payers_{side}": spenders.payers,
        f"conversion_{side}": F.try_divide(spenders.payers, n),
        f"arpu_{side}": F.try_divide(spenders.total, n),
        f"var_{side}": F.try_divide(ss_within + F.zeroifnull(ss_between), n - 1),
    }
