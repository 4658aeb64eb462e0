"""Payment experiment and trial conversion funnel jobs for the online school."""

import hashlib
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom import defaults
from metricloom.operators import learning, payments
from metricloom.operators.groups import union_all
from metricloom.operators.profiling import compute_histogram, profile_columns
from metricloom.sources.exports import (
    load_exports,
    read_late_assignments,
    stage_exports,
)
from metricloom.sources.files import is_rejected
from metricloom.sources.merged_table import NUM_BUCKETS, UpsertTable, hash_bucket_sql
from metricloom.sources.sinks import write_table, write_tables, write_concurrently
from metricloom.sources.storage import materialize, resolve_output_folder
from metricloom.sources.tables import read_table

_EXPERIMENT_TABLES = ("stud_groups", "stud_groups_add", "active_studs", "stud_checks")


def payment_experiment(
    spark: SparkSession,
    source: str,
    *,
    exports: str | None = None,
    multiline: bool = False,
    alpha: float = defaults.ALPHA,
    output: str | None = None,
) -> DataFrame:
    """Test whether the new payment flow changed ARPU, ARPPU or conversion.

    Reads the four CSV files in the `exports` folder; set `multiline` if values contain line breaks.
    If `exports` is omitted, the `source` tables are staged as CSV files first. Writes the typed
    tables and four data quality outputs: `rejected_records` (if any), `school_profile`,
    `repeated_assignments`, and `inactive_payers` (payers excluded from the tests).
    """
    output = resolve_output_folder(spark, output, "payment_experiment")
    if exports is None:
        exports = stage_exports(
            spark, source, _EXPERIMENT_TABLES, f"{output}/school_exports"
        )
        multiline = True
    tables = load_exports(
        spark, exports, _EXPERIMENT_TABLES, output, multiline=multiline
    )

    students = materialize(_load_population(tables.get))
    write_tables(
        spark,
        output,
        school_profile=union_all(
            profile_columns(df, table_name) for table_name, df in tables.items()
        ),
        repeated_assignments=payments.find_duplicate_assignments(
            _load_assignments(tables.get)
        ),
        inactive_payers=students.filter(payments.is_payer() & ~F.col("active")).drop(
            "active"
        ),
    )
    arm_columns = payments.ARMS.labelled("n", "mean")
    return payments.run_revenue_tests(students, alpha).select(
        "metric", "test", *arm_columns, "statistic", "p_value", "significant"
    )


def payment_metrics_refresh(
    spark: SparkSession,
    source: str,
    *,
    late_file: str,
    sep: str = ",",
    multiline: bool = False,
    buckets: int = NUM_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Upsert late-arriving records into `assignments` and recompute each arm's metrics.

    `late_file` is a CSV path, folder or glob whose first two columns are the student ID and arm,
    regardless of their headers. Merges are idempotent and files may arrive in any order. Each merge
    writes only the incoming (student, arm) pairs, hash-partitioned into `buckets` buckets.

    Invalid assignments are written to `rejected_late_rows`. Raises `ValueError` if the input is
    non-empty and no record can be parsed, which usually means `sep` is wrong.
    """
    output = resolve_output_folder(spark, output, "payment_metrics_refresh")
    schema = "id bigint, grp string, added boolean"
    bucket_expr = hash_bucket_sql("id", buckets)
    table = UpsertTable(
        spark, f"{output}/assignments", schema, _deduplicate_assignments, bucket_expr
    )
    read = partial(read_table, spark, source)

    late_records = materialize(read_late_assignments(spark, late_file, sep, multiline))
    if late_records.filter(~is_rejected()).isEmpty() and not late_records.isEmpty():
        raise ValueError(
            f"no record of {late_file} is readable with the separator {sep!r}"
        )

    updates = late_records.select("id", "grp", F.lit(True).alias("added"))
    if table.version == 0:
        updates = updates.union(read("stud_groups").withColumn("added", F.lit(False)))
    rejected = late_records.filter(~payments.is_valid_assignment()).withColumn(
        "late_file", F.lit(late_file)
    )
    path_hash = hashlib.sha256(late_file.encode()).hexdigest()
    write_concurrently(
        spark,
        lambda: table.merge(updates.filter(payments.is_valid_assignment())),
        lambda: write_table(
            rejected, f"{output}/rejected_late_rows/delivery={path_hash}"
        ),
    )
    students = payments.build_population(
        table.read(), read("active_studs"), read("stud_checks")
    )
    return payments.compute_revenue_metrics(
        students, F.count_if("added").alias("added_students")
    )


def revenue_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute active students, payers, conversion, ARPU and ARPPU per arm from the source tables.

    ARPU is the mean revenue per active student; ARPPU is the mean revenue per active payer.
    """
    return payments.compute_revenue_metrics(
        _load_population(partial(read_table, spark, source))
    )


def payment_population(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per assigned student and arm, with an activity flag and revenue.

    This is the base population for all payment jobs. Only arms `A` and `B` are included, a student
    assigned to both appears in both, and `rev` is net of refunds.
    """
    students = _load_population(partial(read_table, spark, source))
    return students.withColumn("rev", F.col("rev").cast("double"))


def inactive_payers(spark: SparkSession, source: str) -> DataFrame:
    """Check the experiment population for duplicate IDs and payers with no recorded activity.

    The tests cover active students only, so a high `inactive_share` means that they exclude much of
    the revenue, or that activity logging is unreliable.
    """
    return payments.compute_population_checks(
        _load_population(partial(read_table, spark, source))
    )


def revenue_histogram(spark: SparkSession, source: str, *, bins: int = 50) -> DataFrame:
    """Compute revenue histograms per arm, for all active students and for active payers.

    Shows which price points drive a change in the mean. Both arms use the same bin edges.
    """
    populations = F.array(F.lit("active"), F.when(payments.is_payer(), "payers"))
    students = (
        _load_population(partial(read_table, spark, source))
        .filter("active")
        .withColumn("population", F.explode(populations))
        .dropna(subset="population")
    )
    counts = compute_histogram(students, "rev", bins, by=["population"], split=["grp"])
    return counts.withColumnRenamed("count", "students")


def payment_tests_by_subject(spark: SparkSession, source: str) -> DataFrame:
    """Run the experiment's conversion and ARPU tests for each course subject.

    `z` is the test statistic for conversion and `t` for revenue, both computed as A minus B. Every
    active student is included in every subject, with zero revenue where they made no purchase.
    """
    read = partial(read_table, spark, source)
    active_ids = read("active_studs").select(F.col("student_id").alias("id")).distinct()
    students = payments.deduplicate_assignments(_load_assignments(read)).join(
        active_ids, "id"
    )
    arm_columns = payments.ARMS.labelled("n", "payers", "arpu")
    return payments.run_subject_tests(students, read("stud_checks")).select(
        "subject", *arm_columns, "z", "z_p_value", "t", "t_p_value"
    )


def diligent_students(
    spark: SparkSession,
    source: str,
    *,
    threshold: int = learning.MIN_DILIGENT_ANSWERS,
    month: date | None = None,
) -> DataFrame:
    """Return students with at least `threshold` correct answers, overall or in the given month."""
    return learning.find_diligent_students(
        read_table(spark, source, "peas"), threshold, month
    )


def diligent_students_monthly(
    spark: SparkSession, source: str, *, threshold: int = learning.MIN_DILIGENT_ANSWERS
) -> DataFrame:
    """For each month, count the students with at least `threshold` correct answers that month."""
    return learning.count_diligent_students_by_month(
        read_table(spark, source, "peas"), threshold
    )


def trial_funnel_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue per student, revenue per active learner and three conversion rates per arm.

    A learner is active after 10 correct answers, and active in mathematics after 2 in that subject.
    Buyers need not be active, so `cr_active` and `cr_math` can exceed 100%.
    """
    read = partial(read_table, spark, source)
    return learning.compute_trial_funnel(
        read("stud_groups"), read("peas"), read("stud_checks")
    )


def _load_assignments(read: Callable[[str], DataFrame]) -> DataFrame:
    return payments.union_assignments(read("stud_groups"), read("stud_groups_add"))


def _load_population(read: Callable[[str], DataFrame]) -> DataFrame:
    assignments = payments.deduplicate_assignments(_load_assignments(read))
    return payments.build_population(
        assignments, read("active_studs"), read("stud_checks")
    )


def _deduplicate_assignments(rows: DataFrame) -> DataFrame:
    """Deduplicate on (id, grp), setting `added` only for pairs not in the original assignments."""
    return rows.groupBy("id", "grp").agg(F.every("added").alias("added"))
