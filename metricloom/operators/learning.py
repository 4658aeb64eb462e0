"""Student engagement and purchase conversion metrics for the online school."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import month_start
from metricloom.functions.ratios import divide_half_up

# Minimum correct answers to count as diligent, active in the trial, and active in mathematics.
MIN_DILIGENT_ANSWERS = 20
MIN_ACTIVE_ANSWERS = 10
MIN_MATH_ACTIVE_ANSWERS = 2


def find_diligent_students(
    attempts: DataFrame,
    threshold: int = MIN_DILIGENT_ANSWERS,
    month: date | None = None,
) -> DataFrame:
    """Return students with at least `threshold` correct answers, optionally within one month."""
    if month is not None:
        attempts = attempts.filter(month_start("attempted_at") == month.replace(day=1))
    return (
        attempts.filter("correct")
        .groupBy("st_id")
        .agg(F.count("*").alias("correct_answers"))
        .filter(F.col("correct_answers") >= threshold)
    )


def count_diligent_students_by_month(
    attempts: DataFrame, threshold: int = MIN_DILIGENT_ANSWERS
) -> DataFrame:
    """Count students per month with any attempt and with at least `threshold` correct answers."""
    return (
        attempts.filter(F.col("attempted_at").isNotNull())
        .groupBy(month_start("attempted_at").alias("month_start"), "st_id")
        .agg(F.count_if("correct").alias("correct_answers"))
        .groupBy("month_start")
        .agg(
            F.count("*").alias("students"),
            F.count_if(F.col("correct_answers") >= threshold).alias(
                "diligent_students"
            ),
        )
    )


def compute_trial_funnel(
    groups: DataFrame, attempts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute revenue per student (`arpu`) and active student (`arpau`), and conversions by group.

    `cr`, `cr_active` and `cr_math` are percentages. Buyers are counted regardless of activity,
    so the last two can exceed 100. Attempts and payments are aggregated to one row per student
    before joining to avoid fan-out.
    """
    is_math = F.col("subject") == "Math"
    answer_counts = (
        attempts.filter("correct")
        .groupBy(F.col("st_id").alias("id"))
        .agg(F.count("*").alias("answers"), F.count_if(is_math).alias("math_answers"))
    )
    purchases = payments.groupBy(F.col("student_id").alias("id")).agg(
        F.count("*").alias("purchases"),
        F.count_if(is_math).alias("math_purchases"),
        F.sum("rev").alias("rev"),
    )

    def compute_percentage(numerator: str, denominator: str) -> Column:
        return divide_half_up(10_000 * F.col(numerator), F.col(denominator)) / 100

    return (
        groups.dropna()
        .distinct()
        .join(answer_counts, "id", "left")
        .join(purchases, "id", "left")
        .groupBy("grp")
        .agg(
            F.count("*").alias("students"),
            F.count_if(F.col("answers") >= MIN_ACTIVE_ANSWERS).alias("active_students"),
            F.count_if(F.col("math_answers") >= MIN_MATH_ACTIVE_ANSWERS).alias(
                "math_active"
            ),
            F.count_if(F.col("purchases") > 0).alias("buyers"),
            F.count_if(F.col("math_purchases") > 0).alias("math_buyers"),
            F.zeroifnull(F.sum("rev")).cast("double").alias("revenue"),
        )
        .withColumns(
            {
                "arpu": F.try_divide("revenue", "students"),
                "arpau": F.try_divide("revenue", "active_students"),
                "cr": compute_percentage("buyers", "students"),
                "cr_active": compute_percentage("buyers", "active_students"),
                "cr_math": compute_percentage("math_buyers", "math_active"),
            }
        )
    )
