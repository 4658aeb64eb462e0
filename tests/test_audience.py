from datetime import date

import pytest
from pyspark.sql import functions as F

from metricloom.operators import audience
from metricloom.plans import audience as jobs
from metricloom.plans.audience_sql import EXACT_ACTIVE_USERS, WEEKLY_AUDIENCE
from tests.support import make_action, assert_same_rows, collect_sorted_rows, run_sql

WEEKS = audience.full_weeks(date(2025, 3, 1), date(2025, 4, 1))


def make_weekly_visits(spark, *user_ranges):
    """Build visits from one inclusive user ID range per week, starting Monday 2025-03-03."""
    first_monday = F.lit(date(2025, 3, 3))
    weeks = spark.createDataFrame(
        [(week, *id_range) for week, id_range in enumerate(user_ranges)],
        "week int, low long, high long",
    )
    return weeks.select(
        F.explode(F.sequence("low", "high")).alias("user_id"),
        F.date_add(first_monday, 7 * F.col("week")).alias("event_date"),
    )


def test_reactivated_user_counts_as_new(spark, source_of):
    days = ["2025-03-03", "2025-03-16 23:59", "2025-03-24"]
    result = jobs.weekly_audience(
        spark, source_of(feed_actions=[make_action(1, day) for day in days])
    )
    assert [(week.day, *rest) for week, *rest in collect_sorted_rows(result)] == [
        (3, "new", 1),
        (10, "retained", 1),
        (17, "gone", -1),
        (24, "new", 1),
        (31, "gone", -1),
    ]


@pytest.mark.parametrize("tables", ["sample_source", "odd_source", "empty_source"])
def test_sketches_are_exact_for_small_audience(spark, request, tables):
    source = request.getfixturevalue(tables)
    weekly = jobs.weekly_audience_approx(spark, source)

    assert_same_rows(weekly.filter("users != 0"), run_sql(source, WEEKLY_AUDIENCE))
    assert weekly.count() == 3 * weekly.select("week_start").distinct().count()
    assert_same_rows(
        jobs.active_users_approx(spark, source), run_sql(source, EXACT_ACTIVE_USERS)
    )


def test_large_audience_estimate_preserves_small_segments(spark):
    events = make_weekly_visits(
        spark, (1, 300_000), (100_001, 400_000), (100_006, 400_020)
    )
    result = audience.approximate_weekly_audience(events, WEEKS)
    user_counts = {
        (week.day, status): count for week, status, count in collect_sorted_rows(result)
    }

    high_churn_counts = [user_counts[10, status] for status in audience.STATUSES]
    assert high_churn_counts == pytest.approx([100_000, 200_000, -100_000], rel=0.04)
    assert high_churn_counts != [100_000, 200_000, -100_000]
    low_churn_counts = [user_counts[17, status] for status in audience.STATUSES]
    assert low_churn_counts == [20, pytest.approx(299_995, rel=0.04), -5]
    assert len(user_counts) == 12


def test_approximate_active_users_ignore_duplicates_and_row_order(spark):
    events = make_weekly_visits(spark, (1, 90_000), (30_001, 150_000))
    baseline_df = audience.approximate_active_users({"feed": events}).drop("events")
    duplicated_df = audience.approximate_active_users(
        {"feed": events.union(events).repartition(5)}
    )

    assert collect_sorted_rows(duplicated_df.drop("events")) == collect_sorted_rows(
        baseline_df
    )
    assert baseline_df.filter("grain = 'month'").first().users == pytest.approx(
        150_000, rel=0.04
    )
