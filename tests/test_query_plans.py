"""Scalability checks on executed query plans: scans, pushdown, parallelism and skew."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from metricloom.operators.groups import (
    repartition_for_parallelism,
    with_group_minimum,
    with_group_summary,
    with_running_total,
)
from metricloom.operators.orders import with_customer
from metricloom.plans import (
    audience,
    feed_experiment,
    hypotheses,
    marketplace,
    rankings,
    reports,
    splits,
)
from metricloom.sources.tables import read_table
from tests.support import collect_plan_nodes, find_parquet_scans


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE (including skew handling) off."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (feed_experiment.user_smoothed_ctr, 1),
        (feed_experiment.ctr_buckets, 1),
        (feed_experiment.ctr_superiority, 1),
        (feed_experiment.ctr_histogram, 1),
        (feed_experiment.ctr_variant_histograms, 1),
        (feed_experiment.ctr_mann_whitney_by_day, 1),
        (feed_experiment.arm_ctr_summary, 1),
        (audience.weekly_audience_approx, 1),
        (splits.hash_group_assignment, 1),
        (splits.aa_salt_sweep, 1),
        (splits.arm_user_sample, 1),
        (rankings.zone_top_domains, 1),
        (rankings.game_rankings_by_year, 1),
        (marketplace.monthly_unit_economics, 3),
        (hypotheses.delivery_uplift, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_each_table_is_scanned_once_with_no_cross_join_or_udf(
    spark, sample_source, job, tables
):
    nodes = collect_plan_nodes(job(spark, sample_source))
    node_names = " ".join(node.nodeName() for node in nodes)

    assert len(find_parquet_scans(nodes)) == tables
    assert not any(
        word in node_names for word in ("Cartesian", "NestedLoop", "Python", "Arrow")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_source):
    (scan,) = find_parquet_scans(
        collect_plan_nodes(feed_experiment.ctr_buckets(spark, sample_source))
    )
    pushed_filters = scan.metadata().apply("PushedFilters")

    assert set(scan.requiredSchema().fieldNames()) == {
        "user_id",
        "action",
        "time",
        "exp_group",
    }
    for predicate in ("GreaterThanOrEqual(time", "LessThan(time", "In(exp_group"):
        assert predicate in pushed_filters


def test_week_over_week_pushes_two_week_filter_to_both_scans(spark, sample_source):
    scans = find_parquet_scans(
        collect_plan_nodes(reports.week_over_week(spark, sample_source))
    )
    pushed_filters = [scan.metadata().apply("PushedFilters") for scan in scans]
    assert [
        "GreaterThanOrEqual(time,2025-05-08" in filters for filters in pushed_filters
    ] == [True, True]


def test_repartition_preserves_parallelism_after_small_aggregate(spark):
    counts_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    partition_ids = (
        repartition_for_parallelism(counts_df, "key")
        .select(F.spark_partition_id())
        .collect()
    )
    assert len(set(partition_ids)) >= 8


def test_group_minimum_distributes_skewed_key_across_partitions(unaided):
    skewed_key = F.greatest(F.col("id") - 39_000, F.lit(0))
    orders_df = unaided.range(40_000).withColumn("customer", skewed_key)

    result = with_group_minimum(orders_df, ["customer"], "id", "first", row_id="id")
    partition_sizes = [
        row["count"] for row in result.groupBy(F.spark_partition_id()).count().collect()
    ]

    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 40_000 / 6


def test_salted_summary_join_distributes_groups_across_partitions(unaided):
    values_df = unaided.range(20_000).withColumn(
        "arm", F.when(F.col("id") < 100, "small")
    )
    summary_df = values_df.groupBy("arm").agg(F.max("id").alias("last"))

    joined_df = with_group_summary(values_df, summary_df, ["arm"], salt_by=["id"])
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()

    assert Counter((r.arm, r.last) for r in rows) == {
        ("small", 99): 100,
        (None, 19_999): 19_900,
    }
    assert max(Counter(row.task for row in rows).values()) < 20_000 / 3


def test_running_total_is_exact_and_distributed_across_partitions(unaided):
    amounts_df = unaided.range(8000).withColumn(
        "amount", F.nullif(F.col("id") % 7, F.lit(0))
    )

    totals_df = with_running_total(amounts_df, [F.desc("id")], F.col("amount"), "total")
    rows = sorted(
        totals_df.withColumn("task", F.spark_partition_id()).collect(), reverse=True
    )

    assert [row.total for row in rows] == list(
        accumulate(n % 7 for n in reversed(range(8000)))
    )
    assert max(Counter(row.task for row in rows).values()) < 8000 / 4


def test_customer_join_uses_aqe_skew_handling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_key = F.greatest(F.col("id") - 39_000, F.lit(0))
    orders_df = session.range(40_000, numPartitions=8).withColumn(
        "customer_id", skewed_key
    )

    joined_df = with_customer(orders_df, session.range(1000).toDF("customer_id"))

    assert any("skew=true" in node.nodeName() for node in collect_plan_nodes(joined_df))


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (reports.app_daily_report, ["feed_actions", "message_actions"]),
        (hypotheses.cancellation_uplift, ["shop_orders", "shop_customers"]),
        (hypotheses.hypothesis_ice_ranking, ["shop_orders", "shop_customers"]),
        (
            marketplace.customer_rfm_segments,
            ["shop_orders", "shop_customers", "shop_items"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_multi_step_job_reads_each_row_once(spark, odd_source, job, tables):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_dfs = [read_table(spark, odd_source, table) for table in tables]
    for table, df in zip(tables, source_dfs, strict=True):
        df.mapInArrow(count_rows, df.schema).createOrReplaceGlobalTempView(table)
    job(spark, "catalog:global_temp").collect()
    assert rows_read.value == sum(df.count() for df in source_dfs)
