"""Tests for loading catalog tables and querying them with ad hoc SQL."""

import uuid
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from metricloom.functions.dates import DateRange
from metricloom.plans import activity, reports
from metricloom.plans.warehouse import event_log_load, sql_extract
from metricloom.session import build_session
from metricloom.sources.catalog import DatePartitionedTable
from metricloom.sources.tables import read_feed, read_messages
from tests.support import (
    InjectedFailure,
    make_action,
    assert_same_rows,
    collect_plan_nodes,
    fail_on_call,
    collect_sorted_rows,
    find_parquet_scans,
)

EARLY_ACTIONS = [
    make_action(1, "2025-03-01"),
    make_action(1, "2025-03-01"),
    make_action(2, "2025-03-02"),
]
TIED_ACTION = make_action(1, "2025-03-01", "like", loaded_at="2025-05-21 10:00")


@pytest.fixture
def database(spark):
    spark.sql(f"CREATE DATABASE {(name := f'test_{uuid.uuid4().hex}')}")
    return name


def list_partition_files(spark, table, day):
    return {
        file for file in spark.table(table).inputFiles() if f"event_date={day}" in file
    }


def assert_warehouse_matches_source(spark, database, source):
    for read_log in (read_feed, read_messages):
        assert collect_sorted_rows(
            read_log(spark, f"catalog:{database}")
        ) == collect_sorted_rows(read_log(spark, source))


def test_incremental_append_keeps_identical_rows_split_across_loads(
    spark, source_of, database
):
    feed_table = f"{database}.feed_actions"
    original_files = None
    new_rows = [TIED_ACTION, TIED_ACTION, TIED_ACTION, make_action(3, "2025-05-22")]
    for new_row_count in (0, 1, 4, 4):
        source = source_of(feed_actions=EARLY_ACTIONS + new_rows[:new_row_count])
        event_log_load(spark, source, database=database)
        assert_warehouse_matches_source(spark, database, source)
        original_files = original_files or list_partition_files(
            spark, feed_table, "2025-03-02"
        )
    assert original_files == list_partition_files(spark, feed_table, "2025-03-02")


@pytest.mark.parametrize("step, at_call", [("note", 1), ("append", 2), ("note", 2)])
def test_append_retry_after_failure_is_idempotent(
    spark, monkeypatch, source_of, database, step, at_call
):
    source = source_of(feed_actions=[*EARLY_ACTIONS, TIED_ACTION, TIED_ACTION])
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_on_call(patch, DatePartitionedTable, step, at_call)
        event_log_load(spark, source, database=database)

    event_log_load(spark, source, database=database)
    assert_warehouse_matches_source(spark, database, source)


def test_replace_mode_overwrites_or_clears_only_requested_partitions(
    spark, source_of, database
):
    unaffected_row = make_action(5, "2025-03-05")
    event_log_load(
        spark,
        source_of(feed_actions=[*EARLY_ACTIONS, unaffected_row]),
        database=database,
    )
    original_files = list_partition_files(
        spark, f"{database}.feed_actions", "2025-03-05"
    )

    corrected_source = source_of(feed_actions=[TIED_ACTION, unaffected_row])
    dates = (date(2025, 3, 1), date(2025, 3, 2))
    event_log_load(
        spark, corrected_source, database=database, mode="replace", dates=dates
    )
    assert_warehouse_matches_source(spark, database, corrected_source)
    event_log_load(spark, corrected_source, database=database)

    assert_warehouse_matches_source(spark, database, corrected_source)
    assert original_files == list_partition_files(
        spark, f"{database}.feed_actions", "2025-03-05"
    )


def test_catalog_reads_match_source_and_prune_partitions(spark, odd_source, database):
    event_log_load(spark, odd_source, database=database)
    for job in (sql_extract, reports.week_over_week):
        assert_same_rows(job(spark, f"catalog:{database}"), job(spark, odd_source))

    catalog_source = f"catalog:{database}"
    day = date(2025, 3, 22)
    sql = "SELECT * FROM feed_actions WHERE event_date = :day"
    extract_df = sql_extract(spark, catalog_source, sql=sql, values={"day": str(day)})
    for day_df in (read_feed(spark, catalog_source, DateRange(day, day)), extract_df):
        (scan,) = find_parquet_scans(collect_plan_nodes(day_df))
        assert scan.metrics().apply("numPartitions").value() == 1


def test_bound_parameters_prevent_sql_injection(spark, source_of):
    payload = "x' OR 1=1; DROP TABLE feed_actions -- {feed_actions} :city"  # Synthetic SQL injection attempt
    rows = [
        make_action(1, "2025-03-01", city=payload),
        make_action(2, "2025-03-01", city="x"),
    ]
    sql = "SELECT user_id AS `who {1}`, current_timezone() FROM Feed_Actions WHERE city = :city"
    result_df = sql_extract(
        spark, source_of(feed_actions=rows), sql=sql, values={"city": payload}
    )
    assert result_df.columns[0] == "who {1}" and collect_sorted_rows(result_df) == [
        (1, "America/New_York")
    ]


def test_sql_extract_runs_on_rebuilt_session(spark, empty_source):
    rebuilt_session = build_session(
        "metricloom tests", settings={"spark.executor.memory": "2g"}
    )
    assert sql_extract(rebuilt_session, empty_source).count() == 0


def test_sql_extract_reports_missing_table_or_parameter_without_fallback(
    spark, empty_source, database
):
    spark.range(1).write.saveAsTable(default_db_table := f"decoy_{database}")
    for source in (empty_source, f"catalog:{database}"):
        with pytest.raises(AnalysisException, match=default_db_table):
            sql_extract(spark, source, sql=f"SELECT * FROM {default_db_table}")
    with pytest.raises(AnalysisException, match="end_date"):
        sql_extract(spark, empty_source, values={"start_date": "2025-03-01"})
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("named", [True, False], ids=["catalog", "folder"])
def test_slices_are_created_appended_and_replaced(
    spark, source_of, database, output, named
):
    target = {"table": f"{database}.slices"} if named else {"output": output}
    source = source_of(
        feed_actions=[make_action(1, "2025-05-20"), make_action(1, "2025-05-21")]
    )
    previous_day_options = {"run_date": date(2025, 5, 21), "mode": "append"}

    def run_and_collect_views(source, **options):
        slices_df = activity.daily_slices_etl(spark, source, **target, **options)
        return [row.views for row in slices_df.collect()]

    assert (
        run_and_collect_views(source, **previous_day_options)
        == run_and_collect_views(source)
        == [1] * 3
    )
    assert run_and_collect_views(source, mode="append") == [1] * 6
    assert run_and_collect_views(source) == [1] * 3
    assert run_and_collect_views(source_of()) == []
    assert run_and_collect_views(source_of(), **previous_day_options) == [1] * 3
