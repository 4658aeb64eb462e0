"""Loads are idempotent, resumable and independent of batch boundaries."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange
from metricloom.plans import (
    activity,
    activity_sql,
    marketplace,
    marketplace_sql,
    school,
)
from metricloom.sources import merged_table
from metricloom.sources.merged_table import UpsertTable, hash_bucket_sql
from metricloom.sources.storage import HadoopFolder, ProgressJournal
from tests.support import (
    InjectedFailure,
    make_action,
    assert_same_rows,
    list_data_files,
    fail_on_call,
    make_message,
    make_order,
    get_partitions,
    collect_sorted_rows,
    run_sql,
    make_shop_tables,
    write_rows,
)

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)


@pytest.mark.parametrize("part", [None, "day"])
@pytest.mark.parametrize("at_call", [1, 2], ids=["first load", "second load"])
@pytest.mark.parametrize(
    "step", ["publish", "_move"], ids=["rows written", "manifest drafted"]
)
def test_interrupted_merge_is_applied_exactly_once(
    spark, monkeypatch, output, part, step, at_call
):
    schema = "day date, n long"

    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    def load_pending_batches():
        table = UpsertTable(spark, output, schema, sum_by_day, part)
        batches = [[(FIRST, 1), (SECOND, 10)], [(SECOND, 100)]]
        for batch_id in range(table.progress.get("loads", 0), len(batches)):
            table.merge(
                spark.createDataFrame(batches[batch_id], schema), loads=batch_id + 1
            )
        return collect_sorted_rows(table.read())

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_on_call(patch, HadoopFolder, step, at_call)
        load_pending_batches()

    assert (
        load_pending_batches() == load_pending_batches() == [(FIRST, 1), (SECOND, 110)]
    )


def test_failed_merge_leaves_table_unchanged(spark, monkeypatch, output):
    table = UpsertTable(spark, output, "id long")
    table.merge(spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_on_call(patch, ProgressJournal, "append", at_call=1)
        table.merge(spark.range(2, 3))
    assert collect_sorted_rows(UpsertTable(spark, output, "id long").read()) == [
        (0,),
        (1,),
    ]

    table.merge(spark.range(2, 4))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,)]
    assert len(table.unused_folders()) == 1


def test_merge_rejects_concurrent_writer(spark, output):
    first_writer, second_writer = (
        UpsertTable(spark, output, "id long") for _ in range(2)
    )
    first_writer.merge(spark.range(1))
    with pytest.raises(FileExistsError, match="another writer"):
        second_writer.merge(spark.range(2))


def test_single_row_merge_writes_one_row(spark, output):
    UpsertTable(spark, output, "id long", part=hash_bucket_sql("id", 16)).merge(
        spark.range(1000)
    )
    files_before = list_data_files(output)
    table = UpsertTable(spark, output, "id long", part=hash_bucket_sql("id", 5))
    table.merge(spark.range(1000, 1001))

    (new_file,) = list_data_files(output) - files_before
    assert len(files_before) == 16 and pq.read_metadata(new_file).num_rows == 1
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(spark.range(1001))


def test_merge_compacts_only_partitions_over_folder_limit(spark, monkeypatch, output):
    monkeypatch.setattr(merged_table, "MAX_FOLDERS", 2)
    table = UpsertTable(spark, output, "id long", part="id % 2")
    for batch_df in (spark.range(4), spark.range(2, 5, 2), spark.range(4, 7, 2)):
        table.merge(batch_df)

    unused = table.unused_folders()
    assert [Path(folder).name for folder in unused] == ["part=0"] * 3
    assert not any(
        folder in file for folder in unused for file in table.read().inputFiles()
    )
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (3,), (4,), (6,)]


def test_journal_finds_last_entry_without_directory_listing(spark, monkeypatch, output):
    monkeypatch.delattr(HadoopFolder, "names")
    for index in range(20):
        journal = ProgressJournal(spark, output)
        assert journal.last() == ({"n": index - 1} if index else None)
        journal.append({"n": index})


def test_nightly_rerun_overwrites_only_its_date_partition(spark, source_of, output):
    rows = [
        make_action(1, "2025-05-20", os="iOS", age=9),
        make_action(1, "2025-05-21", os="iOS", age=10),
    ]
    source = source_of(feed_actions=rows)
    activity.daily_slices_etl(spark, source, run_date=date(2025, 5, 21), output=output)
    activity.daily_slices_etl(spark, source, output=output)
    other_day_files = list_data_files(f"{output}/daily_slices/event_date=2025-05-20")

    result = activity.daily_slices_etl(
        spark, source_of(feed_actions=rows * 2), output=output
    )

    expected_slices = [("age", "10", 2), ("gender", "unknown", 2), ("os", "iOS", 2)]
    assert [row[1:4] for row in collect_sorted_rows(result)] == expected_slices
    assert (
        list_data_files(f"{output}/daily_slices/event_date=2025-05-20")
        == other_day_files
    )
    (data_file,) = list_data_files(f"{output}/daily_slices/event_date=2025-05-21")
    assert pq.read_table(data_file)["dimension"].to_pylist() == ["age", "gender", "os"]


def test_rerun_clears_partition_when_source_rows_are_deleted(spark, source_of, output):
    source = source_of(feed_actions=[make_action(1, "2025-05-21")])
    assert activity.daily_slices_etl(spark, source, output=output).count() == 3
    assert activity.daily_slices_etl(spark, source_of(), output=output).count() == 0


def test_resumed_backfill_skips_committed_partitions(
    spark, monkeypatch, odd_source, output
):
    options = {
        "period": DateRange(date(2025, 3, 21), date(2025, 3, 26)),
        "output": output,
    }
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_on_call(patch, HadoopFolder, "mark", at_call=3)
        activity.daily_slices_backfill(spark, odd_source, days_per_commit=2, **options)
    committed_files = list_data_files(f"{output}/daily_slices/event_date=2025-03-22")

    result = activity.daily_slices_backfill(spark, odd_source, **options)

    date_filter = "event_date BETWEEN '2025-03-21' AND '2025-03-26'"
    expected_sql = f"FROM ({activity_sql.DAILY_SLICES_BACKFILL}) WHERE {date_filter}"
    assert_same_rows(result, run_sql(odd_source, expected_sql))
    assert committed_files and committed_files <= list_data_files(output)


def test_receive_only_users_can_be_excluded(spark, source_of):
    source = source_of(message_actions=[make_message(1, 2, "2025-03-01")] * 2)
    columns = ("user_id", "messages_sent", "messages_received", "users_received")
    all_users_df = activity.user_day_activity(spark, source)
    senders_df = activity.user_day_activity(spark, source, keep_receive_only=False)

    assert collect_sorted_rows(all_users_df.select(*columns)) == [
        (1, 2, 0, 0),
        (2, 0, 2, 1),
    ]
    assert collect_sorted_rows(senders_df.select(*columns)) == [(1, 2, 0, 0)]


def test_late_arriving_row_updates_only_its_date_partition(spark, source_of, output):
    late_event = make_action(1, "2025-03-01", "like", loaded_at="2025-05-21")
    source = source_of(
        feed_actions=[
            make_action(1, "2025-03-01"),
            make_action(1, "2025-03-02"),
            late_event,
        ]
    )
    before_df = activity.user_day_feed_merge(
        spark, source, open_day=date(2025, 5, 21), output=output
    )
    assert collect_sorted_rows(before_df.select("views", "likes")) == [(1, 0), (1, 0)]
    files_before = list_data_files(output)

    after_df = activity.user_day_feed_merge(spark, source, output=output)

    assert_same_rows(after_df, run_sql(source, activity_sql.USER_DAY_FEED_MERGE))
    assert get_partitions(list_data_files(output) - files_before) == {"2025-03-01"}


def test_user_day_merge_is_independent_of_batch_boundaries(spark, source_of, output):
    early_event = make_action(1, "2025-03-01")
    tied_event = make_action(1, "2025-05-22 19:10")
    late_event = make_action(1, "2025-03-01", "like", loaded_at="2025-05-22 19:10")
    events = [
        early_event,
        early_event,
        tied_event,
        tied_event,
        late_event,
        make_action(1, "2025-05-22 19:11"),
    ]
    for event_count in (1, 3, 4, 6, 6):
        source = source_of(feed_actions=events[:event_count])
        files_before = list_data_files(output)
        result = activity.user_day_feed_merge(spark, source, output=output)
        assert_same_rows(result, run_sql(source, activity_sql.USER_DAY_FEED_MERGE))
    assert not get_partitions(list_data_files(output) - files_before)


def test_incremental_load_prunes_old_load_date_partitions(spark, tmp_path, output):
    def write_and_merge_partition(day):
        file = tmp_path / f"feed_actions.parquet/load_date={day}/rows.parquet"
        write_rows(file, "feed_actions", [make_action(1, "2025-03-01", loaded_at=day)])
        return (
            file,
            activity.user_day_feed_merge(spark, str(tmp_path), output=output)
            .first()
            .views,
        )

    first_file, _ = write_and_merge_partition("2025-05-20")
    write_and_merge_partition("2025-05-21")
    first_file.write_text(
        "not Parquet"
    )  # Corrupt the file so that reading it fails the test.
    assert write_and_merge_partition("2025-05-22")[1] == 3


def test_lifetime_upsert_applies_new_and_updated_orders(spark, source_of, output):
    old_orders = [make_order(f"p{n}", "2018-01-01") for n in range(100)]
    snapshots = [
        [make_order("p0", "2018-08-30", "shipped"), make_order("b", "2018-09-10")],
        [
            make_order("p0", "2018-08-30"),
            make_order("b", "2018-09-10"),
            make_order("c", "2018-09-20"),
        ],
        [
            make_order("p0", "2018-08-30"),
            make_order("b", "2018-09-10", "canceled"),
            make_order("c", "2018-09-20"),
        ],
    ]
    for recent_orders in snapshots:
        source = source_of(**make_shop_tables(*old_orders, *recent_orders))
        files_before = list_data_files(output)
        result = marketplace.customer_lifetime_upsert(spark, source, output=output)
        assert_same_rows(
            result, run_sql(source, marketplace_sql.CUSTOMER_LIFETIME_UPSERT)
        )
    assert len(get_partitions(list_data_files(output) - files_before)) == 1

    empty_source_result = marketplace.customer_lifetime_upsert(
        spark, source_of(), output=output
    )
    assert_same_rows(empty_source_result, result)


def test_lifetime_upsert_is_independent_of_batch_boundaries(spark, odd_source, output):
    upsert = marketplace.customer_lifetime_upsert
    upsert(spark, odd_source, open_month=date(2018, 9, 15), output=output)
    result = upsert(
        spark, odd_source, monthly_loads_from=date(2018, 3, 1), output=output
    )

    expected = run_sql(odd_source, marketplace_sql.CUSTOMER_LIFETIME_UPSERT)
    assert_same_rows(result, expected)
    mean = spark.read.parquet(f"{output}/mean_lifetime").first().mean_lifetime_days
    assert mean == pytest.approx(expected["lifetime_days"].to_numpy().mean())


def test_shop_load_records_unparseable_timestamps(spark, odd_source, output):
    marketplace.shop_tables_load(spark, odd_source, output=output)
    exports_path = f"{output}/shop_exports"
    load = partial(marketplace.shop_tables_load, exports=exports_path, multiline=True)
    orders_df = load(spark, "", output=output)
    items_df = spark.read.parquet(f"{output}/shop_items")
    unparseable_df = spark.read.parquet(f"{output}/unreadable_times")
    profile_df = spark.read.parquet(f"{output}/shop_profile")

    (order_error_count,) = orders_df.agg(F.sum("unreadable_times")).first()
    (item_error_count,) = items_df.agg(F.sum(F.size("unreadable"))).first()
    assert unparseable_df.count() == order_error_count + item_error_count
    assert {"", "2018-02-30 10:00:00"} <= {row.text for row in unparseable_df.collect()}
    deadline_profile = profile_df.filter("column_name = 'shipping_limit_date'").first()
    assert deadline_profile.data_type == "timestamp_ntz"
    assert (
        deadline_profile.non_null_rows
        == items_df.dropna(subset="shipping_limit_date").count()
        > 0
    )


def test_late_files_merge_by_column_position_in_any_arrival_order(
    spark, source_of, tmp_path
):
    source = source_of(
        stud_groups=[{"id": 1, "grp": "A"}],
        active_studs=[{"student_id": student} for student in (1, 2, 3)],
        stud_checks=[{"student_id": 2, "rev": 30}, {"student_id": 2, "rev": -10}],
    )
    (tmp_path / "x.csv").write_text("grp,id\n1,A\n2,A\n,B\nnobody,A\n")
    (tmp_path / "y.csv").write_text("Pupil,Arm\n3,B\n2,A\n4,B\n3,b\n")

    def merge_late_files(names):
        for name in names:
            paths = {
                "late_file": f"{tmp_path}/{name}.csv",
                "output": f"{tmp_path}/{names}",
            }
            metrics_df = school.payment_metrics_refresh(spark, source, **paths)
        return collect_sorted_rows(metrics_df)

    expected = [("A", 2, 1, 1, 0.5, 10, 20), ("B", 1, 1, 0, 0, 0, None)]
    assert merge_late_files("xy") == merge_late_files("yxy") == expected


def test_late_file_separator_mismatch_is_detected(spark, source_of, tmp_path, output):
    source = source_of(active_studs=[{"student_id": 1}])
    (tmp_path / "late.csv").write_text("id;grp\n1;A\nnobody;B\n2;b\n")
    refresh = partial(school.payment_metrics_refresh, late_file=f"{tmp_path}/late.csv")
    with pytest.raises(ValueError, match="separator"):
        refresh(spark, source, output=output)

    assert refresh(spark, source, sep=";", output=output).first().added_students == 1
    rejected_df = spark.read.parquet(f"{output}/rejected_late_rows")
    assert [row[:3] for row in collect_sorted_rows(rejected_df)] == [
        (2, "b", None),
        (None, "B", "nobody;B"),
    ]
