"""Streaming tests that add input files incrementally and restart the query after each delivery."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from metricloom.operators.anomalies import BandRule
from metricloom.plans.monitoring import anomaly_replay_by_city
from metricloom.plans.reports_sql import DAILY_FEED_KPIS
from metricloom.sources.merged_table import UpsertTable
from metricloom.sources.outbox import AlertOutbox, StallOutbox
from metricloom.streaming import feed, feed_sql, roster, slots, slots_sql
from metricloom.streaming.runner import read_log_stream
from tests.support import (
    make_action,
    assert_same_rows,
    list_data_files,
    make_message,
    get_partitions,
    collect_sorted_rows,
    run_sql,
    write_rows,
)


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that writes one input file per event log and runs a query to completion."""
    file_numbers = count()

    def write_and_process(start_query, **rows_by_table):
        for table, rows in rows_by_table.items():
            write_rows(tmp_path / table / f"{next(file_numbers)}.parquet", table, rows)
        stream_dfs = [
            read_log_stream(spark, str(tmp_path / table), table)
            for table in rows_by_table
        ]
        start_query(*stream_dfs, output).awaitTermination()

    return write_and_process


def fail_after_call(monkeypatch, owner, attr_name, at_call):
    """Patch a function to raise after call number `at_call` (1-based) completes."""
    original = getattr(owner, attr_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == at_call:
            raise RuntimeError("interrupted")
        return result

    monkeypatch.setattr(owner, attr_name, wrapper)


def test_daily_kpis_deduplicate_users_across_batches(spark, deliver, output):
    deliver(
        feed.start_daily_kpis,
        feed_actions=[make_action(1, "2025-03-01"), make_action(1, "2025-05-01")],
    )
    late_rows = [
        make_action(user_id, "2025-03-01", "like", loaded_at="2025-05-02")
        for user_id in (1, 2)
    ]
    deliver(feed.start_daily_kpis, feed_actions=late_rows)

    assert collect_sorted_rows(feed.daily_kpis_table(spark, output).read()) == [
        (date(2025, 3, 1), 2, 1, 2, 2.0),
        (date(2025, 5, 1), 1, 1, 0, 0.0),
    ]


def test_running_query_processes_successive_batches(spark, tmp_path, output):
    write_rows(tmp_path / "log/0.parquet", "feed_actions", [])
    stream_df = read_log_stream(spark, str(tmp_path / "log"), "feed_actions")
    query = feed.start_daily_kpis(stream_df, output, interval="100 milliseconds")
    try:
        for user_count in (2, 3, 4):
            rows = [make_action(user_id, "2025-03-01") for user_id in range(user_count)]
            write_rows(tmp_path / "next.parquet", "feed_actions", rows)
            (tmp_path / "next.parquet").rename(tmp_path / f"log/{user_count}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_rows(feed.daily_kpis_table(spark, output).read()) == [
        (date(2025, 3, 1), 4, 9, 0, 0)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_event_updates_its_week_and_following_week(spark, deliver, output):
    def read_weekly_counts():
        return [
            row[1:]
            for row in collect_sorted_rows(
                feed.weekly_audience_table(spark, output).read()
            )
        ]

    visits = [make_action(1, "2025-03-03"), make_action(1, "2025-03-17")]
    deliver(feed.start_weekly_audience, feed_actions=visits)
    assert read_weekly_counts() == [(1, 0, 0), (0, 0, -1), (1, 0, 0), (0, 0, -1)]

    deliver(
        feed.start_weekly_audience, feed_actions=[*visits, make_action(1, "2025-03-10")]
    )
    assert read_weekly_counts() == [(1, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, -1)]


def test_ctr_monitor_refreshes_after_each_batch(spark, deliver, output):
    def read_control_user_counts():
        return [
            row[1]
            for row in collect_sorted_rows(
                spark.read.parquet(f"{output}/ctr_monitor/rows")
            )
        ]

    deliver(
        feed.start_ctr_monitor, feed_actions=[make_action(1, "2025-03-30", exp_group=1)]
    )
    assert read_control_user_counts() == [0, 0, 1, 1, 1, 1, 1]

    late_rows = [make_action(user_id, "2025-03-29", exp_group=1) for user_id in (1, 2)]
    deliver(feed.start_ctr_monitor, feed_actions=late_rows)
    assert read_control_user_counts() == [0, 2, 2, 2, 2, 2, 2]


@pytest.mark.parametrize(
    "start", [feed.start_daily_kpis, feed.start_weekly_audience, feed.start_ctr_monitor]
)
def test_batch_writes_only_affected_partition_without_state_store(
    deliver, output, start
):
    days = ("2025-03-28", "2025-03-31", "2025-04-20")
    deliver(
        start,
        feed_actions=[
            make_action(user_id, day, exp_group=1)
            for user_id in range(50)
            for day in days
        ],
    )
    files_before = list_data_files(output)
    deliver(start, feed_actions=[make_action(99, days[0], exp_group=1)])

    assert len(get_partitions(files_before) - {"all"}) >= 3
    assert len(get_partitions(list_data_files(output) - files_before) - {"all"}) == 1
    assert not list(Path(output).glob("*/checkpoint/state"))


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, output):
    for user_id in range(3):
        write_rows(
            tmp_path / f"log/{user_id}.parquet",
            "feed_actions",
            [make_action(user_id, "2025-03-01")],
        )
    stream_df = read_log_stream(
        spark, str(tmp_path / "log"), "feed_actions", batch_bytes=1
    )
    (query := feed.start_daily_kpis(stream_df, output)).awaitTermination()

    assert query.lastProgress.batchId == 2
    assert feed.daily_kpis_table(spark, output).read().first().dau == 3


def test_state_eviction_preserves_events_within_allowed_lateness(
    spark, deliver, output
):
    def run_batch(feed_rows, message_rows):
        deliver(
            slots.start_slot_metrics,
            feed_actions=feed_rows,
            message_actions=message_rows,
        )

    future_dated_row = make_action(9, "2031-01-01", loaded_at="2025-03-01")
    run_batch(
        [make_action(1, "2025-03-01"), future_dated_row],
        [make_message(1, 2, "2025-03-01")],
    )
    before_cutoff_row = make_action(1, "2025-03-01", loaded_at="2025-03-02 23:59")
    too_late_row = make_action(2, "2025-03-01", loaded_at="2025-03-03")
    run_batch([before_cutoff_row, too_late_row, make_action(1, "2025-04-01")], [])
    run_batch([make_action(1, "2025-04-01")], [])
    message_backlog = [
        make_message(3, None, "2025-03-01 00:14"),
        make_message(1, 2, "2025-04-01"),
    ]
    run_batch([make_action(1, "2025-04-01")], message_backlog)
    run_batch([make_action(1, "2025-04-01")], [])

    assert collect_sorted_rows(slots.read_slot_metrics(spark, output)) == [
        (datetime(2025, 3, 1), 1, 2, 2, 0, 0, 2),
        (datetime(2025, 4, 1), 1, 1, 4, 0, 0, 1),
        (datetime(2031, 1, 1), 1, 0, 1, 0, 0, 0),
    ]
    state_df = spark.read.format("statestore").load(f"{output}/slot_metrics/checkpoint")
    retained_slots = collect_sorted_rows(state_df.select("key.ts").distinct())
    assert retained_slots == [(datetime(2025, 4, 1),), (datetime(2031, 1, 1),)]


def test_slot_is_evaluated_after_both_logs_pass_grace_period(spark, deliver, output):
    def run_batch(feed_rows, message_rows):
        deliver(
            slots.start_anomaly_alerts,
            feed_actions=feed_rows,
            message_actions=message_rows,
        )
        alerts_df = slots.live_alerts(spark, output).read().filter("metric = 'views'")
        return collect_sorted_rows(alerts_df.select("ts", "current_value"))

    noon = datetime(2025, 3, 1, 12)
    baseline_rows = [
        make_action(1, noon - timedelta(minutes=15 * slot)) for slot in range(5)
    ]
    deadline = noon + timedelta(minutes=30)
    after_deadline = deadline + timedelta(seconds=1)

    assert (
        run_batch(
            [*baseline_rows, make_action(1, deadline)],
            [make_message(1, 2, after_deadline)],
        )
        == []
    )
    spike_rows = [make_action(1, noon, loaded_at=deadline)] * 50 + [
        make_action(1, noon, loaded_at=after_deadline)
    ]
    assert run_batch([*spike_rows, make_action(1, after_deadline)], []) == [(noon, 51)]
    assert run_batch([make_action(1, after_deadline)], []) == [(noon, 51)]


def test_idle_log_blocks_slot_evaluation_until_forced(spark, deliver, output):
    start_time = datetime(1969, 12, 31, 23)
    rows = [
        make_action(1, start_time + timedelta(minutes=15 * slot))
        for slot in (0, 1, 2, 3, 4, 4, 90)
    ]
    deliver(slots.start_anomaly_alerts, feed_actions=rows, message_actions=[])
    assert slots.live_alerts(spark, output).judged_through() is None

    slots.evaluate_pending_slots(spark, output, through=datetime(1970, 1, 1, 0, 20))

    alerts_df = (
        slots.live_alerts(spark, output).read().select("metric", "ts", "current_value")
    )
    assert collect_sorted_rows(alerts_df) == [("views", datetime(1970, 1, 1), 2)]


def test_each_log_stall_is_reported_once(spark, deliver, output):
    def run_batch(feed_time, *message_times):
        rows_by_table = {
            "feed_actions": [make_action(1, f"2025-03-01 {feed_time}")],
            "message_actions": [
                make_message(1, 2, f"2025-03-01 {time}") for time in message_times
            ],
        }
        deliver(slots.start_anomaly_alerts, **rows_by_table)
        return [
            (log, since.hour)
            for log, since, _ in collect_sorted_rows(StallOutbox(spark, output).read())
        ]

    assert run_batch("10:59", "10:00") == []
    assert run_batch("11:00") == [("message_actions", 10)]
    outbox_files = list_data_files(f"{output}/stalled_logs")
    assert run_batch("12:00") == [("message_actions", 10)]
    assert run_batch("15:00", "13:00") == [
        ("message_actions", 10),
        ("message_actions", 13),
    ]
    assert outbox_files <= list_data_files(output)


def test_streaming_alerts_match_batch_replay_with_custom_rule(spark, source_of):
    start_time = datetime(2025, 3, 1)
    rule = BandRule(width=0.5, slots=7)
    rows = [
        make_action(user_id, start_time + timedelta(minutes=30 * slot), city="Ørby")
        for slot in range(60)
        for user_id in range(1 + slot**3 % 11)
    ]
    source = source_of(feed_actions=rows, message_actions=rows[::5])

    batch_alerts = (
        anomaly_replay_by_city(spark, source, rule=rule).drop("city").toArrow()
    )
    assert_same_rows(
        slots.stream_anomaly_alerts(spark, source, rule=rule), batch_alerts
    )
    assert batch_alerts.num_rows > 0


@pytest.mark.parametrize(
    ("job", "sql", "owner", "step"),
    [
        (feed.stream_daily_kpis, DAILY_FEED_KPIS, UpsertTable, "merge"),
        (
            feed.stream_weekly_audience,
            feed_sql.STREAM_WEEKLY_AUDIENCE,
            UpsertTable,
            "_write",
        ),
        (feed.stream_ctr_monitor, feed_sql.STREAM_CTR_MONITOR, feed, "_refresh"),
        (
            slots.stream_anomaly_alerts,
            slots_sql.STREAM_ANOMALY_ALERTS,
            AlertOutbox,
            "post",
        ),
    ],
    ids=[
        "after a merge",
        "within a merge",
        "before the readout",
        "after posting alerts",
    ],
)
def test_batch_retry_after_write_is_idempotent(
    spark, monkeypatch, odd_source, output, job, sql, owner, step
):
    fail_after_call(monkeypatch, owner, step, at_call=2)
    with pytest.raises(StreamingQueryException, match="interrupted"):
        job(spark, odd_source, batches=4, output=output)

    assert_same_rows(job(spark, odd_source, output=output), run_sql(odd_source, sql))
    assert_same_rows(job(spark, odd_source, output=output), run_sql(odd_source, sql))


def test_late_files_update_roster_and_quarantine_invalid_rows(spark, tmp_path, output):
    def ingest_file(file_no, csv_text):
        input_dir = tmp_path / (f"inbox/file_no={file_no}" if file_no else "inbox")
        input_dir.mkdir(parents=True, exist_ok=True)
        (input_dir / "late.csv").write_text(csv_text)
        stream_df = roster.read_late_files_stream(spark, str(tmp_path / "inbox"))
        roster.start_assignment_merge(stream_df, output).awaitTermination()
        return collect_sorted_rows(roster.roster_table(spark, output).read())

    assert ingest_file(2, "who,arm\n1,A\n1,A\n,B\n") == [(1, "A", 2, False)]
    assert ingest_file(1, "a,b\n1,A\n1,B\n2,b\n") == [
        (1, "A", 1, True),
        (1, "B", 1, True),
    ]
    assert ingest_file(None, "a,b\n3,A\n4;B\n") == [
        (1, "A", 1, True),
        (1, "B", 1, True),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/rejected_assignments").drop("load")
    ) == [
        (2, "b", 1, None),
        (3, "A", None, None),
        (None, "B", 2, None),
        (None, None, None, "4;B,"),
    ]
