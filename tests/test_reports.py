"""Tests for the side outputs of report jobs and their idempotency on retry."""

from datetime import date

from metricloom.functions.dates import DateRange
from metricloom.operators.domains import format_report_message
from metricloom.plans import rankings, reports, reports_sql, school, splits
from metricloom.sources.outbox import ReportOutbox
from metricloom.streaming.feed_sql import STREAM_WEEKLY_AUDIENCE
from tests.support import (
    make_action,
    assert_same_rows,
    make_message,
    collect_sorted_rows,
    run_sql,
    read_folder_text,
)

TODAY_PARAM = "as_of=2025-05-22"


def read_report_bodies(spark, output):
    return [
        body for *_, body in collect_sorted_rows(ReportOutbox(spark, output).read())
    ]


def test_rerun_overwrites_only_the_message_for_its_date(spark, source_of, output):
    rows = [make_action(1, "2025-05-20", "like"), make_action(1, "2025-05-21")]
    reports.report_outbox(spark, source_of(feed_actions=rows), output=output)
    corrected_source = source_of(
        feed_actions=rows * 32 + [make_action(2, "2025-05-21", "like")]
    )
    yesterday = DateRange.before(date(2025, 5, 22), days=1)
    reports.report_outbox(spark, corrected_source, period=yesterday, output=output)
    reports.feed_week_report(spark, corrected_source, output=output)

    assert read_report_bodies(spark, output) == [
        "Feed report for 2025-05-20\nDAU: 1\nViews: 0\nLikes: 1\nCTR: no data",
        "Feed report for 2025-05-21\nDAU: 2\nViews: 32\nLikes: 1\nCTR: 0.0312",
    ]
    assert spark.read.parquet(f"{output}/feed_week/{TODAY_PARAM}").count() == 2


def test_day_without_events_is_reported(spark, empty_source, output):
    reports.feed_week_report(spark, empty_source, output=output)
    assert read_report_bodies(spark, output) == [
        "Feed report for 2025-05-21\nNo rows were logged."
    ]


def test_app_report_rerun_does_not_duplicate_message(spark, source_of, output):
    views = [make_action(1, "2025-05-20")] * 4 + [make_action(1, "2025-05-21")] * 3
    likes = [make_action(1, "2025-05-20", "like"), make_action(2, "2025-05-21", "like")]
    source = source_of(
        feed_actions=views + likes, message_actions=[make_message(1, 2, "2025-05-21")]
    )
    for _ in range(2):
        reports.app_daily_report(spark, source, output=output)

    assert [body.splitlines() for body in read_report_bodies(spark, output)] == [
        [
            "App report for 2025-05-21",
            "DAU: 2 (+100.0% day over day)",
            "Views: 3 (-25.0% day over day)",
            "Likes: 1 (+0.0% day over day)",
            "CTR: 33.33% (+33.3% day over day)",
            "Messages sent: 1 (no data day over day)",
            "Senders: 1 (no data day over day)",
            "Receivers: 1 (no data day over day)",
        ]
    ]


def test_app_report_writes_attachment_and_chart_tables(spark, sample_source, output):
    reports.app_daily_report(spark, sample_source, output=output)

    header, *lines = read_folder_text(
        f"{output}/app_report_csv/{TODAY_PARAM}"
    ).splitlines()
    expected_kpis = run_sql(sample_source, reports_sql.DAILY_APP_KPIS)
    assert header.split(",") == expected_kpis.column_names
    assert [line[:10] for line in lines] == [
        str(row[0]) for row in collect_sorted_rows(expected_kpis)
    ]
    chart_queries = {
        "week_over_week": reports_sql.WEEK_OVER_WEEK,
        "weekly_audience": STREAM_WEEKLY_AUDIENCE,
    }
    for table, sql in chart_queries.items():
        chart_df = spark.read.parquet(f"{output}/{table}/{TODAY_PARAM}")
        assert_same_rows(chart_df, run_sql(sample_source, sql))


def test_attachment_includes_dates_after_run_date(spark, source_of, output):
    future_event = make_action(1, "2031-01-01", loaded_at="2025-05-21")
    reports.app_daily_report(
        spark, source_of(feed_actions=[future_event]), output=output
    )
    assert "\n2031-01-01,1," in read_folder_text(
        f"{output}/app_report_csv/{TODAY_PARAM}"
    )


def test_single_and_multipart_domain_messages_list_every_entry(
    spark, source_of, output
):
    longest = [f"{n:040}.xa,{n}" for n in range(100)]
    matches = [f"{n}.lumora.test,{n}" for n in range(100)]
    lines = [{"line": ",".join(entry.split(",")[::-1])} for entry in matches + longest]
    sections_df = rankings.domain_report(
        spark, source_of(domain_lines=lines), output=output
    )

    (body,) = read_report_bodies(spark, output)
    assert [section.splitlines()[1:] for section in body.split("\n\n")[2:]] == [
        longest,
        matches,
    ]
    parts = [
        text
        for _, text in collect_sorted_rows(
            format_report_message(sections_df, date(2025, 5, 22), 50)
        )
    ]
    assert len(parts) == 5 and "\n".join(parts) == body


def test_empty_domain_list_is_reported(spark, empty_source, output):
    rankings.domain_report(spark, empty_source, output=output)
    assert read_report_bodies(spark, output)[0].endswith(
        "\n\nLongest names: none\n\nSought domain: none"
    )


def test_domain_report_reads_list_from_csv(spark, tmp_path, output):
    # The malformed lines are synthetic test data.
    malformed = ["rank,domain", "4,a,b", "5", "6,"]
    (tmp_path / "list.csv").write_text(
        "\n".join(["1,a.xa", "2,lumora.test", "3,b.xa", *malformed])
    )
    for _ in range(2):
        rankings.domain_report(
            spark, "", list_path=str(tmp_path / "list.csv"), output=output
        )

    folder = f"{output}/domain_report/{TODAY_PARAM}"
    assert read_folder_text(f"{folder}/top_zone.csv") == "xa,2\ntest,1\n"
    assert (
        read_folder_text(f"{folder}/longest.csv")
        == read_folder_text(f"{folder}/match.csv")
        == "lumora.test,2\n"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/rejected")) == list(
        zip(sorted(malformed))
    )
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/rejected_count")) == [(4,)]
    assert [body.split("\n\n") for body in read_report_bodies(spark, output)] == [
        [
            "Domain report for 2025-05-22",
            "Largest zones (2 in all):\nxa,2\ntest,1",
            "Longest names (1 in all):\nlumora.test,2",
            "Sought domain (1 in all):\nlumora.test,2",
        ]
    ]


def test_malformed_staged_lines_are_quarantined_unchanged(spark, odd_source, output):
    result = rankings.domain_report(spark, odd_source, literal=True, output=output)

    malformed_sql = "FROM domain_lines WHERE line IS NULL OR NOT regexp_full_match(line, '[0-9]{1,18},[^,]+')"
    rejected_df = spark.read.parquet(f"{output}/domain_report/{TODAY_PARAM}/rejected")
    assert_same_rows(rejected_df, run_sql(odd_source, malformed_sql))
    assert all(
        "lumora.test" in row.item
        for row in result.filter("section = 'match'").collect()
    )


def test_game_report_headers_are_case_insensitive(spark, tmp_path, output):
    (tmp_path / "game_sales.csv").write_text(
        "Name,Platform,YEAR,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Global_Sales\n"
        '"Go, Go",Box,2008,Racing,Acme,1.50,0.30,0.10,2.00\n'
        '"Go, Go",Cube,2008,Racing,Acme,0.10,0.00,0.90,1.00\n'
        "Stop,Cube,2008,Puzzle,Bolt,1.00,0.40,0.60,2.50\n"
        "Unknown,Cube,N/A,Puzzle,Bolt,9.00,9.00,9.00,27.00\n"
    )
    for _ in range(2):
        rankings.game_sales_report(spark, "", exports=str(tmp_path), output=output)

    assert [body.splitlines() for body in read_report_bodies(spark, output)] == [
        [
            "Game sales of 2008, reported on 2025-05-22",
            "Best-selling title: Go, Go",
            "Best-selling genres in Europe: Puzzle, Racing",
            "Platform with most hits in North America: Box",
            "Publisher with the best mean sales in Japan: Bolt",
            "Titles that sold better in Europe than in Japan: 1",
        ]
    ]


def test_payment_experiment_reports_data_quality_issues(spark, source_of, output):
    source = source_of(
        stud_groups=[
            {"id": 1, "grp": "A"},
            {"id": 2, "grp": "A"},
            {"id": None, "grp": "B"},
        ],
        stud_groups_add=[{"student": 1, "test_grp": "B", "file_no": 1}],
        active_studs=[{"student_id": 1}],
        stud_checks=[{"student_id": 2, "rev": 5}],
    )
    school.payment_experiment(spark, source, output=output)

    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/repeated_assignments")
    ) == [(1, 2, 2)]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/inactive_payers")) == [
        (2, "A", 5)
    ]
    id_profile = (
        spark.read.parquet(f"{output}/school_profile")
        .filter("column_name = 'id'")
        .first()
    )
    assert (id_profile.total_rows, id_profile.non_null_rows) == (3, 2)


def test_aa_split_reports_every_group_size(spark, source_of, output):
    source = source_of(
        feed_actions=[make_action(user, "2025-03-21") for user in range(600)]
    )
    result = splits.aa_split_test(
        spark, source, groups=3, compare=(1, 0), output=output
    ).first()
    sizes = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{output}/group_sizes").drop("rated_users")
        )
    )

    assert sorted(sizes) == [0, 1, 2] and sum(sizes.values()) == 600
    assert (result.n_1, result.n_0) == (sizes[1], sizes[0])
