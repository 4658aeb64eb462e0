import json
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from metricloom.functions.dates import DateRange
from metricloom.plans import quality, rankings, reports
from metricloom.sources import exports, storage, tables
from metricloom.sources.files import read_csv, stage_headerless_csv, write_csv
from tests.support import (
    make_action,
    assert_same_rows,
    collect_sorted_rows,
    read_folder_text,
    write_rows,
)


def test_csv_export_round_trip_preserves_values(spark, odd_source, output):
    table_names = [
        "stud_groups",
        "stud_checks",
        "shop_orders",
        "shop_items",
        "game_sales",
    ]
    exports.stage_exports(spark, odd_source, table_names, output)
    for table, df in exports.load_exports(
        spark, output, table_names, output, multiline=True
    ).items():
        assert collect_sorted_rows(df) == collect_sorted_rows(
            tables.read_table(spark, odd_source, table)
        )
    assert read_folder_text(f"{output}/stud_checks.csv").startswith(
        "student_id;rev;subject\n"
    )


def test_single_column_export_preserves_nulls(spark, source_of, output):
    source = source_of(active_studs=[{"student_id": None}, {"student_id": 1}])
    exports.stage_exports(spark, source, ["active_studs"], output)
    (students_df,) = exports.load_exports(
        spark, output, ["active_studs"], output
    ).values()
    assert collect_sorted_rows(students_df) == [(1,), (None,)]


@pytest.mark.parametrize("first_value", ["a\rb", "a\r\nb", "\ufeff1", "#", "", None])
def test_headerless_csv_reads_first_line_as_data(spark, output, first_value):
    rows = [(first_value, "x"), ("2", None), ("3", ' "q" ')]
    df = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    assert collect_sorted_rows(
        stage_headerless_csv(df, output, "a string, b string")
    ) == collect_sorted_rows(df)


def test_csv_round_trip_preserves_special_characters(spark, output):
    values = [
        *map(
            "".join, product(["", "a", " ", '"', ",", "\\", "\n", "\r", "\0"], repeat=4)
        )
    ]
    schema = "a string, b string"
    df = spark.createDataFrame(zip(values, reversed(values), strict=True), schema)
    write_csv(df, f"{output}/headed")

    loaded_df = read_csv(spark, f"{output}/headed", schema, multiline=True)
    assert collect_sorted_rows(loaded_df) == [
        (*row, None) for row in collect_sorted_rows(df)
    ]
    assert collect_sorted_rows(
        stage_headerless_csv(df, f"{output}/bare", schema)
    ) == collect_sorted_rows(df)


def test_load_exports_raises_on_swapped_columns(spark, tmp_path):
    (tmp_path / "shop_customers.csv").write_text(
        "customer_unique_id,customer_id\na,b\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        exports.load_exports(spark, str(tmp_path), ["shop_customers"], str(tmp_path))


def test_large_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text("id,grp\n" + f"1,{'A' * 100}\n" * 150_000)
    df = read_csv(spark, str(tmp_path / "large.csv"), "id bigint, grp string")
    partition_counts = [
        row[1] for row in df.groupBy(F.spark_partition_id()).sum("id").collect()
    ]
    assert len(partition_counts) > 1 and sum(partition_counts) == 150_000


def test_malformed_records_are_quarantined_and_counted(spark, tmp_path, output, caplog):
    def load_lines(*lines):
        (tmp_path / "stud_checks.csv").write_text(
            "\n".join(["student_id;rev;subject", *lines])
        )
        (checks_df,) = exports.load_exports(
            spark, str(tmp_path), ["stud_checks"], output
        ).values()
        return collect_sorted_rows(checks_df), collect_sorted_rows(
            spark.read.parquet(f"{output}/rejected_records")
        )

    # These malformed records are synthetic.
    malformed = ["2;12,50;Math", "3;12.50 RUB;Math", "4;1", "5;1;Math;more"]
    accepted, rejected = load_lines("1;12.50;Math", ";;", *malformed)

    assert accepted == [(1, 12.5, "Math"), (None, None, None)]
    assert rejected == [(record, "stud_checks") for record in malformed]
    assert "4 records" in caplog.text
    assert load_lines("2;12.50;Math") == ([(2, 12.5, "Math")], [])


def test_column_profile_reports_stored_schema(spark, tmp_path):
    stored_df = spark.createDataFrame(
        [("A", None, 1)], "grp string, id int, `extra.1` long"
    )
    stored_df.write.parquet(f"{tmp_path}/stud_groups.parquet")
    profile_df = quality.column_profile(spark, str(tmp_path), tables=("stud_groups",))
    assert collect_sorted_rows(
        profile_df.select("position", "column_name", "data_type", "non_null_rows")
    ) == [
        (1, "grp", "string", 1),
        (2, "id", "int", 0),
        (3, "extra.1", "bigint", 1),
    ]


def test_json_records_keep_two_decimals(spark, odd_source, output):
    row_count = rankings.game_year_records(
        spark, odd_source, year=2008, output=output
    ).count()
    records = read_folder_text(f"{output}/game_records/2008").strip().split("\n")

    assert len(records) == row_count
    assert "0.50" in {
        json.loads(record, parse_float=str)["na_sales"] for record in records
    }


def test_catalog_source_matches_file_source(spark, odd_source):
    feed_df = tables.read_table(spark, odd_source, "feed_actions")
    feed_df.withColumn("unused", F.lit(1)).createOrReplaceGlobalTempView("feed_actions")
    assert_same_rows(
        reports.feed_week_report(spark, "catalog:global_temp"),
        reports.feed_week_report(spark, odd_source),
    )


def test_ad_hoc_sql_resolves_tables_and_binds_parameters(spark, source_of):
    source = source_of(
        feed_actions=[
            make_action(1, "2025-03-01"),
            make_action(2, "2025-03-01", "like"),
        ]
    )
    sql = "SELECT user_id FROM feed_actions WHERE action = :action"
    assert collect_sorted_rows(
        tables.query_tables(spark, source, sql, {"action": "like"})
    ) == [(2,)]


def test_read_feed_prunes_partitions_outside_date_range(spark, tmp_path):
    log_dir = tmp_path / "feed_actions.parquet"
    write_rows(
        log_dir / "event_date=2025-05-21/a.parquet",
        "feed_actions",
        [make_action(1, "2025-05-21")],
    )
    # Add a deliberately corrupt file so the read fails unless this partition is pruned.
    (log_dir / "event_date=2025-05-20").mkdir()
    (log_dir / "event_date=2025-05-20/a.parquet").write_text("not Parquet")

    feed_df = tables.read_feed(
        spark, str(tmp_path), DateRange.before(date(2025, 5, 22), days=1)
    )
    assert collect_sorted_rows(feed_df.select("user_id", "event_date")) == [
        (1, date(2025, 5, 21))
    ]


def test_materialize_checkpoints_to_shared_storage(spark):
    shared_root = storage.get_shared_root(spark).removeprefix("file:")
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.iterdir())

    assert storage.materialize(spark.range(3)).count() == 3
    assert (
        checkpoint_dir.is_relative_to(shared_root)
        and set(checkpoint_dir.iterdir()) - checkpoints_before
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
