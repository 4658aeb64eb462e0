"""Streaming job that merges late-arriving assignment files into the payment experiment roster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricloom.operators import payments
from metricloom.sources.files import (
    CSV_READ_OPTIONS,
    REJECTED_RECORD_COLUMN,
    to_string_schema,
    cast_to_schema,
    write_csv,
)
from metricloom.sources.merged_table import NUM_BUCKETS, UpsertTable, hash_bucket_sql
from metricloom.sources.sinks import write_table
from metricloom.sources.storage import resolve_output_folder
from metricloom.sources.tables import SCHEMAS, read_table
from metricloom.streaming.replay import DEFAULT_BATCHES, StreamReplayer
from metricloom.streaming.runner import BATCH_BYTES, merge_batch, start_stream


def roster_table(
    spark: SparkSession, output: str, buckets: int = NUM_BUCKETS
) -> UpsertTable:
    schema = payments.ROSTER_SCHEMA
    bucket_expr = hash_bucket_sql("id", buckets)
    return UpsertTable(spark, f"{output}/roster", schema, payments.roster, bucket_expr)


def read_late_files_stream(
    spark: SparkSession, folder: str, sep: str = ",", multiline: bool = False
) -> DataFrame:
    """Stream CSV files from the `file_no=<n>` subfolders of `folder`, mapping columns by position.

    Files in any other location get a null `file_no`. See `read_csv` for `multiline`.
    """
    file_no = F.regexp_extract(
        "_metadata.file_path", r"file_no=(-?\d+)/[^/]+$", 1
    ).try_cast("int")
    raw_df = (
        spark.readStream.schema(to_string_schema(SCHEMAS["stud_groups"]))
        .options(header=True, sep=sep, multiLine=multiline, **CSV_READ_OPTIONS)
        .options(recursiveFileLookup=True, maxBytesPerTrigger=BATCH_BYTES)
        .csv(folder)
        .withColumn("file_no", file_no)
    )
    return cast_to_schema(raw_df, SCHEMAS["stud_groups"], sep)


def initialize_roster(
    original_df: DataFrame, output: str, buckets: int = NUM_BUCKETS
) -> None:
    """Merge the original (`id`, `grp`) assignments into `roster`, unless already loaded."""
    table = roster_table(original_df.sparkSession, output, buckets)
    if not table.progress.get("has_original"):
        null_columns = {
            "file_no": F.lit(None).cast("int"),
            REJECTED_RECORD_COLUMN: F.lit(None).cast("string"),
        }
        valid_df = _quarantine_invalid_rows(
            original_df.withColumns(null_columns), F.lit(True), output, "original"
        )
        table.merge(valid_df, has_original=True)


def start_assignment_merge(
    late_assignments: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that inserts new assignments into the roster and flags students in both arms.

    Rows missing a student, an arm or a file number are quarantined in `rejected_assignments`.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = _quarantine_invalid_rows(
            batch_df, F.col("file_no").isNotNull(), output, f"batch-{batch_id}"
        )
        merge_batch(roster_table(batch_df.sparkSession, output), valid_df, batch_id)

    return start_stream(
        late_assignments,
        "append",
        upsert_batch,
        f"{output}/roster/checkpoint",
        interval,
    )


def stream_assignment_merge(
    spark: SparkSession,
    source: str,
    *,
    batches: int = DEFAULT_BATCHES,
    buckets: int = NUM_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Initialize the roster from the original list, replay the late files into it and return it.

    The roster has one row per student and arm, with the first late file containing that pair (null
    for the original list) and an `in_both_arms` flag.
    """
    output = resolve_output_folder(spark, output, "stream_assignment_merge")
    initialize_roster(read_table(spark, source, "stud_groups"), output, buckets)

    def write_waves(rows: DataFrame, path: str) -> None:
        write_csv(rows, path, partition_by=["wave", "file_no"])

    table = "stud_groups_add"
    replayer = StreamReplayer(spark, f"{output}/roster/replay", [table])
    replayer.prepare(
        table, read_table(spark, source, table), F.col("file_no"), batches, write_waves
    )
    late_assignments = read_late_files_stream(
        spark, replayer.inbox(table), multiline=True
    )
    replayer.run(lambda: start_assignment_merge(late_assignments, output))
    return roster_table(spark, output).read()


def _quarantine_invalid_rows(
    rows: DataFrame, has_source: Column, output: str, load_id: str
) -> DataFrame:
    """Quarantine a load's invalid rows and return the valid ones with roster column names."""
    is_valid = payments.is_valid_assignment() & has_source
    write_table(rows.filter(~is_valid), f"{output}/rejected_assignments/load={load_id}")
    return rows.filter(is_valid).withColumnRenamed("file_no", "first_file_no")
