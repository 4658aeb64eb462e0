"""Stage and load the raw CSV exports delivered by other teams."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from metricloom.sources.files import (
    REJECTED_RECORD_COLUMN,
    is_rejected,
    read_csv,
    write_csv,
)
from metricloom.sources.sinks import write_and_reload, write_table, write_concurrently
from metricloom.sources.storage import HadoopFolder
from metricloom.sources.tables import SCHEMAS, read_table

_logger = logging.getLogger(__name__)

# All other exports are comma-separated.
_SEPARATORS = {"stud_groups": ";", "stud_checks": ";"}


def stage_exports(
    spark: SparkSession, source: str, tables: Sequence[str], folder: str
) -> str:
    """Write each table to `<folder>/<table>.csv` in its delivery format and return the folder."""

    def stage_table(table: str) -> None:
        sep = _SEPARATORS.get(table, ",")
        write_csv(read_table(spark, source, table), f"{folder}/{table}.csv", sep=sep)

    write_concurrently(spark, *(partial(stage_table, table) for table in tables))
    return folder


def load_exports(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str],
    output: str,
    *,
    multiline: bool = False,
    prepare: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> dict[str, DataFrame]:
    """Parse each `<folder>/<table>.csv` once into `<output>/<table>` and return the valid rows.

    An export is a file or a folder of files; see `read_csv` for `multiline`. Records that do not
    match their schema are counted in a warning and quarantined in `<output>/rejected_records`.
    `prepare` maps table names to transformations applied before writing.
    """

    def load_table(table: str) -> DataFrame:
        path = f"{folder}/{table}.csv"
        sep = _SEPARATORS.get(table, ",")
        records = read_csv(spark, path, SCHEMAS[table], sep=sep, multiline=multiline)
        records = records.observe(
            observation := Observation(),
            F.count(REJECTED_RECORD_COLUMN).alias("rejected"),
        )
        if prepare and table in prepare:
            records = prepare[table](records)
        records = write_and_reload(records, f"{output}/{table}")

        rejected_folder = HadoopFolder(spark, f"{output}/rejected_records")
        if observation.get["rejected"]:
            _logger.warning(
                "%d records of %s were set aside", observation.get["rejected"], path
            )
        if observation.get["rejected"] or rejected_folder.has(f"export={table}"):
            rejected_df = records.filter(is_rejected()).select(REJECTED_RECORD_COLUMN)
            write_table(rejected_df, f"{rejected_folder.path}/export={table}")
        return records.filter(~is_rejected()).drop(REJECTED_RECORD_COLUMN)

    valid_dfs = write_concurrently(
        spark, *(partial(load_table, table) for table in tables)
    )
    return dict(zip(tables, valid_dfs, strict=True))


def read_late_assignments(
    spark: SparkSession, path: str, sep: str, multiline: bool
) -> DataFrame:
    """Read a late assignment file as (`id`, `grp`), mapping columns by position as headers vary."""
    schema = SCHEMAS["stud_groups"]
    return read_csv(spark, path, schema, sep=sep, by_position=True, multiline=multiline)


def read_domain_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a domain list as one row per `line`, so blank and malformed lines can be counted."""
    return spark.read.schema(SCHEMAS["domain_lines"]).text(path)
