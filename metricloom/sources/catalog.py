"""Session catalog tables used as load targets."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_MODES = ("append", "replace")


def validate_write_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"the mode must be one of {WRITE_MODES}, not {mode!r}")


class DatePartitionedTable:
    """A catalog table partitioned by `event_date`, created if it does not exist.

    `columns` is the DDL for the non-partition columns. Rows in each file are sorted by `sort_by`.
    """

    def __init__(
        self, spark: SparkSession, name: str, columns: str, sort_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._name = name
        self._sort_by = sort_by
        self._run(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({columns}, event_date date)
            USING parquet PARTITIONED BY (event_date)"""
        )

    def read(self) -> DataFrame:
        return self._spark.table(self._name)

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions, preserving existing data."""
        self._arranged(df).write.insertInto(self._name)

    def replace(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite each partition in `days` with its rows from `df`, evaluating `df` once per day.

        A static partition spec protects other partitions regardless of the session's overwrite
        mode, and truncates a partition that no longer has any rows.
        """
        for day in days:
            partition_df = self._arranged(df.filter(F.col("event_date") == day)).drop(
                "event_date"
            )
            target = (
                f"IDENTIFIER(:table) PARTITION (event_date = DATE '{day.isoformat()}')"
            )
            self._run(
                f"INSERT OVERWRITE TABLE {target} SELECT * FROM {{rows}}",
                rows=partition_df,
            )

    def note(self, key: str, value: str) -> None:
        """Store a job's own plain text as a table property, so it shares the table's lifetime."""
        self._run(
            f"ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES ('{key}' = '{value}')"
        )

    def noted(self, key: str) -> str:
        return dict(self._run("SHOW TBLPROPERTIES IDENTIFIER(:table)").collect()).get(
            key, ""
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        rebalanced_df = df.select(*self.read().columns).hint("rebalance", "event_date")
        return rebalanced_df.sortWithinPartitions("event_date", *self._sort_by)

    def _run(self, statement: str, **dataframes: DataFrame) -> DataFrame:
        return self._spark.sql(statement, {"table": self._name}, **dataframes)
