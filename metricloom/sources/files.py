"""CSV and JSON readers and writers that round-trip values losslessly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark reads both an empty field and `""` as null unless `nullValue` is set to a sentinel. This
# one is a Unicode noncharacter, which by definition never occurs in text.
_NULL_SENTINEL = "\uffff"

_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quotes are escaped by doubling. If unset, the second option is NUL, which the parser then drops.
_QUOTING_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

CSV_READ_OPTIONS = {**_QUOTING_OPTIONS, "nullValue": _NULL_SENTINEL}

# Values may contain line breaks, making files unsplittable. Cap file size to keep reads parallel.
_FILE_SIZE_OPTIONS = {"maxRecordsPerFile": 500_000}

# The column that holds the raw text of a record that does not match the schema.
REJECTED_RECORD_COLUMN = "rejected_record"


def write_csv(
    df: DataFrame,
    path: str,
    *,
    sep: str = ",",
    header: bool = True,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite `path` with RFC 4180 CSV, writing nulls as empty fields and empty strings as `""`."""
    df.write.partitionBy(*partition_by).options(**_FILE_SIZE_OPTIONS).csv(
        path,
        mode="overwrite",
        sep=sep,
        header=header,
        # In a single-column file, a null would produce a blank line, which readers skip.
        nullValue=_NULL_SENTINEL if len(df.columns) == 1 else "",
        **_PRESERVE_WHITESPACE_OPTIONS,
        **_QUOTING_OPTIONS,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    sep: str = ",",
    by_position: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with a header into `schema` plus `REJECTED_RECORD_COLUMN`; see `cast_to_schema`.

    Header names (case-insensitive) and each record's field count must match the schema, unless the
    leading columns are mapped `by_position`. Large files are split across tasks, unless they are
    read as `multiline` to allow line breaks in quoted values.
    """
    raw_df = spark.read.csv(
        path,
        schema=to_string_schema(schema)
        + ("" if by_position else f", {REJECTED_RECORD_COLUMN} string"),
        sep=sep,
        header=True,
        enforceSchema=by_position,
        multiLine=multiline,
        columnNameOfCorruptRecord=REJECTED_RECORD_COLUMN,
        **CSV_READ_OPTIONS,
    )
    return cast_to_schema(raw_df, schema, sep)


def to_string_schema(schema: str) -> str:
    """Return an all-string `schema`, since Spark's parser would read the amount `12,50` as 1250."""
    return ", ".join(f"{name} string" for name in StructType.fromDDL(schema).names)


def cast_to_schema(raw_df: DataFrame, schema: str, sep: str) -> DataFrame:
    """Cast string columns strictly, keeping the text of failed records in `REJECTED_RECORD_COLUMN`."""
    fields = StructType.fromDDL(schema)
    typed_cols = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in fields
    }
    cast_failures = [
        typed_col.isNull() & (F.trim(name) != "")
        for name, typed_col in typed_cols.items()
    ]
    rejected_record = F.when(
        F.array_contains(F.array(*cast_failures), True),
        F.array_join(F.array(*typed_cols), sep, ""),
    )
    corrupt_record_cols = (
        [REJECTED_RECORD_COLUMN] if REJECTED_RECORD_COLUMN in raw_df.columns else []
    )
    return raw_df.withColumns(
        typed_cols
        | {REJECTED_RECORD_COLUMN: F.coalesce(*corrupt_record_cols, rejected_record)}
    )


def is_rejected() -> Column:
    return F.col(REJECTED_RECORD_COLUMN).isNotNull()


def stage_headerless_csv(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write CSV without a header and read it back with the given `schema`.

    The reader infers the line separator and byte order mark from the first line, which here is
    data, so the separator is set explicitly and every value is quoted.
    """
    options = {"lineSep": "\n", **CSV_READ_OPTIONS}
    writer = df.write.options(**_FILE_SIZE_OPTIONS)
    writer.csv(
        path, mode="overwrite", quoteAll=True, **_PRESERVE_WHITESPACE_OPTIONS, **options
    )
    return df.sparkSession.read.csv(path, schema=schema, multiLine=True, **options)


def write_json_records(df: DataFrame, path: str) -> None:
    """Overwrite `path` with one JSON object per row, using lower-case field names."""
    df.toDF(*map(str.lower, df.columns)).write.json(path, mode="overwrite")


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON records with an explicit schema, failing on any record that does not match it."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
