"""Small test corpora and shared helpers. All text is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "dor",
    "in",
    "pe",
    "ßu",
    "zo",
    "nya",
]

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = """
    token_ids decoded start fingerprint component_id block shard kept removed key seed at size words
    context document item_id secrets candidate score toxic row counts lines n_words least leads host
    path rule verdict token page target side part chosen prompt passage item lead before
    pieces""".split()


def make_sentence(seed: int, num_words: int) -> str:
    """Generate a deterministic sentence of synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words) + "."


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case (doc_id, text) rows.

    Covers null, empty, blank, unusual Unicode and very long texts, duplicate rows,
    and null, duplicate and extreme IDs.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (
            5,
            "東京 😀 e\u0301 İI ΣΑΣ a\u00a0b \x00\x1c\x85 it's 1234 <|endoftext|> \ufeff"
            * 3,
        ),
        (6, make_sentence(6, 40_000)),
        (7, "a" * 30_000),
        (8, make_sentence(8, 60)),
        (8, make_sentence(8, 60)),
        (9, make_sentence(9, 30)),
        (9, make_sentence(10, 30)),
        (None, make_sentence(11, 30)),
        (None, make_sentence(8, 60)),
        (-(2**63), make_sentence(12, 25)),
        (2**63 - 2, make_sentence(12, 25)),
    ]


def table(spark, schema: str, rows):
    """Create a DataFrame from the rows, adding any `CLASHING_NAMES` columns not in the schema."""
    columns = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(columns.names, row, strict=True)) for row in rows]
    extra_columns = (
        f"'extra' AS `{name}`" for name in CLASHING_NAMES if name not in columns.names
    )
    df = spark.createDataFrame(pa.Table.from_pylist(records, columns))
    return df.repartition(2).selectExpr("*", *extra_columns)


def documents(spark, rows):
    return table(spark, "doc_id long, text string", rows)


def read_stored_rows(source: str, name: str, *columns: str) -> list[tuple]:
    values = (
        pq.read_table(f"{source}/{name}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


def to_multiset(rows) -> Counter:
    """Count rows for order-independent comparison, converting arrays and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def run_sql(sql: str, **tables: pa.Table) -> Counter:
    connection = duckdb.connect()
    for name, arrow_table in tables.items():
        connection.register(name, arrow_table)
    return to_multiset(connection.sql(sql).fetchall())
