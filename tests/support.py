"""Helpers for building test data, comparing results, injecting failures and inspecting plans."""

import math
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from metricloom.operators.orders import (
    APPROVED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
)
from metricloom.sources.tables import SCHEMAS


def make_action(user_id, time, action_type="view", *, loaded_at=None, **columns):
    """Build a feed action row. `loaded_at` defaults to the event time."""
    return {
        "post_id": 1,
        "action": action_type,
        **_make_log_row(user_id, time, loaded_at),
        **columns,
    }


def make_message(user_id, receiver_id, time, *, loaded_at=None, **columns):
    return {
        "receiver_id": receiver_id,
        **_make_log_row(user_id, time, loaded_at),
        **columns,
    }


def _make_log_row(user_id, time, loaded_at):
    timestamps = {"time": time, "loaded_at": loaded_at or time}
    return {"user_id": user_id} | {
        k: datetime.fromisoformat(str(v)) for k, v in timestamps.items()
    }


def make_order(customer_unique_id, purchased_at, status="delivered", **step_times):
    """Build a customer's order row. Timestamps are given to the hour, or as a date for midnight."""
    columns = {
        "approved": APPROVED_AT,
        "sent": SHIPPED_AT,
        "came": DELIVERED_AT,
        "due": ESTIMATED_DELIVERY_AT,
    }
    timestamps = {PURCHASED_AT: purchased_at} | {
        columns[step]: time for step, time in step_times.items()
    }
    padded_timestamps = {
        column: time + " 00:00:00"[len(time) - 10 :]
        for column, time in timestamps.items()
    }
    return {
        "customer_unique_id": customer_unique_id,
        "order_status": status,
        **padded_timestamps,
    }


def make_shop_tables(*orders):
    rows = [
        {"order_id": str(n), "customer_id": str(n), **row}
        for n, row in enumerate(orders)
    ]
    return {"shop_orders": rows, "shop_customers": rows}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write raw table rows to a Parquet file, filling missing columns with null."""
    connection = duckdb.connect()
    connection.sql(
        f"CREATE TABLE shape ({SCHEMAS[table].replace('timestamp_ntz', 'timestamp')})"
    )
    schema = connection.table("shape").to_arrow_table().schema
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_source(folder: Path, tables: dict[str, list[dict]]) -> str:
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(source: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'")
    return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples.

    Floats are compared last so that the order is robust to rounding error.
    """
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def sort_key(row):
        exact_key = [
            (value is None, 0 if isinstance(value, float | None) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-10) if both_floats else a == b
        )

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def list_data_files(folder: str) -> set[Path]:
    """List the data files under a folder, recursively.

    Spark generates new file names on every write, so unchanged names mean no data was rewritten.
    """
    return set(Path(folder).rglob("part-*"))


def get_partitions(files: set[Path]) -> set[str]:
    """Return the merged-table partitions that contain the given files."""
    return {
        file.parent.name[5:] for file in files if file.parent.name.startswith("part=")
    }


def read_folder_text(folder: str) -> str:
    return "".join(path.read_text() for path in sorted(list_data_files(folder)))


class InjectedFailure(Exception):
    pass


def fail_on_call(monkeypatch, target, name, at_call):
    """Patch a function to raise `InjectedFailure` on call number `at_call` (1-based)."""
    original = getattr(target, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) == at_call:
            raise InjectedFailure
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, failing_wrapper)


def collect_plan_nodes(df):
    """Execute a DataFrame and return its final physical plan nodes, skipping reused subtrees."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        nodes.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            for subplans in (node.children(), node.subqueries()):
                stack += [subplans.apply(index) for index in range(subplans.size())]
    return nodes


def collect_shuffle_row_counts(df):
    """Execute a DataFrame and return the number of rows written by each shuffle."""
    exchanges = [
        node for node in collect_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges]


def find_parquet_scans(nodes):
    return [node for node in nodes if node.nodeName().startswith("Scan parquet")]
