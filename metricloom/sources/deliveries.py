"""Incrementally read the rows added to a log since a job's last run.

Logs are appended in `loaded_at` order, but a job may run between two rows with the same timestamp.
"""

import uuid
from collections.abc import Iterator, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.dates import timestamp_ntz_literal
from metricloom.sources.storage import materialize


def filter_by_load_time(
    log_df: DataFrame, since: date | None, before: date | None = None
) -> DataFrame:
    """Filter to rows loaded in [`since`, `before`), pruning earlier `load_date` partitions if any."""
    if since is not None:
        log_df = log_df.filter(F.col("loaded_at") >= timestamp_ntz_literal(since))
        if "load_date" in log_df.columns:
            log_df = log_df.filter(
                F.col("load_date") >= F.to_date(timestamp_ntz_literal(since))
            )
    if before is not None:
        log_df = log_df.filter(F.col("loaded_at") < timestamp_ntz_literal(before))
    return log_df.drop("load_date")


def iter_pending_batches(
    log_df: DataFrame, progress: Mapping[str, str], backfill_cutoff: date, folder: str
) -> Iterator[tuple[DataFrame, dict[str, str | None]]]:
    """Yield each unprocessed batch and the progress to commit with it.

    The first run yields the history before `backfill_cutoff` as a separate batch. All other pending
    rows form a single batch. Rows at the watermark are saved under `folder`, so that later arrivals
    with the same timestamp can be distinguished from rows already processed.
    """
    watermark = progress.get("loaded_through")
    since = datetime.fromisoformat(watermark) if watermark else backfill_cutoff
    pending_df = materialize(filter_by_load_time(log_df, since))
    max_loaded_at = pending_df.agg(F.max("loaded_at")).first()[0]

    if watermark is None and max_loaded_at is not None:
        yield filter_by_load_time(log_df, None, backfill_cutoff), {
            "loaded_through": backfill_cutoff.isoformat()
        }
    elif watermark is None:
        pending_df = filter_by_load_time(log_df, None, backfill_cutoff)
        max_loaded_at = pending_df.agg(F.max("loaded_at")).first()[0]
    if max_loaded_at is None:
        return

    snapshot_id = uuid.uuid4().hex
    filter_by_load_time(pending_df, max_loaded_at).write.parquet(
        f"{folder}/{snapshot_id}"
    )
    if progress.get("last_rows"):
        processed_df = log_df.sparkSession.read.parquet(
            f"{folder}/{progress['last_rows']}"
        )
        is_at_watermark = F.col("loaded_at") == timestamp_ntz_literal(since)
        pending_df = (
            pending_df.filter(is_at_watermark)
            .exceptAll(processed_df)
            .union(pending_df.filter(~is_at_watermark))
        )
    yield pending_df, {
        "loaded_through": max_loaded_at.isoformat(),
        "last_rows": snapshot_id,
    }
