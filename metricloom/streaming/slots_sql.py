"""DuckDB reference queries for the slot streams' expected output once all rows have arrived."""

from metricloom.plans.monitoring_sql import build_alerts_sql, slots

STREAM_SLOT_METRICS = slots("loaded_at::DATE - time::DATE <= 1")

STREAM_ANOMALY_ALERTS = build_alerts_sql("loaded_at <= ts + INTERVAL 30 MINUTE")
