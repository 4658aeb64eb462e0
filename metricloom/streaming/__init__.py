"""Structured Streaming jobs that update tables incrementally as rows arrive.

Each job has two entry points. `start_*` takes streaming DataFrames from any source and returns the
running query. `stream_*` replays stored tables through that query, to test it or to backfill its
output table, and returns that table.
"""
