"""Structured Streaming versions of the daily pipeline, reading from landing directories.

Each ``start_*`` function takes a streaming DataFrame and an output directory, which also holds its checkpoint. By
default it processes the available data and stops, like a scheduled job; with ``every`` it triggers at that interval.
Replaying a micro-batch after a restart is idempotent. Each ``stream_*`` function backfills a stream from a landed
table.
"""
