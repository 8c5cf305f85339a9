"""Structured Streaming jobs for the hourly pipeline.

Each job streams a directory of Parquet files and processes every micro-batch with the same operators as the batch
jobs, which keeps the two consistent. All writes are idempotent upserts, and checkpoints are stored alongside the
output, so a restart replays at most one micro-batch without changing the result. The serving loop also keeps
recent readings in Spark's state store; see `event_state`.

By default, a job processes the available files and stops. With a trigger interval (`every`), it keeps running.
"""
