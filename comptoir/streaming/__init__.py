"""Arrival-driven loads as Structured Streaming jobs.

Each job reads a folder of Parquet files as a file stream, processes every
micro-batch with ``foreachBatch`` into stored tables, and keeps its progress
in a checkpoint, so a stop and restart neither repeats nor skips input.
Batch writes are keyed by batch id, so a micro-batch replayed after a crash
replaces its own output instead of doubling it.
"""
