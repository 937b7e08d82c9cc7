"""Incremental jobs on Structured Streaming.

Each job reads its inputs as file streams, keeps its progress in a
checkpoint folder (so a restarted job resumes without losing or re-counting
input) and writes its result table from ``foreachBatch``. Writes are
idempotent per batch, so a batch replayed after a failure changes nothing.
"""
