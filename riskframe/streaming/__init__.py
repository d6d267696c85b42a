"""Structured Streaming versions of the ingest, feature, validation and scoring jobs.

Every job reads a folder of Parquet files as a stream, keeps its progress
and any state in a checkpoint folder, and writes each micro-batch into
``<sink>/.../micro_batch=<n>`` with ``foreachBatch``. Overwriting that one
partition makes a replayed batch (after a crash between writing and
committing) replace its own earlier output instead of adding to it, so the
sinks are exactly-once across restarts.
"""
