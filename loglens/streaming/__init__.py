"""Structured Streaming jobs.

Streams are read with Spark's file source (rotated log files, or Parquet files with
Kafka's columns) or the Kafka source, and processed in ``foreachBatch`` handlers that
reuse the batch operators.  Every handler is replay-safe: its outputs are keyed by
the micro-batch id and a batch is recorded in a snapshot manifest only after all its
outputs are written, so a batch re-run after a failure overwrites its own partial
output and a finished batch is skipped.
"""
