"""DataFrame-to-DataFrame building blocks.  Batch jobs and streaming micro-batches
call the same functions."""
