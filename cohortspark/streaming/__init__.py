"""Structured Streaming forms of the change-log, listing and hook-log jobs.

Each job reads its table as a file stream, keeps per-key state across
micro-batches (``applyInPandasWithState``) or upserts a keyed table in
``foreachBatch``, and writes every micro-batch to ``<out>/batch_id=<n>`` with
overwrite, so a retried batch replaces its own output instead of adding
rows twice. The checkpoint and the output live below the shared folder
named by ``spark.checkpoint.dir``; a restart resumes from the checkpoint.
"""
