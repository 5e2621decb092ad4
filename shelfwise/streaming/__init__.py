"""Structured Streaming versions of the registration, score-ingest and
recommendation-refresh jobs.

Each job applies the batch operator to every micro-batch in ``foreachBatch`` and
writes that batch's output under ``batch_id=<n>`` in overwrite mode. A batch
replayed after a failure therefore rewrites its own folders instead of adding to
them, and the checkpoint decides which input has been consumed: output is exactly
once across stops and restarts.
"""
