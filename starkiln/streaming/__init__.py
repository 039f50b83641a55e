"""Structured Streaming versions of the ingest, report and warehouse refresh.

Every stream keeps its progress in a checkpoint folder, so a restart picks
up after the last completed micro-batch. Sinks are idempotent per batch:
the Parquet file sink logs committed files, and the ``foreachBatch`` sinks
write each batch to a location named by its batch number, so a replayed
batch replaces its own earlier attempt instead of adding to it.
"""
