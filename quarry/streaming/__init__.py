"""Structured Streaming jobs: incremental word counts, reading statistics and point labels.

Every job reads its table as a file stream, keeps its progress in a
checkpoint folder and writes its result with exactly-once semantics: either
Spark's file sink, or ``foreachBatch`` writing a version keyed by the batch
id, so that a batch replayed after a failure overwrites its own output.
"""
