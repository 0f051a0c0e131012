"""Structured Streaming jobs: file-stream sources, checkpointed progress, idempotent sinks.

Every job reads its input as a file stream with an explicit schema, keeps its
progress (and any state) in a checkpoint folder, and writes through
``foreachBatch`` sinks that are idempotent, so a batch replayed after a restart
adds or changes nothing.
"""
