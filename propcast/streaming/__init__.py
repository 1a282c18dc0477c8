"""Structured Streaming queries over the batch operators.

Every query keeps its progress in its own checkpoint folder and writes
micro-batches idempotently (a batch that runs again replaces its own
output), so a stopped or failed query restarts without adding or losing
rows.
"""
