"""Structured Streaming versions of the copy, load, merge and reconcile jobs.

Spark replays the last micro-batch after a failure. Every sink here is idempotent, which gives
exactly-once semantics. No watermark is used, so late data is never dropped.
"""
