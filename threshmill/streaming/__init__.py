"""Structured Streaming jobs with exactly-once writes across restarts.

Each job takes a streaming DataFrame from any source and returns a ``DataStreamWriter`` with its
checkpoint location set. Set a trigger and start it, or pass it to `batches.run_available_now`.
"""
