"""Structured Streaming jobs that keep warehouse tables up to date.

Spark may replay a micro-batch after a restart, so each job's write is idempotent. No job uses a
watermark, so late-arriving rows are always processed.
"""
