"""Structured Streaming jobs that incrementally update bronze, silver and gold tables.

Every job returns a writer that checkpoints to the warehouse. Start it with any trigger, or pass it to
``run_available_now``. Writes are idempotent, so a micro-batch can be safely replayed after a failure.
"""
