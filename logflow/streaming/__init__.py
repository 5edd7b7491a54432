"""Structured Streaming jobs and replay-safe sinks.

Sinks that add (counters, accumulating tables) are fed per-batch deltas and
keyed by batch id, so a replayed batch rewrites its own output instead of
adding twice; sinks that replace (latest value per key) are fed running
totals from update-mode aggregations.
"""
