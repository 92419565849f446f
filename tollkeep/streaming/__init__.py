"""Structured Streaming jobs that process deltas and notifications as they arrive.

No job uses an event-time watermark, because late-arriving backup rows must never be dropped. Each job stores its
checkpoint and tables under one ``state_dir``, and produces the same result regardless of arrival order or
restarts.
"""
