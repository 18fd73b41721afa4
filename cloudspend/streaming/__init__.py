"""Structured Streaming jobs over delivered files.

Deliveries land as files in a folder; a file source reads each new file
whole, in arrival order. Results are kept in versioned tables written from
``foreachBatch``, so a restarted query that replays a micro-batch never adds
it twice.
"""
