"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive years late and must not be dropped, so a watermark could never evict state.
State is therefore stored in keyed tables. Each micro-batch looks up only its own keys and appends
only the rows that it changes, so arrival order does not matter and replaying a batch after a
restart is idempotent.
"""
