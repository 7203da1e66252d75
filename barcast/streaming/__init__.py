"""Structured Streaming jobs that keep the store's tables up to date.

Feeds revise historical data, so late rows are always accepted and no job sets a watermark. Every sink is idempotent:
replaying a batch after a failure produces the same table contents.
"""
