"""Streaming jobs that ingest source files as they arrive and update tables incrementally.

The cost of a micro-batch is roughly proportional to its size. The latest row per key is kept in
Spark's state store or in a sorted table, and only changes are appended to the tables. There is no
watermark, because late data is always accepted. Spark replays interrupted batches, so every batch
is idempotent.
"""

from martworks.streaming.runner import Pace

__all__ = ["Pace"]
