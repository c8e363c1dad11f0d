"""Structured Streaming jobs that resume from their checkpoints with exactly-once semantics.

No job uses a watermark. Collection backfills from newest to oldest, so event times decrease and a
watermark would drop nearly every post as late data.
"""
