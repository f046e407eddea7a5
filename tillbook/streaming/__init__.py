"""Incremental table updates with Structured Streaming.

No stream uses a watermark, because late data must be processed no matter how late it arrives.
"""
