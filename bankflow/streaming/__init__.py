"""Streaming ingestion of the transaction feed and the allocation changes."""

from bankflow.streaming.feed_stream import capture, captured, stream_source

__all__ = ["capture", "captured", "stream_source"]
