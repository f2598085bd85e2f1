"""Readers of the landed feeds and the keyed table store."""

from tidemark.sources.store import KeyedStore
from tidemark.sources.tables import read_feed, read_feed_stream

__all__ = ["KeyedStore", "read_feed", "read_feed_stream"]
