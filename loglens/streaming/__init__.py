"""Structured Streaming versions of the event table, the counters, the feed and the detectors."""
