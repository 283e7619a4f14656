"""Readers and writers for the feed, the topic, window files, reports and stored state."""
