"""Readers and writers: the feed, stored tables, CSV exports and sinks."""
