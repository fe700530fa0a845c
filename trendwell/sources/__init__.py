"""Readers and writers for the feed, the archive, captures, saved state and requests."""
