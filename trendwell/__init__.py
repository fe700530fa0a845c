"""Trending topics from RSVP streams, as Spark DataFrame jobs.

Subpackages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (DataFrame -> DataFrame steps), ``plans`` (whole
jobs) and ``streaming`` (the continuous forms).
"""
