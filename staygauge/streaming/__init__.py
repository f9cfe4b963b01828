"""Incremental versions of the jobs, built on Structured Streaming.

Each job takes a streaming DataFrame and returns an unstarted writer, so the caller chooses the
trigger. No job drops late data, and each recovers from a restart without duplicating or losing rows.
"""
