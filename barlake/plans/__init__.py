"""Batch jobs that combine operators with lake reads, writes and reporting."""
