"""Structured Streaming jobs.

Corrections and redeliveries can arrive at any time, so no job uses a watermark or drops late data.
Each job stores its checkpoint in the lake and writes batches idempotently, so it can be stopped at
any point and restarted.
"""
