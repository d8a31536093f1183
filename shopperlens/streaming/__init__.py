"""Structured Streaming jobs that incrementally update tables as line items arrive.

Late data is always accepted, so there are no watermarks, and results do not depend on micro-batch boundaries.
Each job stores its checkpoint and tables in one directory and writes every micro-batch under its batch ID.
A batch that Spark replays after a restart is therefore applied exactly once.
"""
