"""Streaming jobs. Each has a ``start_`` function and a ``read_`` function for its output.

A job stores its checkpoint and output table in one directory. When restarted on that directory,
it resumes with exactly-once semantics. Late data is never dropped.
"""
