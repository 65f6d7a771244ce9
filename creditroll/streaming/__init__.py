"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a :class:`~creditroll.streaming.control.Stream`,
and returns the running query. When restarted with the same ``folder``, the query resumes from its checkpoint
with exactly-once semantics.
"""
