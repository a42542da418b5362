"""Incremental versions of the batch jobs, built on Structured Streaming.

No job sets a watermark: each row is counted exactly once, however late it or its duplicates arrive, so the
stored result is independent of arrival order and micro-batch boundaries.
"""
