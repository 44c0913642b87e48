"""Structured Streaming jobs that incrementally update tables from the live feed.

The jobs accept arbitrarily late data, so none of them sets a watermark. Each resumes from its checkpoint
after a restart, and its result does not depend on micro-batch boundaries.
"""
