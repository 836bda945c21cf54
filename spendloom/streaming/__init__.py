"""Structured Streaming jobs that update tables incrementally as postings and order lines arrive.

No job uses a watermark, because a posting can be backdated by years and must still be counted. Each
job resumes from its checkpoint, and its result is independent of micro-batch boundaries.
"""
