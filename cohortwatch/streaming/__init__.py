"""Structured Streaming jobs. Each stores its checkpoint next to its output and resumes exactly where it stopped.

No job uses a watermark, because records can arrive months late and none may be dropped.
"""
