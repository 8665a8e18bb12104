"""Structured Streaming jobs.

Each job stores its checkpoint and output under one ``root`` directory on shared storage. When
restarted with the same root, it resumes without losing or double-counting input.
"""
