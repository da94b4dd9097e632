"""Structured Streaming forms of the jobs.

Each stream reads landed files as they arrive, keeps its progress in a
checkpoint folder, and writes with an exactly-once sink, so a stopped job
restarts where it left off without losing or repeating output.
"""
