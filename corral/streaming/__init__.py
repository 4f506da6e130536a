"""Structured Streaming versions of the feed jobs.

Each job reads delivered feed files as a stream, keeps its state in Spark's
state store under a checkpoint location, and writes to a sink that survives a
stop and restart without losing or doubling a line.
"""
