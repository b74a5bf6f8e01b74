"""Structured Streaming jobs that process files appended to the input tables.

Each job takes a session, the input folder and a ``target`` folder for its output tables and
checkpoint. It processes new files and returns the stored result; a rerun resumes from the
checkpoint. Documents can arrive months late or be redelivered, and each must count exactly once,
so the jobs use no watermarks and keep their state off-heap in RocksDB.
"""
