"""Structured Streaming jobs.

A ``start_*`` function takes streaming DataFrames and an ``output`` directory for the job's tables and
checkpoint, and returns the running query. Restarting it with the same directory resumes the job without
data loss or double counting. The ``stream_*`` functions run a job over all available input in a data
directory and return its output.

Late and duplicate rows are handled no matter when they arrive. State that grows only with time, such as
per-minute totals, lives in Spark's state store. State that grows with every row, such as previously seen
IDs, is appended to a Parquet log, from which each batch reads only the time ranges its own rows fall in.
"""
