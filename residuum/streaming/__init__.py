"""Streaming jobs that incrementally update tables as sales files arrive.

Each call processes the data that has arrived since the last call with the same ``output_dir`` and
returns the current result. ``output_dir`` holds both the stream's checkpoint and its output tables.
If it is omitted, the job starts with no prior state in a new scratch directory.

Late data is never dropped, so there are no watermarks. Results are independent of arrival order,
batch boundaries and restarts.
"""
