"""Incremental loads with Structured Streaming.

New input files are picked up by a file stream; the checkpoint records
which files were processed, so a restart neither repeats nor loses a file,
and ``trigger(availableNow=True)`` turns each run into a bounded batch job
(the hourly refresh) that stops when the landing folder is drained.
"""
