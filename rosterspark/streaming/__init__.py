"""Structured Streaming jobs.

Each job has two entry points: ``follow_*(feed, store)`` starts the stream, and ``stream_*(spark,
data_dir)`` replays the input tables through it and returns the final stored table.

The jobs use no watermarks, because rows that arrive weeks late must still be processed. State is
therefore kept on disk: in RocksDB for the low-volume saves and notices, and in month-partitioned
store tables for answers and shifts.
"""
