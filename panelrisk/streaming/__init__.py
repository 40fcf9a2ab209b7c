"""Structured Streaming jobs that process Parquet files as they arrive in a table's folder.

Each ``*_writer`` function builds a stream writer with its sink and checkpoint configured, and
leaves the trigger to the caller. Each ``stream_*`` job runs a writer over the available files and
returns the stored result; rerunning it with the same ``out_dir`` processes only new files.

No job sets a watermark: yearly reports are revised years later, so late data must never be dropped.
"""
