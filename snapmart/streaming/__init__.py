"""Streaming jobs that incrementally update tables from Parquet files arriving in an inbox folder.

Each `start_*` function returns a running `StreamingQuery`. By default it processes the available
files and stops; with `every="1 minute"` it keeps polling. When restarted on the same warehouse, it
resumes from its checkpoint. No stream uses a watermark, because late data must never be dropped.
"""
