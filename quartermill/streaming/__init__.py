"""Streaming jobs that update tables incrementally as rows arrive.

Each job reads a feed: a folder of incoming Parquet files. Its ``start_`` function resumes from the last
checkpoint, processes all available data and stops, so a scheduler can call it as often as needed.
Rows can arrive months late and none may be dropped, so no job uses a watermark.
"""
