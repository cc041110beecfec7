"""Structured Streaming jobs that incrementally update tables from new pages, records and archives.

Each `start_*` function returns the running query. By default it processes all available data and
stops; restarting on the same table resumes from the checkpoint. No job uses a watermark, because
releases arrive weeks late and must still be processed.
"""
