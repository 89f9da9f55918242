"""Structured Streaming versions of the incremental crawl and extract jobs.

Every query keeps its state in a checkpoint folder, so a stop and restart
neither loses nor repeats output: file sinks are exactly-once through their
commit log, and ``foreachBatch`` sinks overwrite one folder per batch id.
"""
