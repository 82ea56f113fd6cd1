"""Streaming jobs that incrementally update stored tables as Parquet files of evaluations arrive.

Evaluations arrive up to two months late and none may be dropped, so there are no watermarks. Each
micro-batch publishes one release, and applying a batch is idempotent. Together with the stream's
checkpoint, this gives exactly-once results across restarts.
"""
