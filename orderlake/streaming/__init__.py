"""Structured Streaming versions of landing, feed parsing, cleansing and the
incrementally maintained marts.

Every query keeps its progress in a checkpoint folder on shared storage and
writes either through the exactly-once file sink or through ``foreachBatch``
functions that replace their own output for a batch id, so a query that
stops and restarts counts every row once.
"""
