"""Streaming jobs. Each takes a stream and returns a `StreamingJob` for the caller to start.

Late events are never dropped, so no job uses a Spark watermark. Events are stored in
date-partitioned tables, and a micro-batch reads only the affected partitions. The two jobs that
track events across dates look up those dates in a RocksDB state store with one small row per
event id.

Spark replays the last micro-batch after a failure, and every job is idempotent under that replay.
A job's checkpoint and tables must be kept or deleted together.
"""
