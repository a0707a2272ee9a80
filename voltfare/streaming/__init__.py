"""Structured Streaming jobs that incrementally update result tables as files arrive.

Readings can arrive days late and must still be included, so no watermark could finalize an hourly window and the
state store would grow without bound. Hourly aggregation jobs therefore keep their state in the result table itself,
partitioned by day: each micro-batch is aggregated independently and appended to the affected partitions exactly once.
"""
