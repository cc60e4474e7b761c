"""Incremental jobs: the live ball feed and the stream of forecast requests.

All of them run as Structured Streaming queries with a checkpoint folder, so
a stopped job resumes where it left off. Sinks are either idempotent merges
into match-day partitions or Spark's exactly-once file sink.
"""
