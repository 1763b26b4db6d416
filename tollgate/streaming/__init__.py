"""Structured Streaming jobs: ingest, deduplicate, route, trim, window, upsert.

Each job takes a streaming DataFrame (any source: files, Kafka, a rate
source) and writes to checkpointed sinks, so a stopped job resumes from its
committed progress. ``replay`` lands a stored table into a file-stream source
folder in successive arrivals, which is how the jobs are exercised here.
"""
