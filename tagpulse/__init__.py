"""tagpulse: trending photo tags per area over sliding event-time windows, on Spark.

The package turns landed photo-search answers and a photo-event topic into
windowed tag counts and top-tag reports. Everything is a DataFrame function
built from Spark's own expressions, so the same code runs in batch and, where
Spark allows, in Structured Streaming.

Layout:

- ``functions``: column expressions (payload decoding, JSON codecs, event time,
  tag tokens, haversine distance, error classes).
- ``sources``: table schemas and readers, the topic source, sinks.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``streaming``: Structured Streaming jobs (counts, dedup, upserts, late data).
- ``plans``: end-to-end jobs of the form ``job(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
