"""Readers and writers: fixed table schemas, the photo topic, report and event sinks."""
from tagpulse.sources.tables import SCHEMAS, read_table, stream_table
from tagpulse.sources.topic import TOPIC_COLUMNS, read_topic, stream_topic

__all__ = [
    "SCHEMAS",
    "read_table",
    "stream_table",
    "TOPIC_COLUMNS",
    "read_topic",
    "stream_topic",
]
