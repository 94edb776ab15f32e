"""The photo-event topic, from a Kafka broker or from its landed dump.

Both give the same columns: ``msg_partition, msg_offset, msg_time, msg_key,
payload``. With a broker the reader subscribes to the topic from the earliest
offsets unless told otherwise; without one it reads the dump table, which
holds the same columns, as a batch or a file stream.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.sources.tables import read_table, stream_table

TOPIC_COLUMNS = ("msg_partition", "msg_offset", "msg_time", "msg_key", "payload")
# Messages that a micro-batch takes from a broker at most.
OFFSETS_PER_BATCH = 50_000_000


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def _kafka_options(reader, bootstrap_servers: str, topic: str, starting_offsets: str):
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )


def read_topic(
    spark: SparkSession,
    tables_dir: str | None = None,
    *,
    bootstrap_servers: str | None = None,
    topic: str = "photo_events",
    starting_offsets: str = "earliest",
    after: dict[int, int] | None = None,
) -> DataFrame:
    """Batch read of the whole topic (or its dump under ``tables_dir``).

    ``after`` names the offset from which to read each partition; of the dump, other
    partitions are read whole, while a broker wants all partitions named.
    """
    if bootstrap_servers:
        if after:
            starting_offsets = json.dumps({topic: {str(partition): offset for partition, offset in after.items()}})
        reader = _kafka_options(spark.read, bootstrap_servers, topic, starting_offsets)
        return _from_kafka(reader.option("endingOffsets", "latest").load())
    dump = read_table(spark, tables_dir, "photo_messages").select(*TOPIC_COLUMNS)
    return dump if not after else dump.where(messages_after(after))


def messages_after(offsets: dict[int, int]) -> Column:
    """Whether a message comes at or after its partition's offset, as a filter that scans can use."""
    known = [(F.col("msg_partition") == partition) & (F.col("msg_offset") >= offset) for partition, offset in offsets.items()]
    return reduce(Column.__or__, known, ~F.col("msg_partition").isin(*offsets))


def stream_topic(
    spark: SparkSession,
    tables_dir: str | None = None,
    *,
    bootstrap_servers: str | None = None,
    topic: str = "photo_events",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the topic from the earliest offsets (Kafka) or of the
    dump folder (files present now and files landed later). A micro-batch takes at most
    ``OFFSETS_PER_BATCH`` messages or ``FILES_PER_BATCH`` files unless told otherwise."""
    if bootstrap_servers:
        reader = _kafka_options(spark.readStream, bootstrap_servers, topic, starting_offsets)
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger or OFFSETS_PER_BATCH)
        return _from_kafka(reader.load())
    return stream_table(spark, tables_dir, "photo_messages", max_files_per_trigger).select(
        *TOPIC_COLUMNS
    )
