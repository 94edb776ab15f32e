"""A table of every photo on the topic, brought up to date by runs that read only what's new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import EVENT_FIELDS
from tagpulse.operators import messages as msg
from tagpulse.plans.messages import EVENTS_CTE_SQL
from tagpulse.session import pin_settings, run_dir
from tagpulse.sources.buckets import BucketTable
from tagpulse.sources.following import follow_topic
from tagpulse.sources.topic import read_topic

COLUMNS = (*EVENT_FIELDS, "event_time", "first_seen", "last_seen", "messages")
SCHEMA = (
    "photo_id STRING, owner STRING, tags STRING, lat STRING, lon STRING, date_taken STRING, event_time TIMESTAMP, "
    "first_seen TIMESTAMP, last_seen TIMESTAMP, messages BIGINT, msg_partition INT, msg_offset BIGINT"
)


def newest_data(rows: DataFrame) -> DataFrame:
    """One row per photo: the data of its newest message, and times and number of all."""
    sums = ("first_seen", "last_seen", "messages")
    data = [c for c in rows.columns if c not in ("photo_id", *sums)]
    newest = F.max_by(F.struct(*data), F.struct("last_seen", "msg_partition", "msg_offset")).alias("_newest")
    best = rows.groupBy("photo_id").agg(newest, F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("messages").alias("messages"))
    return best.select("photo_id", "_newest.*", *sums).select(*rows.columns)


def _catalogue_rows(messages: DataFrame) -> DataFrame:
    events = msg.with_event_time(msg.parse_events(messages, keep=("msg_time", *msg.POSITION), filters_follow=True))
    seen = events.where(F.col("photo_id").isNotNull()).withColumns({"first_seen": F.col("msg_time"), "last_seen": F.col("msg_time"), "messages": F.lit(1).cast("long")})
    return newest_data(seen.select(*COLUMNS, *msg.POSITION))


def photo_catalogue(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every photo on the topic with its newest data and how often and when it was seen.

    Calling again with the same ``state_dir`` reads only the messages that came since.
    """
    pin_settings(spark)
    table = BucketTable(spark, state_dir or run_dir(spark, "photo_catalogue"), SCHEMA, "photo_id")
    follow_topic(lambda after: read_topic(spark, tables_dir, after=after), table, _catalogue_rows, newest_data)
    saved = table.read()
    return (saved if saved is not None else spark.createDataFrame([], SCHEMA)).select(*COLUMNS)


# DuckDB SQL over the same tables, stating what the job returns.
PHOTO_CATALOGUE_SQL = f"""WITH {EVENTS_CTE_SQL}
SELECT photo_id, owner, tags, lat, lon, date_taken, event_time,
       min(msg_time) OVER photo AS first_seen, max(msg_time) OVER photo AS last_seen, count(*) OVER photo AS messages
FROM timed WHERE photo_id IS NOT NULL
WINDOW photo AS (PARTITION BY photo_id)
QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1"""
