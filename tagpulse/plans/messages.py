"""Batch jobs over the photo topic: decoding, parsing, tokens, windows, counts,
the top-tags flagship, backfill, quarantine and time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.operators import messages as msg
from tagpulse.operators.ordering import number_rows
from tagpulse.operators.ranking import top_tags
from tagpulse.operators.windows import (
    assign_windows,
    count_tags,
    each_window,
    pane_counts,
    rising_counts,
    window_of,
    window_runs,
    with_bound_text,
)
from tagpulse.session import pin_settings, run_dir, spread_table
from tagpulse.sources.sinks import write_by_date
from tagpulse.sources.tables import table_path
from tagpulse.sources.topic import read_topic

COUNT_COLUMNS = ("window", "lat", "lon", "tag", "tag_count")
BOUNDED_COUNT_COLUMNS = COUNT_COLUMNS + ("window_start", "window_end")
TOP_COLUMNS = ("window_start", "lat", "lon", "tag", "tag_count")


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_settings(spark)
    spread_table(spark, table_path(tables_dir, "photo_messages"))
    return read_topic(spark, tables_dir)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload bytes as UTF-8 text, nothing trimmed or dropped."""
    return msg.decode_messages(_topic(spark, tables_dir))


def parse_photo_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message parsed against the six-field event schema."""
    return msg.parse_events(_topic(spark, tables_dir))


def encode_photo_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events serialised back to JSON message values with explicit nulls."""
    return msg.encode_events(msg.parse_events(_topic(spark, tables_dir)))


def parse_taken_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's ``date_taken`` and its event time (null when invalid)."""
    events = msg.with_event_time(msg.parse_events(_topic(spark, tables_dir)))
    return events.select("msg_partition", "msg_offset", "date_taken", "event_time")


def explode_photo_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw tag token of each message."""
    events = msg.parse_events(_topic(spark, tables_dir))
    return msg.explode_tags(events).select("msg_partition", "msg_offset", "token_pos", "tag")


def sliding_window_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 60-second window, sliding by 5 seconds, that holds each timed message."""
    events = msg.with_event_time(msg.parse_events(_topic(spark, tables_dir), filters_follow=True))
    windows = assign_windows(events.select("msg_partition", "msg_offset", "event_time"))
    return windows.select(
        "msg_partition",
        "msg_offset",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


def _counts(
    spark: SparkSession, tables_dir: str, duration: str = "60 seconds", slide: str | None = "5 seconds",
    drop_empty: bool = False,
) -> DataFrame:
    tokens = msg.timed_tokens(_topic(spark, tables_dir))
    if drop_empty:
        tokens = tokens.where(F.col("tag") != "")
    return count_tags(tokens, duration=duration, slide=slide)


def window_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences per sliding 60 s / 5 s window and area label."""
    return _counts(spark, tables_dir).select(*COUNT_COLUMNS)


def tumbling_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences per fixed 60-second window and area label."""
    return _counts(spark, tables_dir, slide=None).select(*COUNT_COLUMNS)


def ten_minute_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences per 10-minute window sliding every 2 minutes."""
    return _counts(spark, tables_dir, "10 minutes", "2 minutes").select(*COUNT_COLUMNS)


def nonempty_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding-window tag counts without the empty tag."""
    return _counts(spark, tables_dir, drop_empty=True).select(*COUNT_COLUMNS)


def top_tags_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five tags per sliding window and area, straight from the topic."""
    counts = with_bound_text(_counts(spark, tables_dir))
    return top_tags(counts, group=("window", "lat", "lon")).select(*TOP_COLUMNS)


def rising_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sliding window and area, the five tags that gained most occurrences
    over the window one slide earlier (ties by tag); only tags that rose."""
    tokens = msg.timed_tokens(_topic(spark, tables_dir))
    w = Window.partitionBy("window", "lat", "lon").orderBy(F.col("rise").desc(), F.col("tag").asc())
    ranked = rising_counts(tokens).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
    return with_bound_text(ranked).select("window_start", "lat", "lon", "tag", "tag_count", "rise", "rank")


def top_tags_by_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five tags per sliding window and area by the number of distinct
    owners who used them (then occurrences, then tag), so one prolific poster
    cannot make a tag trend on its own.

    Each owner's occurrences are counted per 5-second pane. An owner who used the tag less
    than a window ago is only new to the windows that start after that pane, so the
    owners of a window are a plain sum and no row is made for an owner and window.
    """
    events = msg.with_event_time(msg.parse_events(_topic(spark, tables_dir), keep=()))
    tokens = events.select(
        "owner", "event_time", "lat", "lon", F.explode(msg.tag_tokens("tags")).alias("tag")
    )
    keys, copies = ("lat", "lon", "tag"), 12
    panes = pane_counts(tokens, "event_time", 5, (*keys, "owner"))
    before = F.lag("_pane").over(Window.partitionBy(*keys, "owner").orderBy("_pane"))
    panes = panes.withColumn("_new", F.greatest(F.col("_pane") - (copies - 1), before + 1))
    first, none = F.col("_pane") - (copies - 1), F.lit(0).cast("long")
    span = lambda start, n, owners: F.struct(start.alias("_first"), F.col("_pane").alias("_last"), n.alias("tag_count"), owners.alias("owners"))
    owner = F.col("owner").isNotNull().cast("long")
    spans = F.when(F.col("_new") == first, F.array(span(first, F.col("_n"), owner))).otherwise(
        F.array(span(first, F.col("_n"), none), span(F.col("_new"), none, owner))
    )
    summed = panes.select(*keys, F.inline(spans)).groupBy(*keys, "_first", "_last").agg(
        F.sum("tag_count").alias("tag_count"), F.sum("owners").alias("owners")
    )
    counts = each_window(window_runs(summed, keys, ("tag_count", "owners"), copies), "tag_count")
    order = [F.col("owners").desc(), F.col("tag_count").desc(), F.col("tag").asc()]
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("_start", "lat", "lon").orderBy(*order))
    ).where(F.col("rank") <= 5)
    ranked = with_bound_text(ranked.withColumn("window", window_of(F.col("_start"), 60, 5)))
    return ranked.select("window_start", "lat", "lon", "tag", "owners", "tag_count", "rank")


def backfill_window_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recount the whole topic in batch, each photo once, into a Parquet table
    partitioned by the UTC date of the window start; a rerun replaces it."""
    topic = _topic(spark, tables_dir)
    events = msg.parse_events(topic, keep=("msg_time", "msg_partition", "msg_offset"))
    first = msg.with_event_time(msg.first_copy_per_photo(events))
    tokens = first.where(F.col("event_time").isNotNull()).select(
        "event_time", "lat", "lon", F.explode(msg.tag_tokens("tags")).alias("tag")
    )
    counts = with_bound_text(count_tags(tokens)).withColumn(
        "window_date", F.to_date(F.col("window.start"))
    )
    out = out_dir or run_dir(spark, "backfill_window_counts")
    table = counts.select(*BOUNDED_COUNT_COLUMNS, "window_date")
    write_by_date(table, out, "window_date")
    return spark.read.schema(table.schema).parquet(out).select(*BOUNDED_COUNT_COLUMNS)


def quarantine_bad_messages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Messages that cannot become a timed event, written to a quarantine table."""
    bad = msg.quarantine_reasons(_topic(spark, tables_dir))
    out = out_dir or run_dir(spark, "quarantine_bad_messages")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def seen_ids_from_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seen-id set rebuilt from the topic's committed messages."""
    return msg.seen_ids_from_topic(_topic(spark, tables_dir))


def taken_time_order(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Timed events numbered oldest first, written as time-ranged sorted files."""
    events = msg.with_event_time(msg.parse_events(_topic(spark, tables_dir), filters_follow=True))
    timed = events.where(F.col("event_time").isNotNull()).select(
        "msg_partition", "msg_offset", "photo_id", "event_time"
    )
    order = [
        F.col("event_time").asc(),
        F.col("photo_id").asc_nulls_last(),
        F.col("msg_partition").asc(),
        F.col("msg_offset").asc(),
    ]
    numbered = number_rows(timed, order)
    out = out_dir or run_dir(spark, "taken_time_order")
    numbered.sortWithinPartitions("seq").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("seq", "msg_partition", "msg_offset", "photo_id", "event_time")


__all__ = [
    "decode_messages",
    "parse_photo_events",
    "encode_photo_events",
    "parse_taken_time",
    "explode_photo_tags",
    "sliding_window_assign",
    "window_tag_counts",
    "tumbling_tag_counts",
    "ten_minute_tag_counts",
    "nonempty_tag_counts",
    "top_tags_from_messages",
    "backfill_window_counts",
    "quarantine_bad_messages",
    "seen_ids_from_published",
    "taken_time_order",
]


# DuckDB SQL over the same tables, one view per table, stating
# what the jobs above return. Shared first steps: decode, parse, event time.
EVENTS_CTE_SQL = """
decoded AS (
  SELECT msg_partition, msg_offset, msg_time, decode(payload) AS json_str FROM photo_messages
), checked AS (
  SELECT *, CASE WHEN json_valid(json_str) THEN json_str END AS valid_json FROM decoded
), objects AS (
  SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS obj FROM checked
), events AS (
  SELECT msg_partition, msg_offset, msg_time, json_str,
         json_extract_string(obj, '$.photo_id') AS photo_id,
         json_extract_string(obj, '$.owner') AS owner,
         json_extract_string(obj, '$.tags') AS tags,
         json_extract_string(obj, '$.lat') AS lat,
         json_extract_string(obj, '$.lon') AS lon,
         json_extract_string(obj, '$.date_taken') AS date_taken,
         obj IS NOT NULL AS is_object
  FROM objects
), timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_taken, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(date_taken, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM events
)"""

PARSED_EVENTS_SQL = f"""WITH {EVENTS_CTE_SQL}
SELECT msg_partition, msg_offset, photo_id, owner, tags, lat, lon, date_taken FROM timed"""

TAKEN_TIMES_SQL = f"""WITH {EVENTS_CTE_SQL}
SELECT msg_partition, msg_offset, date_taken, event_time FROM timed"""

TAG_TOKENS_SQL = f"""WITH {EVENTS_CTE_SQL}, split AS (
  SELECT msg_partition, msg_offset, string_split(tags, ' ') AS parts FROM timed WHERE tags IS NOT NULL
)
SELECT msg_partition, msg_offset, CAST(i - 1 AS INTEGER) AS token_pos, parts[i] AS tag
FROM split, range(1, len(parts) + 1) r(i)"""

WINDOW_ASSIGNMENT_SQL = f"""WITH {EVENTS_CTE_SQL}, secs AS (
  SELECT msg_partition, msg_offset, CAST(epoch(event_time) AS BIGINT) AS t FROM timed
  WHERE event_time IS NOT NULL
)
SELECT msg_partition, msg_offset,
       make_timestamp((t - ((t % 5) + 5) % 5 - 5 * i) * 1000000) AS window_start,
       make_timestamp((t - ((t % 5) + 5) % 5 - 5 * i + 60) * 1000000) AS window_end
FROM secs, range(12) r(i)"""


def window_counts_sql(length_s: int, slide_s: int, extra_filter: str = "TRUE", with_text: bool = False) -> str:
    """Token counts per epoch-aligned window of ``length_s`` sliding by ``slide_s``."""
    copies = length_s // slide_s
    text = (
        ", strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start"
        ", strftime(make_timestamp((ws + {0}) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end".format(length_s)
        if with_text else ""
    )
    return f"""WITH {EVENTS_CTE_SQL}, tokens AS (
  SELECT lat, lon, unnest(string_split(tags, ' ')) AS tag, CAST(epoch(event_time) AS BIGINT) AS t
  FROM timed WHERE event_time IS NOT NULL AND tags IS NOT NULL
), counts AS (
  SELECT t - ((t % {slide_s}) + {slide_s}) % {slide_s} - {slide_s} * i AS ws, lat, lon, tag,
         CAST(count(*) AS BIGINT) AS tag_count
  FROM tokens, range({copies}) r(i) WHERE {extra_filter}
  GROUP BY ALL
)
SELECT {{'start': make_timestamp(ws * 1000000), 'end': make_timestamp((ws + {length_s}) * 1000000)}} AS window,
       lat, lon, tag, tag_count{text}
FROM counts"""


SLIDING_TAG_COUNTS_SQL = window_counts_sql(60, 5)
TUMBLING_TAG_COUNTS_SQL = window_counts_sql(60, 60)
TEN_MINUTE_TAG_COUNTS_SQL = window_counts_sql(600, 120)
NONEMPTY_TAG_COUNTS_SQL = window_counts_sql(60, 5, extra_filter="tag <> ''")

TOP_TAGS_FROM_MESSAGES_SQL = f"""WITH c AS ({window_counts_sql(60, 5, with_text=True)})
SELECT window_start, lat, lon, tag, tag_count FROM c
QUALIFY row_number() OVER (PARTITION BY window_start, lat, lon ORDER BY tag_count DESC, tag) <= 5"""

BACKFILL_COUNTS_SQL = f"""WITH {EVENTS_CTE_SQL}, first_copy AS (
  SELECT * FROM timed WHERE photo_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY msg_time, msg_partition, msg_offset) = 1
), tokens AS (
  SELECT lat, lon, unnest(string_split(tags, ' ')) AS tag, CAST(epoch(event_time) AS BIGINT) AS t
  FROM first_copy WHERE event_time IS NOT NULL AND tags IS NOT NULL
), counts AS (
  SELECT t - ((t % 5) + 5) % 5 - 5 * i AS ws, lat, lon, tag, CAST(count(*) AS BIGINT) AS tag_count
  FROM tokens, range(12) r(i) GROUP BY ALL
)
SELECT {{'start': make_timestamp(ws * 1000000), 'end': make_timestamp((ws + 60) * 1000000)}} AS window,
       lat, lon, tag, tag_count,
       strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((ws + 60) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end
FROM counts"""

QUARANTINED_MESSAGES_SQL = f"""WITH {EVENTS_CTE_SQL}
SELECT msg_partition, msg_offset,
       CASE WHEN NOT is_object THEN 'unparsable' WHEN photo_id IS NULL THEN 'no photo_id'
            ELSE 'bad date_taken' END AS reason,
       json_str
FROM timed WHERE NOT is_object OR photo_id IS NULL OR event_time IS NULL"""

SEEN_IDS_FROM_TOPIC_SQL = f"""WITH {EVENTS_CTE_SQL}
SELECT photo_id, min(msg_time) AS first_offset_time, CAST(count(*) AS BIGINT) AS copies
FROM timed WHERE photo_id IS NOT NULL GROUP BY photo_id"""

TAKEN_TIME_ORDER_SQL = f"""WITH {EVENTS_CTE_SQL}
SELECT CAST(row_number() OVER (ORDER BY event_time, photo_id NULLS LAST, msg_partition, msg_offset) AS BIGINT) AS seq,
       msg_partition, msg_offset, photo_id, event_time
FROM timed WHERE event_time IS NOT NULL"""

RISING_TAGS_SQL = f"""WITH c AS ({window_counts_sql(60, 5, with_text=True)}), risen AS (
  SELECT cur.window_start, cur.lat, cur.lon, cur.tag, cur.tag_count,
         cur.tag_count - coalesce(prev.tag_count, 0) AS rise
  FROM c cur LEFT JOIN c prev
    ON prev.lat IS NOT DISTINCT FROM cur.lat AND prev.lon IS NOT DISTINCT FROM cur.lon
   AND prev.tag = cur.tag AND prev."window"."start" = cur."window"."start" - INTERVAL 5 SECOND
)
SELECT window_start, lat, lon, tag, tag_count, rise,
       CAST(row_number() OVER (PARTITION BY window_start, lat, lon ORDER BY rise DESC, tag) AS INTEGER) AS rank
FROM risen WHERE rise > 0 QUALIFY rank <= 5"""

TOP_TAGS_BY_OWNERS_SQL = f"""WITH {EVENTS_CTE_SQL}, tokens AS (
  SELECT owner, lat, lon, unnest(string_split(tags, ' ')) AS tag, CAST(epoch(event_time) AS BIGINT) AS t
  FROM timed WHERE event_time IS NOT NULL AND tags IS NOT NULL
), counts AS (
  SELECT t - ((t % 5) + 5) % 5 - 5 * i AS ws, lat, lon, tag,
         CAST(count(DISTINCT owner) AS BIGINT) AS owners, CAST(count(*) AS BIGINT) AS tag_count
  FROM tokens, range(12) r(i) GROUP BY ALL
)
SELECT strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start, lat, lon, tag, owners, tag_count,
       CAST(row_number() OVER (PARTITION BY ws, lat, lon ORDER BY owners DESC, tag_count DESC, tag) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 5"""
