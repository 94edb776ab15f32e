"""Jobs over the photo topic and the rated tags: how happy areas are, when and why not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import time_text
from tagpulse.operators import messages as msg
from tagpulse.operators import mood
from tagpulse.plans.messages import EVENTS_CTE_SQL
from tagpulse.session import pin_settings
from tagpulse.sources.tables import read_table
from tagpulse.sources.topic import read_topic


def _photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each photo once, by its first message, with its event time."""
    pin_settings(spark)
    events = msg.parse_events(read_topic(spark, tables_dir), keep=("msg_time", *msg.POSITION))
    return msg.with_event_time(msg.first_copy_per_photo(events))


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tag_sentiment")


def _start_text(pane: Column) -> Column:
    return time_text(F.timestamp_seconds(pane * mood.SLIDE))


def _area_moods(spark: SparkSession, tables_dir: str) -> DataFrame:
    photos = _photos(spark, tables_dir)
    return mood.area_moods(mood.photo_moods(photos, _ratings(spark, tables_dir), keep=("event_time", *mood.AREA)))


def photo_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mood of every sliding window and area, from the tags of its photos."""
    windows = _area_moods(spark, tables_dir)
    return windows.select(_start_text(F.col("start")).alias("window_start"), *mood.AREA, "photos", "happy", "unhappy", "sentiment")


def unhappy_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When, and for how long, the mood of each area was negative."""
    spells = mood.unhappy_spells(_area_moods(spark, tables_dir))
    end = _start_text(F.col("last") + mood.PANES)
    return spells.select(*mood.AREA, _start_text(F.col("first")).alias("spell_start"), end.alias("spell_end"), "windows", "lowest_sentiment")


def unhappy_spell_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five tags that pulled an area's mood down most during each unhappy spell."""
    spells = mood.unhappy_spells(_area_moods(spark, tables_dir))
    causes = mood.spell_causes(spells, _photos(spark, tables_dir), _ratings(spark, tables_dir))
    return causes.select(*mood.AREA, _start_text(F.col("first")).alias("spell_start"), "rank", "tag", "uses", "burden")


def estimate_tag_moods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for tags that nobody has rated, so that more photos can be scored."""
    scores = mood.estimate_scores(_photos(spark, tables_dir), _ratings(spark, tables_dir))
    return scores.select("tag", "photos", "happy", "unhappy", "score")


# DuckDB SQL over the same tables, stating what the jobs return.
_MOODS_SQL = f"""WITH {EVENTS_CTE_SQL}, photos AS (
  SELECT * FROM timed WHERE photo_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY msg_time, msg_partition, msg_offset) = 1
), tokens AS (
  SELECT photo_id, lat, lon, event_time, unnest(string_split(tags, ' ')) AS tag FROM photos WHERE tags IS NOT NULL
), moods AS (
  SELECT photo_id, any_value(lat) AS lat, any_value(lon) AS lon, any_value(event_time) AS event_time, sum(score) AS mood
  FROM tokens JOIN tag_sentiment USING (tag) GROUP BY photo_id
), windows AS (
  SELECT CAST(floor(epoch(event_time) / 5) AS BIGINT) * 5 - 5 * i AS ws, lat, lon, count(*) AS photos,
         count(*) FILTER (mood > 0) AS happy, count(*) FILTER (mood < 0) AS unhappy,
         (happy - unhappy) / photos AS sentiment
  FROM moods, range(12) r(i) WHERE event_time IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT *, ws - 5 * row_number() OVER (PARTITION BY lat, lon ORDER BY ws) AS run FROM windows WHERE sentiment < 0
), spells AS (
  SELECT lat, lon, min(ws) AS first, max(ws) + 60 AS until, count(*) AS windows, min(sentiment) AS lowest_sentiment
  FROM runs GROUP BY lat, lon, run
)"""


def _text(seconds: str) -> str:
    return f"strftime(make_timestamp({seconds} * 1000000), '%Y-%m-%d %H:%M:%S')"


AREA_MOODS_SQL = f"{_MOODS_SQL} SELECT {_text('ws')} AS window_start, lat, lon, photos, happy, unhappy, sentiment FROM windows"

UNHAPPY_SPELLS_SQL = f"""{_MOODS_SQL}
SELECT lat, lon, {_text('first')} AS spell_start, {_text('until')} AS spell_end, windows, lowest_sentiment FROM spells"""

SPELL_CAUSES_SQL = f"""{_MOODS_SQL}
SELECT s.lat, s.lon, {_text('s.first')} AS spell_start, t.tag, count(*) AS uses, CAST(sum(r.score) AS BIGINT) AS burden,
       CAST(row_number() OVER (PARTITION BY s.lat, s.lon, s.first ORDER BY sum(r.score), t.tag) AS INTEGER) AS rank
FROM spells s JOIN tokens t ON s.lat IS NOT DISTINCT FROM t.lat AND s.lon IS NOT DISTINCT FROM t.lon
  AND epoch(t.event_time) >= s.first AND epoch(t.event_time) < s.until
JOIN tag_sentiment r ON r.tag = t.tag AND r.score < 0
GROUP BY s.lat, s.lon, s.first, t.tag QUALIFY rank <= 5"""

ESTIMATED_SCORES_SQL = f"""{_MOODS_SQL}, carried AS (
  SELECT DISTINCT photo_id, tag FROM tokens WHERE tag <> '' AND tag NOT IN (SELECT tag FROM tag_sentiment)
)
SELECT tag, count(*) AS photos, count(*) FILTER (mood > 0) AS happy, count(*) FILTER (mood < 0) AS unhappy,
       5 * (happy - unhappy) / photos AS score
FROM carried JOIN moods USING (photo_id) GROUP BY tag"""
