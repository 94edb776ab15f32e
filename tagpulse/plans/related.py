"""Job over the photo topic: which tags belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import messages as msg
from tagpulse.operators import related
from tagpulse.plans.messages import EVENTS_CTE_SQL
from tagpulse.session import pin_settings
from tagpulse.sources.topic import read_topic


def related_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five tags that most often share a photo with each tag, to widen a search or follow a topic.

    Each photo counts once, by its first message, with or without a valid time.
    """
    pin_settings(spark)
    photos = msg.first_copy_per_photo(msg.parse_events(read_topic(spark, tables_dir), keep=("msg_time", *msg.POSITION)))
    return related.related_tags(photos.select("tags"))


# DuckDB SQL over the same tables, stating what the job returns. Doubles tell the shares of such small counts apart.
RELATED_TAGS_SQL = f"""WITH {EVENTS_CTE_SQL}, photos AS (
  SELECT photo_id, tags FROM timed WHERE photo_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY msg_time, msg_partition, msg_offset) = 1
), carried AS (
  SELECT DISTINCT photo_id, tag FROM (SELECT photo_id, unnest(string_split(tags, ' ')) AS tag FROM photos) WHERE tag <> ''
), uses AS (
  SELECT tag, count(*) AS uses FROM carried GROUP BY tag
), pairs AS (
  SELECT a.tag, b.tag AS related, count(*) AS shared
  FROM carried a JOIN carried b ON a.photo_id = b.photo_id AND a.tag <> b.tag GROUP BY ALL
)
SELECT p.tag, related, shared, shared / (a.uses + b.uses - shared) AS likeness,
       CAST(row_number() OVER (PARTITION BY p.tag ORDER BY shared / (a.uses + b.uses - shared) DESC, related) AS INTEGER) AS rank
FROM pairs p JOIN uses a ON a.tag = p.tag JOIN uses b ON b.tag = related QUALIFY rank <= 5"""
