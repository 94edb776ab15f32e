"""Jobs that compare areas: how late their photos arrive, and which tags set them apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.operators import messages as msg
from tagpulse.operators.quantiles import group_quantiles
from tagpulse.plans.messages import EVENTS_CTE_SQL
from tagpulse.session import pin_settings
from tagpulse.sources.topic import read_topic

AREA = ("lat", "lon")
# Photos should reach the topic in less time than this, in microseconds.
IN_TIME = 5_000_000


def _same_area(df: DataFrame) -> F.Column:
    return F.col("lat").eqNullSafe(F.col("_lat")) & F.col("lon").eqNullSafe(F.col("_lon"))


def arrival_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, how long photos take from being taken to reaching the topic.

    Photos dated after they arrived are counted as ``ahead`` and left out of the median and
    the 95th percentile, which are exact.
    """
    pin_settings(spark)
    events = msg.with_event_time(msg.parse_events(read_topic(spark, tables_dir), keep=("msg_time",), filters_follow=True))
    delay = F.unix_micros("msg_time") - F.unix_micros("event_time")
    delays = events.where(F.col("event_time").isNotNull()).select(*AREA, delay.alias("delay")).checkpoint(eager=True)
    in_time = (F.col("delay") >= 0) & (F.col("delay") < IN_TIME)
    counts = delays.groupBy(*AREA).agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("delay") < 0).alias("ahead"), F.count_if(in_time).alias("in_time"))
    found = group_quantiles(delays, AREA, "delay", (50, 95)).groupBy(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    both = found.agg(*[F.max(F.when(F.col("percent") == p, F.col("value"))).alias(name) for p, name in ((50, "median_delay_us"), (95, "p95_delay_us"))])
    return counts.join(both, _same_area(counts), "left").select(*AREA, "messages", "ahead", "in_time", "median_delay_us", "p95_delay_us")


def distinctive_area_tags(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The tags that each area has most in excess of what all areas' use would suggest.

    Expected is the area's share of all tokens times the tag's number of tokens. Excesses are
    compared as whole numbers, multiplied by the number of all tokens, so that none is rounded.
    """
    pin_settings(spark)
    events = msg.parse_events(read_topic(spark, tables_dir), keep=())
    tokens = events.select(*AREA, F.explode(msg.tag_tokens("tags")).alias("tag"))
    counts = tokens.groupBy(*AREA, "tag").agg(F.count(F.lit(1)).alias("tag_count")).checkpoint(eager=True)
    areas = counts.groupBy(F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).agg(F.sum("tag_count").alias("_area"))
    tags = counts.groupBy("tag").agg(F.sum("tag_count").alias("_tag"))
    total = counts.agg(F.sum("tag_count")).first()[0] or 0

    def whole(count):
        return count.cast("decimal(18,0)")

    excess = whole(F.col("tag_count")) * whole(F.lit(total)) - whole(F.col("_area")) * whole(F.col("_tag"))
    compared = counts.join(tags, "tag").join(areas, _same_area(counts)).withColumn("_excess", excess).where(F.col("_excess") > 0)
    order = Window.partitionBy(*AREA).orderBy(F.col("_excess").desc(), F.col("tag").asc())
    ranked = compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(*AREA, "rank", "tag", "tag_count", (F.col("_excess").cast("double") / F.lit(float(total))).alias("excess"))


# DuckDB SQL over the same tables, stating what the jobs return.
ARRIVAL_DELAYS_SQL = f"""WITH {EVENTS_CTE_SQL}, delays AS (
  SELECT lat, lon, epoch_us(msg_time) - epoch_us(event_time) AS d FROM timed WHERE event_time IS NOT NULL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY lat, lon, d >= 0 ORDER BY d) AS place,
         count(*) OVER (PARTITION BY lat, lon, d >= 0) AS n
  FROM delays
)
SELECT lat, lon, count(*) AS messages, count(*) FILTER (d < 0) AS ahead, count(*) FILTER (d >= 0 AND d < 5000000) AS in_time,
       min(d) FILTER (d >= 0 AND 100 * place >= 50 * n) AS median_delay_us,
       min(d) FILTER (d >= 0 AND 100 * place >= 95 * n) AS p95_delay_us
FROM placed GROUP BY lat, lon"""

DISTINCTIVE_TAGS_SQL = f"""WITH {EVENTS_CTE_SQL}, counts AS (
  SELECT lat, lon, tag, CAST(count(*) AS HUGEINT) AS c
  FROM (SELECT lat, lon, unnest(string_split(tags, ' ')) AS tag FROM timed WHERE tags IS NOT NULL) GROUP BY ALL
), compared AS (
  SELECT *, CAST(sum(c) OVER () AS HUGEINT) AS n,
         c * CAST(sum(c) OVER () AS HUGEINT) - CAST(sum(c) OVER (PARTITION BY lat, lon) AS HUGEINT) * CAST(sum(c) OVER (PARTITION BY tag) AS HUGEINT) AS x
  FROM counts
)
SELECT lat, lon, CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY x DESC, tag) AS INTEGER) AS rank, tag,
       CAST(c AS BIGINT) AS tag_count, x / n AS excess
FROM compared WHERE x > 0 QUALIFY rank <= 5"""
