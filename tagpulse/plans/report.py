"""Report jobs over stored window counts: rank, top five, order, CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.ordering import first_rows, number_rows
from tagpulse.operators.ranking import rank_tags, report_order, top_tags
from tagpulse.operators.windows import with_bound_text
from tagpulse.session import pin_settings, run_dir
from tagpulse.sources.merging import merge_files, read_merged
from tagpulse.sources.sinks import read_csv, write_csv
from tagpulse.sources.tables import SCHEMAS, read_table, table_path

REPORT_COLUMNS = ("window_start", "lat", "lon", "tag", "tag_count")
ORDERED_COLUMNS = ("seq", "window_start", "lat", "lon", "tag", "tag_count", "rank")
PREVIEW_ROWS = 20


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_settings(spark)
    return read_table(spark, tables_dir, "window_counts")


def rank_window_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its rank inside its window and area."""
    ranked = rank_tags(_counts(spark, tables_dir))
    return ranked.select(*REPORT_COLUMNS, "rank")


# The top-five report in Spark SQL; {counts} stands for the stored counts.
REPORT_STATEMENT = """
SELECT window_start, lat, lon, tag, tag_count, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, lat, lon ORDER BY tag_count DESC, tag) AS rank FROM {counts}
) WHERE rank <= 5
ORDER BY lat, lon, window_start DESC, rank"""

# Stored windows overlap; those that start on a full minute and last one cover each moment once.
LEADING_TAGS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
  since TIMESTAMP COMMENT 'start of the first window', until TIMESTAMP COMMENT 'end of the time asked for',
  n INT DEFAULT 5 COMMENT 'tags per area', period STRING DEFAULT NULL COMMENT 'HOUR, DAY, ... for tags of each; else of the whole time'
) RETURNS TABLE (period_start TIMESTAMP, lat STRING, lon STRING, rank INT, tag STRING, tag_count BIGINT)
RETURN WITH minutes AS (
  SELECT window.start AS minute, lat, lon, tag, max(tag_count) AS tag_count FROM {view}
  WHERE window.start >= since AND window.end <= until
    AND unix_micros(window.start) % 60000000 = 0 AND unix_micros(window.end) - unix_micros(window.start) = 60000000
  GROUP BY window.start, lat, lon, tag
), sums AS (
  SELECT coalesce(date_trunc(period, minute), since) AS period_start, lat, lon, tag, sum(tag_count) AS tag_count
  FROM minutes GROUP BY 1, lat, lon, tag
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period_start, lat, lon ORDER BY tag_count DESC, tag) AS rank FROM sums
)
SELECT period_start, lat, lon, rank, tag, tag_count FROM ranked WHERE rank <= n"""


def register_leading_tags(counts: DataFrame, name: str = "leading_tags") -> None:
    """Lets a session ask in SQL which tags led in each area over any time::

        SELECT * FROM leading_tags(TIMESTAMP '2024-06-15 18:00', TIMESTAMP '2024-06-15 20:00', 3)

    ``counts`` are stored window counts; the function reads them through the view
    ``<name>_counts``. Where windows were stored repeatedly, the largest count holds.
    """
    view = f"{name}_counts"
    counts.createOrReplaceTempView(view)
    counts.sparkSession.sql(LEADING_TAGS_FUNCTION.replace("{name}", name).replace("{view}", view))


def hourly_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five leading tags of each area and hour, from stored counts of overlapping windows."""
    register_leading_tags(_counts(spark, tables_dir))
    return spark.sql("""
        SELECT date_format(period_start, 'yyyy-MM-dd HH:mm:ss') AS hour_start, lat, lon, rank, tag, tag_count
        FROM leading_tags(TIMESTAMP '0001-01-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59', 5, 'HOUR')""")


def compact_stored_counts(spark: SparkSession, tables_dir: str, merged_dir: str | None = None) -> DataFrame:
    """The stored counts, read back after merging their small files into large ones by time."""
    pin_settings(spark)
    table, merged = table_path(tables_dir, "window_counts"), merged_dir or run_dir(spark, "merged_counts")
    order = [F.col("window.start").asc(), F.col("lat").asc(), F.col("lon").asc(), F.col("tag").asc()]
    merge_files(spark, table, SCHEMAS["window_counts"], merged, order)
    return read_merged(spark, table, SCHEMAS["window_counts"], merged)


def report_sql(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """The top-five report over counts, in SQL."""
    return spark.sql(REPORT_STATEMENT, counts=counts)


def report(counts: DataFrame) -> DataFrame:
    """Ranks 1 to 5 per (window_start, lat, lon), in report order, rank kept."""
    return top_tags(counts).orderBy(*report_order())


def top_tags_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top five tags per window and area from stored counts: prints the input
    schema and the first 20 rows, then replaces the report folder with
    header-less CSV."""
    counts = _counts(spark, tables_dir)
    counts.printSchema()
    # Ranked and sorted once: the checkpoint keeps its range partitions in
    # order, so the preview, the CSV and the result all read the same rows.
    rows = report_sql(spark, counts).select(*REPORT_COLUMNS).checkpoint(eager=True)
    rows.show(PREVIEW_ROWS, truncate=False)
    write_csv(rows, out_dir or run_dir(spark, "top_tags_report"))
    return rows


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-five report with ``seq`` giving its presentation order."""
    top = top_tags(_counts(spark, tables_dir))
    return number_rows(top, report_order()).select(*ORDERED_COLUMNS)


def report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 rows of the ordered report, printed after the input schema."""
    counts = _counts(spark, tables_dir)
    counts.printSchema()
    head = first_rows(top_tags(counts), report_order(), PREVIEW_ROWS).select(*ORDERED_COLUMNS)
    head = head.checkpoint(eager=True)
    head.orderBy("seq").show(PREVIEW_ROWS, truncate=False)
    return head


def report_csv_readback(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report as header-less CSV and read it back with its schema."""
    rows = report(_counts(spark, tables_dir)).select(*REPORT_COLUMNS)
    out = out_dir or run_dir(spark, "report_csv_readback")
    write_csv(rows, out)
    return read_csv(spark, out)


def window_bound_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts with the text bounds recomputed from the window itself."""
    counts = _counts(spark, tables_dir).drop("window_start", "window_end")
    return with_bound_text(counts).select(
        "window", "lat", "lon", "tag", "tag_count", "window_start", "window_end"
    )


__all__ = [
    "rank_window_tags",
    "top_tags_report",
    "ordered_report",
    "report_preview",
    "report_csv_readback",
    "hourly_top_tags",
    "compact_stored_counts",
    "window_bound_labels",
]


# DuckDB SQL over the ``window_counts`` view, stating what the jobs return. Ties in count and
# tag may swap ranks; the rows they produce are alike either way.
RANKED_COUNTS_SQL = """
SELECT window_start, lat, lon, tag, tag_count,
       CAST(row_number() OVER (PARTITION BY window_start, lat, lon ORDER BY tag_count DESC, tag) AS INTEGER) AS rank
FROM window_counts"""

TOP_FIVE_REPORT_SQL = f"""
SELECT window_start, lat, lon, tag, tag_count FROM ({RANKED_COUNTS_SQL}) WHERE rank <= 5"""

ORDERED_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lat NULLS FIRST, lon NULLS FIRST, window_start DESC, rank) AS BIGINT) AS seq,
       window_start, lat, lon, tag, tag_count, rank
FROM ({RANKED_COUNTS_SQL}) WHERE rank <= 5"""

REPORT_PREVIEW_SQL = f"SELECT * FROM ({ORDERED_REPORT_SQL}) WHERE seq <= 20"

WINDOW_BOUND_LABELS_SQL = """
SELECT "window", lat, lon, tag, tag_count,
       strftime("window"."start", '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime("window"."end", '%Y-%m-%d %H:%M:%S') AS window_end
FROM window_counts"""


HOURLY_TOP_TAGS_SQL = """
WITH minutes AS (
  SELECT "window"."start" AS s, lat, lon, tag, max(tag_count) AS c FROM window_counts
  WHERE epoch_us("window"."start") % 60000000 = 0 AND epoch_us("window"."end") - epoch_us("window"."start") = 60000000
  GROUP BY ALL
), sums AS (
  SELECT strftime(date_trunc('hour', s), '%Y-%m-%d %H:%M:%S') AS hour_start, lat, lon, tag, CAST(sum(c) AS BIGINT) AS tag_count
  FROM minutes GROUP BY ALL
)
SELECT hour_start, lat, lon, tag, tag_count,
       CAST(row_number() OVER (PARTITION BY hour_start, lat, lon ORDER BY tag_count DESC, tag) AS INTEGER) AS rank
FROM sums QUALIFY rank <= 5"""

STORED_COUNTS_SQL = "SELECT * FROM window_counts"
