"""Ingest jobs over landed search answers: parse and route pages, shape and
judge items, publish new photo events, advance seen ids and cursors."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import EVENT_FIELDS, encode_event, tag_tokens, taken_time, time_text
from tagpulse.operators import ingest as ing
from tagpulse.operators import pages as pg
from tagpulse.operators.bloom import build_bloom, might_contain
from tagpulse.operators.ranking import top_tags
from tagpulse.operators.windows import count_tags, with_bound_text
from tagpulse.session import pin_settings, run_dir
from tagpulse.sources.buckets import BucketTable
from tagpulse.sources.sinks import publish_messages, read_messages
from tagpulse.sources.tables import SCHEMAS, read_if_present, read_table, read_version, write_version

# False-positive rate the seen-id Bloom filter is designed for: half of the
# 0.001 budget, so the realised rate stays under budget with high probability.
BLOOM_DESIGN_FPP = 0.0005

STATUSES = ("ok", "retryable", "fatal", "unhandled", "malformed")


def seen_table(spark: SparkSession, state_dir: str) -> BucketTable:
    """The seen ids that runs save below ``state_dir``."""
    return BucketTable(spark, f"{state_dir}/seen_photos", SCHEMAS["seen_photos"], "photo_id")


def save_seen(spark: SparkSession, state_dir: str, new_ids: DataFrame, start: DataFrame | None = None) -> None:
    """Add published ids to the saved ones, or to ``start`` where none are saved yet."""
    table = seen_table(spark, state_dir)
    if start is not None and table.folders() is None:
        new_ids = start.select(new_ids.columns).unionByName(new_ids)
    table.merge(new_ids, ing.earliest_seen)


class Inputs:
    """The ingest tables of one folder, each opened when it's first needed.

    Seen ids and cursors come from what earlier runs saved below ``state_dir``, else from
    the tables, else they start empty.

    ``keep()`` materialises the parsed pages once (a reliable checkpoint in
    the session's checkpoint folder), so jobs that use pages several times
    parse each body once.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str | None = None):
        pin_settings(spark)
        self.spark, self.tables_dir, self.state_dir = spark, tables_dir, state_dir
        self._routed: DataFrame | None = None

    @cached_property
    def pages(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "search_pages")

    @cached_property
    def areas(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "search_areas")

    @cached_property
    def cursors_table(self) -> DataFrame:
        saved = read_version(self.spark, f"{self.state_dir}/cursors", "ingest_cursors") if self.state_dir else None
        return saved if saved is not None else read_if_present(self.spark, self.tables_dir, "ingest_cursors")

    @cached_property
    def seen(self) -> DataFrame:
        saved = seen_table(self.spark, self.state_dir).read() if self.state_dir else None
        return saved if saved is not None else read_if_present(self.spark, self.tables_dir, "seen_photos")

    def keep(self) -> "Inputs":
        self._routed = pg.route_pages(self.pages).checkpoint(eager=True)
        return self

    def routed(self) -> DataFrame:
        return self._routed if self._routed is not None else pg.route_pages(self.pages)

    def cursors(self) -> DataFrame:
        return ing.effective_cursors(self.areas, self.cursors_table)

    def items(self) -> DataFrame:
        """Valid items of good pages, with area columns, cursor and taken time."""
        shaped = pg.normalize_items(pg.flatten_items(self.routed()), self.areas)
        return ing.with_cursor(shaped, self.cursors())


def parse_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row (repeats kept) with its parsed status, code and item count."""
    pages = Inputs(spark, tables_dir).pages
    return pg.parse_pages(pages).select(
        "page_id", "area_id", "fetched_at", "parsed", "stat", "code", F.col("n_items").cast("int")
    )


def route_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct landed rows with their status; failed and malformed answers are
    written apart, with their retry class, for the fetcher."""
    routed = Inputs(spark, tables_dir).keep().routed().select("page_id", "area_id", "code", "status")
    out = out_dir or run_dir(spark, "failed_pages")
    routed.where(F.col("status") != "ok").write.mode("overwrite").parquet(out)
    return routed


def flatten_page_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of each good answer, with key presence of ``tags``."""
    items = pg.flatten_items(Inputs(spark, tables_dir).routed())
    return items.select(
        "page_id", "area_id", "pos", "id", "owner", "tags", "datetaken", "latitude",
        "longitude", "context", "has_tags",
    )


def normalize_page_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid items shaped as photo events labelled with their area."""
    inputs = Inputs(spark, tables_dir)
    items = pg.normalize_items(pg.flatten_items(inputs.routed()), inputs.areas)
    return items.select(
        "page_id", "pos", "photo_id", "owner", "tags", "lat", "lon", "date_taken",
        "photo_lat", "photo_lon", "geo_context",
    )


def reject_bad_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Items without an id or owner, written to a quarantine table."""
    bad = pg.reject_items(pg.flatten_items(Inputs(spark, tables_dir).routed()))
    out = out_dir or run_dir(spark, "rejected_items")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def effective_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's cursor: the stored one when usable, else the area default."""
    return Inputs(spark, tables_dir).cursors()


def taken_since_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items taken at or after their area's cursor."""
    items = ing.taken_since(Inputs(spark, tables_dir).items())
    return items.select("page_id", "pos", "photo_id", "taken_time")


def within_area_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose own position lies within their area's radius."""
    items = ing.within_radius(Inputs(spark, tables_dir).items())
    return items.select("page_id", "pos", "photo_id", "distance_km")


def assign_photos_to_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every photo matched to all areas whose circle holds one of its positions."""
    inputs = Inputs(spark, tables_dir)
    items = pg.normalize_items(pg.flatten_items(inputs.routed()), inputs.areas)
    areas = pg.area_labels(inputs.areas)
    return ing.assign_to_areas(items, areas)


def geo_context_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose context is the one their area asks for (0 asks for any)."""
    items = ing.context_matches(Inputs(spark, tables_dir).items())
    return items.select("page_id", "pos", "photo_id", "geo_context")


def first_arrival_per_photo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival, by ``(page_id, pos)``, of each photo id."""
    items = Inputs(spark, tables_dir).items().select(
        "photo_id", "page_id", "pos", "owner", "tags", "date_taken"
    )
    return ing.first_arrival(items)


def unseen_photo_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose photo id no earlier run published."""
    inputs = Inputs(spark, tables_dir)
    items = inputs.items().select("page_id", "pos", "photo_id")
    return ing.unseen(items, inputs.seen).select("page_id", "pos", "photo_id")


def bloom_unseen_items(spark: SparkSession, tables_dir: str, fpp: float = BLOOM_DESIGN_FPP) -> DataFrame:
    """Items not published before, judged by a Bloom filter over the seen ids:
    no seen id passes; a new id is dropped with probability about ``fpp``."""
    inputs = Inputs(spark, tables_dir)
    bloom, shape = build_bloom(inputs.seen.select("photo_id"), "photo_id", fpp)
    bloom = bloom.checkpoint(eager=True)
    items = inputs.items().select("page_id", "pos", "photo_id")
    judged = might_contain(items, "photo_id", bloom, shape)
    return judged.where(~F.col("maybe_seen")).select("page_id", "pos", "photo_id")


def _winners(inputs: Inputs) -> DataFrame:
    """The photos this run publishes: returned, unseen, first arrival per id."""
    items = inputs.items().select(
        "photo_id", "page_id", "pos", "area_id", "fetched_at", "owner", "tags", "lat", "lon",
        "date_taken", "taken_time", "cursor_time", "photo_lat", "photo_lon", "centre_lat",
        "centre_lon", "radius_km", "geo_context", "area_context",
    )
    return ing.winning_items(items, inputs.seen)


def next_cursor(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each area's next cursor from the newest returned photo; never backwards.
    The cursor table is written, one row per area."""
    inputs = Inputs(spark, tables_dir).keep()
    nxt = ing.next_cursors(inputs.cursors(), ing.returned_items(inputs.items()))
    rows = nxt.select("area_id", time_text("next_time").alias("next_cursor"), "advanced")
    out = out_dir or run_dir(spark, "cursors")
    rows.select(
        "area_id", F.col("next_cursor").alias("min_taken_date"), F.current_timestamp().alias("saved_at")
    ).write.mode("overwrite").parquet(out)
    return rows


def new_items_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly published photos on every good answer, zeros included."""
    inputs = Inputs(spark, tables_dir).keep()
    good = inputs.routed().where(F.col("status") == "ok").select("page_id", "area_id")
    per_page = _winners(inputs).groupBy("page_id").agg(F.count(F.lit(1)).alias("new_photos"))
    return good.join(per_page, "page_id", "left").select(
        "page_id", "area_id", F.coalesce("new_photos", F.lit(0)).cast("long").alias("new_photos")
    )


def run_ingest(inputs: Inputs, state_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """One ingest run, committed in a safe order.

    1. failed and malformed answers are written apart with their retry class;
    2. new events are published as JSON messages (an id already in the message
       folder is not published again);
    3. the published ids are added to the seen ids;
    4. each area's next cursor is saved.

    The next run with the same ``state_dir`` starts from these.

    Events go first, so a crash before steps 3-4 only makes the next run
    re-read pages whose events are already published, and step 2 skips them.
    """
    spark = inputs.spark
    routed = inputs.routed()
    routed.where(F.col("status") != "ok").select(
        "page_id", "area_id", "fetched_at", "code", "status"
    ).write.mode("overwrite").parquet(f"{state_dir}/failed_pages")
    winners = _winners(inputs).checkpoint(eager=True)
    messages = winners.select("photo_id", encode_event(*EVENT_FIELDS).alias("value"))
    publish_messages(spark, messages, folder=f"{state_dir}/{'published' if bootstrap_servers else 'messages'}", bootstrap_servers=bootstrap_servers)
    new_ids = winners.select("photo_id", "area_id", F.col("fetched_at").alias("seen_at"))
    save_seen(spark, state_dir, new_ids, start=inputs.seen)
    returned = ing.returned_items(inputs.items())
    nxt = ing.next_cursors(inputs.cursors(), returned)
    saved = nxt.select("area_id", time_text("next_time").alias("min_taken_date"), F.current_timestamp().alias("saved_at"))
    write_version(saved, f"{state_dir}/cursors")
    return winners


def ingest_search_pages(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """New photo events from landed answers, skipping photos already seen;
    publishes them and advances seen ids and cursors under ``state_dir``."""
    state = state_dir or run_dir(spark, "ingest")
    winners = run_ingest(Inputs(spark, tables_dir, state).keep(), state)
    return winners.select(*EVENT_FIELDS)


def merge_seen_ids(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The seen-id table with this run's published ids upserted. It is written
    by the ingest run under ``state_dir`` after the events are published, and
    read back from there."""
    state = state_dir or run_dir(spark, "ingest")
    run_ingest(Inputs(spark, tables_dir, state).keep(), state)
    return seen_table(spark, state).read().select("photo_id", "area_id", "seen_at")


def publish_events(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """New events published as unkeyed JSON messages, read back from the
    folder with each photo id parsed from its message."""
    inputs = Inputs(spark, tables_dir)
    winners = _winners(inputs)
    messages = winners.select("photo_id", encode_event(*EVENT_FIELDS).alias("value"))
    out = folder or run_dir(spark, "messages")
    publish_messages(spark, messages, folder=out)
    back = read_messages(spark, out)
    return back.select(F.get_json_object("value", "$.photo_id").alias("photo_id"), "value")


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: answers landed, status counts, new photos, cursor before and after."""
    inputs = Inputs(spark, tables_dir).keep()
    routed = inputs.routed()
    status_counts = routed.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("pages"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES],
    )
    new = _winners(inputs).groupBy("area_id").agg(F.count(F.lit(1)).alias("new_photos"))
    cursors = inputs.cursors()
    nxt = ing.next_cursors(cursors, ing.returned_items(inputs.items()))
    out = (
        inputs.areas.select("area_id")
        .join(status_counts, "area_id", "left")
        .join(new, "area_id", "left")
        .join(nxt.select("area_id", "cursor_time", "next_time"), "area_id", "left")
    )
    counts = ["pages", *STATUSES, "new_photos"]
    return out.select(
        "area_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        time_text("cursor_time").alias("old_cursor"),
        time_text("next_time").alias("new_cursor"),
    )


def ingest_poll_rounds(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Replay the poll loop: each area takes its good pages in ``page_id``
    order and moves its cursor after every page; the cursor after every round
    is written to a cursor log."""
    inputs = Inputs(spark, tables_dir).keep()
    items = inputs.items()
    start = inputs.cursors()
    good = inputs.routed().where(F.col("status") == "ok").select("page_id", "area_id")
    near = ing.context_matches(ing.within_radius(items))
    newest = near.groupBy("page_id").agg(F.max("taken_time").alias("page_newest"))
    page_max = good.join(newest, "page_id", "left")
    rounds = ing.running_cursor(page_max, start).checkpoint(eager=True)
    (
        rounds.select(
            "area_id", "round", "page_id", time_text("cursor_after").alias("min_taken_date")
        ).write.mode("overwrite").parquet(log_dir or run_dir(spark, "cursor_log"))
    )
    judged = near.join(rounds.select("page_id", "cursor_in_force"), "page_id")
    taken = judged.where(F.col("taken_time") >= F.col("cursor_in_force"))
    winners = ing.first_arrival(ing.unseen(taken, inputs.seen).select("photo_id", "page_id", "pos", "area_id"))
    per_area = rounds.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("rounds"), F.max("cursor_after").alias("_final")
    )
    published = winners.groupBy("area_id").agg(F.count(F.lit(1)).alias("new_photos"))
    out = start.join(per_area, "area_id", "left").join(published, "area_id", "left")
    return out.select(
        "area_id",
        F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds"),
        F.coalesce("new_photos", F.lit(0)).cast("long").alias("new_photos"),
        time_text(F.coalesce("_final", "cursor_time")).alias("final_cursor"),
    )


def pages_to_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From landed answers to the top five tags per window and area, in batch."""
    inputs = Inputs(spark, tables_dir)
    events = _winners(inputs).select(*EVENT_FIELDS)
    tokens = events.select(
        taken_time("date_taken").alias("event_time"),
        "lat",
        "lon",
        F.explode(tag_tokens("tags")).alias("tag"),
    ).where(F.col("event_time").isNotNull())
    counts = with_bound_text(count_tags(tokens))
    return top_tags(counts, group=("window", "lat", "lon")).select(
        "window_start", "lat", "lon", "tag", "tag_count"
    )


__all__ = [
    "parse_search_pages",
    "route_pages",
    "flatten_page_items",
    "normalize_page_items",
    "reject_bad_items",
    "effective_cursors",
    "taken_since_cursor",
    "within_area_radius",
    "assign_photos_to_areas",
    "geo_context_match",
    "first_arrival_per_photo",
    "unseen_photo_items",
    "bloom_unseen_items",
    "next_cursor",
    "new_items_per_page",
    "ingest_search_pages",
    "merge_seen_ids",
    "publish_events",
    "ingest_run_summary",
    "ingest_poll_rounds",
    "pages_to_top_tags",
]


# DuckDB SQL over the ingest tables, one view per table, stating
# what the jobs above return. Shared first steps: distinct pages, parse,
# status, items, area labels, cursors and the tests each item must pass.
_TIME_SQL = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"
)

PAGES_CTE_SQL = f"""
landed AS (
  SELECT * FROM search_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1
), checked AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS valid_json FROM landed
), objects AS (
  SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS obj FROM checked
), parsed AS (
  SELECT page_id, area_id, fetched_at, obj,
         json_extract_string(obj, '$.stat') AS stat,
         CASE WHEN json_type(obj, '$.code') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(obj, '$.code') AS INTEGER) END AS code
  FROM objects
), routed AS (
  SELECT *,
         CASE WHEN obj IS NULL THEN 'malformed'
              WHEN stat IS DISTINCT FROM 'fail' THEN 'ok'
              WHEN code IN (10, 105, 106) THEN 'retryable'
              WHEN code IN (100, 111, 112, 114, 115, 116) THEN 'fatal'
              ELSE 'unhandled' END AS status
  FROM parsed
), arrays AS (
  SELECT page_id, area_id, fetched_at, json_extract(obj, '$.photos.photo[*]') AS arr
  FROM routed WHERE status = 'ok' AND json_type(obj, '$.photos.photo') = 'ARRAY'
), raw_items AS (
  SELECT page_id, area_id, fetched_at, CAST(i - 1 AS INTEGER) AS pos, arr[i] AS item
  FROM arrays, range(1, len(arr) + 1) r(i)
), flat AS (
  SELECT page_id, area_id, fetched_at, pos, item,
         json_extract_string(item, '$.id') AS id,
         json_extract_string(item, '$.owner') AS owner,
         json_extract_string(item, '$.tags') AS tags,
         json_extract_string(item, '$.datetaken') AS datetaken,
         json_extract_string(item, '$.latitude') AS latitude,
         json_extract_string(item, '$.longitude') AS longitude,
         json_extract_string(item, '$.context') AS context,
         json_exists(item, '$.tags') AS has_tags
  FROM raw_items
), cursors AS (
  SELECT a.area_id,
         COALESCE(c.stored, {_TIME_SQL.format("regexp_replace(a.default_min_taken, '^\\s+|\\s+$', '', 'g')")}) AS cursor_time,
         CASE WHEN c.stored IS NOT NULL THEN 'stored' ELSE 'default' END AS source
  FROM search_areas a LEFT JOIN (
    SELECT area_id, {_TIME_SQL.format("regexp_replace(min_taken_date, '^\\s+|\\s+$', '', 'g')")} AS stored
    FROM ingest_cursors
  ) c USING (area_id)
), items AS (
  SELECT f.page_id, f.area_id, f.fetched_at, f.pos, f.id AS photo_id, f.owner,
         CASE WHEN f.has_tags THEN f.tags ELSE '' END AS tags,
         a.lat, a.lon, f.datetaken AS date_taken,
         TRY_CAST(f.latitude AS DOUBLE) AS photo_lat, TRY_CAST(f.longitude AS DOUBLE) AS photo_lon,
         TRY_CAST(f.context AS INTEGER) AS geo_context,
         CAST(a.lat AS DOUBLE) AS centre_lat, CAST(a.lon AS DOUBLE) AS centre_lon, a.radius_km,
         a.geo_context AS area_context, c.cursor_time,
         {_TIME_SQL.format("f.datetaken")} AS taken_time
  FROM flat f LEFT JOIN search_areas a USING (area_id) LEFT JOIN cursors c USING (area_id)
  WHERE f.id IS NOT NULL AND f.owner IS NOT NULL
), judged AS (
  SELECT *,
         2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(centre_lat - photo_lat) / 2), 2)
           + cos(radians(photo_lat)) * cos(radians(centre_lat))
           * pow(sin(radians(centre_lon - photo_lon) / 2), 2)))) AS distance_km
  FROM items
), returned AS (
  SELECT * FROM judged
  WHERE taken_time >= cursor_time AND distance_km <= radius_km
    AND (area_context = 0 OR geo_context = area_context)
), winners AS (
  SELECT * FROM returned WHERE photo_id NOT IN (SELECT photo_id FROM seen_photos)
  QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY page_id, pos) = 1
), next_cursors AS (
  SELECT c.area_id, c.cursor_time, greatest(c.cursor_time, coalesce(r.newest, c.cursor_time)) AS next_time
  FROM cursors c LEFT JOIN (SELECT area_id, max(taken_time) AS newest FROM returned GROUP BY area_id) r
  USING (area_id)
)"""


def _with_pages(select: str) -> str:
    return f"WITH {PAGES_CTE_SQL}\n{select}"


PARSED_PAGES_SQL = """
WITH checked AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS valid_json FROM search_pages
), objects AS (
  SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS obj FROM checked
)
SELECT page_id, area_id, fetched_at, obj IS NOT NULL AS parsed,
       json_extract_string(obj, '$.stat') AS stat,
       CASE WHEN json_type(obj, '$.code') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(obj, '$.code') AS INTEGER) END AS code,
       CASE WHEN json_type(obj, '$.photos.photo') = 'ARRAY'
            THEN CAST(json_array_length(obj, '$.photos.photo') AS INTEGER) END AS n_items
FROM objects"""

ROUTED_PAGES_SQL = _with_pages("SELECT page_id, area_id, code, status FROM routed")

FLAT_ITEMS_SQL = _with_pages(
    "SELECT page_id, area_id, pos, id, owner, tags, datetaken, latitude, longitude, context, has_tags FROM flat"
)

NORMALIZED_ITEMS_SQL = _with_pages(
    "SELECT page_id, pos, photo_id, owner, tags, lat, lon, date_taken, photo_lat, photo_lon, geo_context FROM items"
)

REJECTED_ITEM_KEYS_SQL = _with_pages("""
SELECT page_id, pos,
       CASE WHEN id IS NULL AND owner IS NULL THEN 'no id, no owner'
            WHEN id IS NULL THEN 'no id' ELSE 'no owner' END AS reason
FROM flat WHERE id IS NULL OR owner IS NULL""")

EFFECTIVE_CURSORS_SQL = _with_pages("SELECT area_id, cursor_time, source FROM cursors")

TAKEN_SINCE_SQL = _with_pages(
    "SELECT page_id, pos, photo_id, taken_time FROM items WHERE taken_time >= cursor_time"
)

WITHIN_RADIUS_SQL = _with_pages(
    "SELECT page_id, pos, photo_id, distance_km FROM judged WHERE distance_km <= radius_km"
)

ALL_AREA_MATCHES_SQL = _with_pages("""
SELECT i.photo_id, a.area_id,
       min(2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(CAST(a.lat AS DOUBLE) - i.photo_lat) / 2), 2)
         + cos(radians(i.photo_lat)) * cos(radians(CAST(a.lat AS DOUBLE)))
         * pow(sin(radians(CAST(a.lon AS DOUBLE) - i.photo_lon) / 2), 2))))) AS distance_km
FROM items i, search_areas a
WHERE i.photo_lat IS NOT NULL AND i.photo_lon IS NOT NULL
  AND 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(CAST(a.lat AS DOUBLE) - i.photo_lat) / 2), 2)
         + cos(radians(i.photo_lat)) * cos(radians(CAST(a.lat AS DOUBLE)))
         * pow(sin(radians(CAST(a.lon AS DOUBLE) - i.photo_lon) / 2), 2)))) <= a.radius_km
GROUP BY i.photo_id, a.area_id""")

CONTEXT_MATCH_SQL = _with_pages(
    "SELECT page_id, pos, photo_id, geo_context FROM items WHERE area_context = 0 OR geo_context = area_context"
)

FIRST_ARRIVALS_SQL = _with_pages("""
SELECT photo_id, page_id, pos, owner, tags, date_taken FROM items
QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY page_id, pos) = 1""")

UNSEEN_ITEMS_SQL = _with_pages(
    "SELECT page_id, pos, photo_id FROM items WHERE photo_id NOT IN (SELECT photo_id FROM seen_photos)"
)

NEXT_CURSOR_SQL = _with_pages("""
SELECT area_id, strftime(next_time, '%Y-%m-%d %H:%M:%S') AS next_cursor, next_time > cursor_time AS advanced
FROM next_cursors""")

NEW_ITEMS_PER_PAGE_SQL = _with_pages("""
SELECT r.page_id, r.area_id, CAST(count(w.photo_id) AS BIGINT) AS new_photos
FROM routed r LEFT JOIN winners w USING (page_id) WHERE r.status = 'ok'
GROUP BY r.page_id, r.area_id""")

NEW_PHOTO_EVENTS_SQL = _with_pages("SELECT photo_id, owner, tags, lat, lon, date_taken FROM winners")

MERGED_SEEN_IDS_SQL = _with_pages("""
SELECT photo_id, area_id, seen_at FROM (
  SELECT photo_id, area_id, seen_at FROM seen_photos
  UNION ALL SELECT photo_id, area_id, fetched_at FROM winners
) QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY seen_at, area_id) = 1""")

PUBLISHED_IDS_SQL = _with_pages("SELECT photo_id FROM winners")

INGEST_SUMMARY_SQL = _with_pages("""
SELECT a.area_id,
       CAST(coalesce(s.pages, 0) AS BIGINT) AS pages, CAST(coalesce(s.ok, 0) AS BIGINT) AS ok,
       CAST(coalesce(s.retryable, 0) AS BIGINT) AS retryable, CAST(coalesce(s.fatal, 0) AS BIGINT) AS fatal,
       CAST(coalesce(s.unhandled, 0) AS BIGINT) AS unhandled, CAST(coalesce(s.malformed, 0) AS BIGINT) AS malformed,
       CAST(coalesce(w.n, 0) AS BIGINT) AS new_photos,
       strftime(n.cursor_time, '%Y-%m-%d %H:%M:%S') AS old_cursor,
       strftime(n.next_time, '%Y-%m-%d %H:%M:%S') AS new_cursor
FROM search_areas a
LEFT JOIN (SELECT area_id, count(*) AS pages, count(*) FILTER (status = 'ok') AS ok,
                  count(*) FILTER (status = 'retryable') AS retryable, count(*) FILTER (status = 'fatal') AS fatal,
                  count(*) FILTER (status = 'unhandled') AS unhandled, count(*) FILTER (status = 'malformed') AS malformed
           FROM routed GROUP BY area_id) s USING (area_id)
LEFT JOIN (SELECT area_id, count(*) AS n FROM winners GROUP BY area_id) w USING (area_id)
LEFT JOIN next_cursors n USING (area_id)""")

POLL_ROUNDS_SQL = _with_pages("""
, near AS (
  SELECT * FROM judged WHERE distance_km <= radius_km AND (area_context = 0 OR geo_context = area_context)
), page_newest AS (
  SELECT r.page_id, r.area_id, max(n.taken_time) AS newest
  FROM routed r LEFT JOIN near n USING (page_id) WHERE r.status = 'ok' GROUP BY r.page_id, r.area_id
), rounds AS (
  SELECT p.*, c.cursor_time,
         greatest(c.cursor_time, coalesce(max(p.newest) OVER (PARTITION BY p.area_id ORDER BY p.page_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), c.cursor_time)) AS in_force,
         greatest(c.cursor_time, coalesce(max(p.newest) OVER (PARTITION BY p.area_id ORDER BY p.page_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), c.cursor_time)) AS after
  FROM page_newest p LEFT JOIN cursors c USING (area_id)
), taken AS (
  SELECT n.* FROM near n JOIN rounds r USING (page_id)
  WHERE n.taken_time >= r.in_force AND n.photo_id NOT IN (SELECT photo_id FROM seen_photos)
  QUALIFY row_number() OVER (PARTITION BY n.photo_id ORDER BY n.page_id, n.pos) = 1
)
SELECT c.area_id, CAST(coalesce(r.rounds, 0) AS BIGINT) AS rounds, CAST(coalesce(t.n, 0) AS BIGINT) AS new_photos,
       strftime(coalesce(r.final, c.cursor_time), '%Y-%m-%d %H:%M:%S') AS final_cursor
FROM cursors c
LEFT JOIN (SELECT area_id, count(*) AS rounds, max(after) AS final FROM rounds GROUP BY area_id) r USING (area_id)
LEFT JOIN (SELECT area_id, count(*) AS n FROM taken GROUP BY area_id) t USING (area_id)""").replace(
    ")\n\n, near AS", "), near AS"
)

PAGES_TO_TOP_TAGS_SQL = _with_pages("""
, tokens AS (
  SELECT lat, lon, unnest(string_split(tags, ' ')) AS tag, CAST(epoch(taken_time) AS BIGINT) AS t
  FROM winners WHERE taken_time IS NOT NULL AND tags IS NOT NULL
), counts AS (
  SELECT t - ((t % 5) + 5) % 5 - 5 * i AS ws, lat, lon, tag, CAST(count(*) AS BIGINT) AS tag_count
  FROM tokens, range(12) r(i) GROUP BY ALL
)
SELECT strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start, lat, lon, tag, tag_count
FROM counts
QUALIFY row_number() OVER (PARTITION BY ws, lat, lon ORDER BY tag_count DESC, tag) <= 5""")
