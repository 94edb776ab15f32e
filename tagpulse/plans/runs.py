"""Successive ingest runs: each takes an hour of landed search answers and starts
from the seen ids and cursors that the earlier ones saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import EVENT_FIELDS, time_text
from tagpulse.operators import ingest as ing
from tagpulse.operators import pages as pg
from tagpulse.plans.ingest import save_seen, seen_table
from tagpulse.session import path_exists, pin_settings, run_dir
from tagpulse.sources.tables import SCHEMAS, read_table, read_version, version_labels, write_version

RUN = "run_hour"
_HOUR_NAME = "yyyy-MM-dd-HH"
_EVENTS = "photo_id STRING, owner STRING, tags STRING, lat STRING, lon STRING, date_taken STRING, area_id BIGINT, fetched_at TIMESTAMP"


def run_hour(items: DataFrame, areas: DataFrame, state_dir: str, hour: str) -> None:
    """One run over ``items`` (see ``normalize_items``), saved as ``hour``.

    Saves the new events, then their ids, then the cursors. A run that broke off is
    simply run again: it keeps events that it saved in full and repeats the other steps,
    which add nothing the second time. So does a repeated run.
    """
    spark = items.sparkSession
    saved = read_version(spark, f"{state_dir}/cursors", "ingest_cursors")
    cursors = ing.effective_cursors(areas, saved if saved is not None else spark.createDataFrame([], SCHEMAS["ingest_cursors"]))
    items = ing.with_cursor(items, cursors)
    events = f"{state_dir}/events/{RUN}={hour}"
    if not path_exists(spark, f"{events}/_SUCCESS"):
        seen = seen_table(spark, state_dir).read()
        new = ing.first_arrival(ing.unseen(ing.returned_items(items), seen) if seen is not None else ing.returned_items(items))
        new.select(*EVENT_FIELDS, "area_id", "fetched_at").write.mode("overwrite").parquet(events)
    published = spark.read.schema(_EVENTS).parquet(events)
    save_seen(spark, state_dir, published.select("photo_id", "area_id", F.col("fetched_at").alias("seen_at")))
    following = ing.next_cursors(cursors, ing.returned_items(items))
    cursor_rows = following.select("area_id", time_text("next_time").alias("min_taken_date"), F.current_timestamp().alias("saved_at"))
    write_version(cursor_rows, f"{state_dir}/cursors", label=hour)


def ingest_successive_runs(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """All events of a series of runs, one for each UTC hour in which answers landed.

    The first run starts without any seen ids and at the areas' default cursors. Calling
    again with the same ``state_dir`` goes on after the last hour whose run was completed;
    answers that land for an hour after its run are left to a run of their own. Answers are
    parsed once for all pending hours; failed ones are set aside with their retry class.
    """
    pin_settings(spark)
    state = state_dir or run_dir(spark, "ingest_runs")
    pages, areas = read_table(spark, tables_dir, "search_pages"), read_table(spark, tables_dir, "search_areas")
    hour = F.date_format("fetched_at", _HOUR_NAME)
    done = max(version_labels(spark, f"{state}/cursors"), default="")
    pending = sorted(row[0] for row in pages.select(hour).distinct().where(hour > done).collect())
    if pending:
        routed = pg.route_pages(pages.where(hour > done)).withColumn(RUN, hour).checkpoint(eager=True)
        failed = routed.where(F.col("status") != "ok").select("page_id", "area_id", "fetched_at", "code", "status", RUN)
        failed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(f"{state}/failed_pages")
        landed = run_dir(spark, "landed_items")
        pg.normalize_items(pg.flatten_items(routed), areas).withColumn(RUN, hour).write.partitionBy(RUN).parquet(landed)
        items = spark.read.option("basePath", landed).parquet(landed)
        for name in pending:
            run_hour(items.where(F.col(RUN) == name).drop(RUN), areas, state, name)
    events = spark.read.schema(f"{_EVENTS}, {RUN} STRING").parquet(f"{state}/events")
    return events.select(F.to_timestamp(RUN, _HOUR_NAME).alias(RUN), *EVENT_FIELDS)
