"""Ingest runs build on each other; odd payloads and reports survive strictly."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tagpulse.functions import parse_event, taken_time
from tagpulse.operators.messages import parse_events
from tagpulse.plans import ingest, messages
from tagpulse.sources.tables import SCHEMAS, read_version


def land(spark, folder: str, photos: dict[str, str]) -> str:
    """A folder with one area and one search answer, made up for the test."""
    items = [{"id": i, "owner": "o", "tags": "a b", "datetaken": taken, "latitude": "1", "longitude": "1", "context": 0} for i, taken in photos.items()]
    body = json.dumps({"photos": {"photo": items}, "stat": "ok"})
    spark.createDataFrame([(1, 1, body)], "page_id BIGINT, area_id BIGINT, body STRING").select(
        "page_id", "area_id", F.current_timestamp().alias("fetched_at"), "body"
    ).write.parquet(f"{folder}/search_pages.parquet")
    areas = [(1, "here", "1", "1", 10.0, 0, "2024-01-01 00:00:00")]
    spark.createDataFrame(areas, SCHEMAS["search_areas"]).write.parquet(f"{folder}/search_areas.parquet")
    return folder


def test_runs_remember_ids_and_never_move_the_cursor_back(spark, scratch):
    state, published = f"{scratch}/state", []
    runs = [{"A": "2024-01-05 00:00:00"}, {"B": "2024-01-02 00:00:00"}, {"A": "2024-01-05 00:00:00", "C": "2024-01-06 00:00:00"}]
    cursors = []
    for n, photos in enumerate(runs):
        new = ingest.ingest_search_pages(spark, land(spark, f"{scratch}/run{n}", photos), state)
        published.append(sorted(r["photo_id"] for r in new.collect()))
        cursors.append(read_version(spark, f"{state}/cursors", "ingest_cursors").first()["min_taken_date"])
    assert published == [["A"], [], ["C"]]
    assert sorted(r["photo_id"] for r in ingest.seen_table(spark, state).read().collect()) == ["A", "C"]
    assert cursors == sorted(cursors)


def test_a_job_opens_only_the_tables_it_needs(spark, scratch):
    folder = land(spark, f"{scratch}/one", {"A": "2024-01-05 00:00:00"})
    assert ingest.parse_search_pages(spark, folder).first()["parsed"]


GOOD = '{"photo_id": "1", "date_taken": "2024-01-01 00:00:00"}'


@pytest.mark.parametrize("text", [GOOD + " x", GOOD + GOOD, GOOD.replace('"', "'"), '{"photo_id": NaN}', GOOD[:-3], "[" + GOOD + "]", "", "5", None])
def test_malformed_payloads_give_no_fields_and_are_set_aside(spark, scratch, text):
    row = spark.createDataFrame([(text,)], "text STRING")
    assert row.select(parse_event("text")["photo_id"]).first()[0] is None
    topic = row.select(F.lit(0).alias("msg_partition"), F.lit(0).cast("long").alias("msg_offset"), F.current_timestamp().alias("msg_time"), F.lit(None).cast("binary").alias("msg_key"), F.col("text").cast("binary").alias("payload"))
    topic.write.parquet(f"{scratch}/photo_messages.parquet")
    assert messages.quarantine_bad_messages(spark, scratch).first()["reason"] == "unparsable"


def test_a_repeated_key_is_still_an_event(spark):
    row = spark.createDataFrame([('{"photo_id": "1", "photo_id": "2"}',)], "text STRING")
    assert row.select(parse_event("text")["photo_id"]).first()[0] is not None


def test_a_repeated_key_is_still_an_answer(spark, scratch):
    folder = land(spark, f"{scratch}/plain", {"A": "2024-01-05 00:00:00"})
    pages = spark.read.parquet(f"{folder}/search_pages.parquet")
    pages.withColumn("body", F.replace("body", F.lit('"stat": "ok"'), F.lit('"stat": "fail", "stat": "ok"'))).write.parquet(f"{scratch}/odd/search_pages.parquet")
    row = ingest.parse_search_pages(spark, f"{scratch}/odd").first()
    assert row["parsed"] and row["stat"] == "ok" and row["n_items"] == 1


@pytest.mark.parametrize("json,text", [("52.5200", "52.52"), ("0.00001", "0.00001"), ("12345678.5", "12345678.5"), ("-1.5e-7", "-0.00000015"), ("7", "7"), ("1e30", "1" + "0" * 30), ('"1.0E-5"', "1.0E-5"), ("true", "true"), ("null", None)])
def test_numbers_read_as_plain_decimals(spark, json, text):
    row = spark.createDataFrame([(f'{{"photo_id": {json}, "tags": "E"}}',)], "text STRING")
    for filters_follow in (False, True):
        event = parse_events(row.select(F.col("text").cast("binary").alias("payload")), (), filters_follow).first()
        assert (event["photo_id"], event["tags"]) == (text, "E")


def test_only_the_plain_pattern_is_a_time(spark):
    rows = spark.createDataFrame([("+12024-01-01 00:00:00",), ("2024-01-01 00:00:00",)], "text STRING")
    assert [r[0] is None for r in rows.select(taken_time("text")).collect()] == [True, False]


def test_only_plain_numbers_are_coordinates(spark, scratch):
    folder = land(spark, scratch, {"A": "2024-01-05 00:00:00"})
    pages = spark.read.parquet(f"{folder}/search_pages.parquet")
    odd = pages.withColumn("body", F.replace(F.replace("body", F.lit('"latitude": "1"'), F.lit('"latitude": "37.7d"')), F.lit('"longitude": "1"'), F.lit('"longitude": "NaN"')))
    odd.write.parquet(f"{scratch}/odd/search_pages.parquet")
    spark.read.parquet(f"{folder}/search_areas.parquet").write.parquet(f"{scratch}/odd/search_areas.parquet")
    row = ingest.normalize_page_items(spark, f"{scratch}/odd").first()
    assert row["photo_lat"] is None and row["photo_lon"] is None
