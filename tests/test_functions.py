"""Hand-checkable cases for the column expressions and small operators."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tagpulse.functions import haversine_km, parse_event, tag_tokens, taken_time, trimmed_taken_time
from tagpulse.operators import pages as pg
from tagpulse.operators.ingest import assign_to_areas
from tagpulse.operators.windows import assign_windows, count_tags


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_tokens_are_raw(spark):
    got = one(spark, [("",), ("a  b",), ("a A a",), (" a ",), (None,)], "t string", tag_tokens("t"))
    assert got == [[""], ["a", "", "b"], ["a", "A", "a"], ["", "a", ""], None]


def test_taken_time_is_strict(spark):
    bad = [
        "junk", "0000-00-00 00:00:00", "2011-02-30 00:00:00", "2011-09-26T09:32:57",
        "2011-1-1 0:0:0", "2024-06-15", " 2024-06-15 18:00:00", "2024-06-15 24:00:00",
    ]
    got = one(spark, [(s,) for s in bad] + [(None,)], "s string", taken_time("s"))
    assert got == [None] * (len(bad) + 1)
    ok = one(spark, [("2011-09-26 09:32:57",)], "s string", taken_time("s"))
    assert ok == [dt.datetime(2011, 9, 26, 9, 32, 57)]


def test_stored_cursor_text_is_trimmed(spark):
    got = one(spark, [(" 2024-06-15 18:41:22\t",), ("2024-6-15 18:30:00",)], "s string", trimmed_taken_time("s"))
    assert got == [dt.datetime(2024, 6, 15, 18, 41, 22), None]


def test_event_json_edge_cases(spark):
    # Made-up payloads for the test, including malformed ones.
    rows = [
        ('{"photo_id": "1", "lat": 52.5200, "Tags": "x", "tags": "\\u00e9 a", "extra": 1}',),
        ('{bad',),
        ("",),
        ('[{"photo_id": "1"}]',),
        (None,),
    ]
    got = one(spark, rows, "v string", parse_event("v"))
    assert (got[0]["photo_id"], got[0]["lat"], got[0]["tags"], got[0]["owner"]) == ("1", "52.52", "é a", None)
    for parsed in got[1:]:
        assert parsed is None or all(v is None for v in parsed)


def test_twelve_windows_per_timed_row(spark):
    df = spark.createDataFrame([(dt.datetime(2011, 9, 26, 9, 32, 57),), (None,)], "event_time timestamp")
    starts = sorted(r["window"]["start"] for r in assign_windows(df).collect())
    assert len(starts) == 12
    assert starts[0] == dt.datetime(2011, 9, 26, 9, 32, 0) and starts[-1] == dt.datetime(2011, 9, 26, 9, 32, 55)


@pytest.mark.parametrize("duration,slide", [("60 seconds", "5 seconds"), ("60 seconds", None), ("10 minutes", "2 minutes")])
def test_pane_counts_equal_spark_windows(spark, duration, slide):
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(seconds=s), "l", "o", t) for s, t in [(0, "a"), (4, "a"), (59, "b"), (61, "a"), (299, "a"), (3600, "")]]
    rows += [(dt.datetime(1969, 12, 31, 23, 59, 58), "l", "o", "old"), (dt.datetime(9999, 12, 31, 23, 59, 59), None, "o", "far")]
    tokens = spark.createDataFrame(rows, "event_time timestamp, lat string, lon string, tag string")
    panes = count_tags(tokens, duration=duration, slide=slide)
    direct = tokens.groupBy(
        (F.window("event_time", duration, slide) if slide else F.window("event_time", duration)).alias("window"),
        "lat", "lon", "tag",
    ).agg(F.count(F.lit(1)).alias("tag_count"))
    assert panes.count() == direct.count() > 0
    assert panes.exceptAll(direct).count() == 0 and direct.exceptAll(panes).count() == 0


def test_haversine_examples(spark):
    df = spark.createDataFrame([(37.8199, -122.4783), (37.8044, -122.2712)], "la double, lo double")
    got = [round(r[0], 3) for r in df.select(haversine_km(F.col("la"), F.col("lo"), F.lit(37.7749), F.lit(-122.4194))).collect()]
    assert got == [7.199, 13.43]


def test_page_classes(spark):
    # Made-up search answers for the test, one per status class.
    bodies = [
        '{"stat":"ok","photos":{"photo":[{"id":"1","owner":"a"},{"id":"2","owner":"b","tags":null}]}}',
        '{"stat":"ok","photos":{"photo":[]}}',
        '{"stat":"ok"}',
        '{"stat":"fail","code":105}',
        '{"stat":"fail","code":100}',
        '{"stat":"fail","code":999}',
        '{"stat":"fail","code":"10"}',
        '{"photos":{"photo":[{"id":"3","owner":"c"}]}}',
        '{"stat":"ok","photos":{"photo":[{"id":"4"',
        '[1, 2]',
    ]
    pages = spark.createDataFrame(
        [(i, 1, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)],
        "page_id bigint, area_id bigint, fetched_at timestamp, body string",
    )
    routed = pg.route_pages(pages)
    status = {r["page_id"]: r["status"] for r in routed.collect()}
    assert [status[i] for i in range(len(bodies))] == [
        "ok", "ok", "ok", "retryable", "fatal", "unhandled", "unhandled", "ok", "malformed", "malformed",
    ]
    items = pg.flatten_items(routed).orderBy("page_id", "pos").collect()
    assert [(r["page_id"], r["pos"], r["id"], r["tags"], r["has_tags"]) for r in items] == [
        (0, 0, "1", None, False), (0, 1, "2", None, True), (7, 0, "3", None, False),
    ]


def brute_force_matches(points, areas):
    out = {}
    for pid, plat, plon in points:
        for aid, alat, alon, r in areas:
            p1, p2 = math.radians(plat), math.radians(alat)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(alon - plon) / 2) ** 2
            d = 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(a)))
            if d <= r:
                out[(pid, aid)] = min(d, out.get((pid, aid), d))
    return out


def test_grid_join_equals_brute_force(spark):
    # Made-up areas: near a pole, across the antimeridian, tiny and huge radii.
    areas = [(1, 89.9, 10.0, 50.0), (2, -0.1, 179.95, 30.0), (3, 37.7749, -122.4194, 10.0), (4, 0.0, 0.0, 2000.0), (5, 10.0, 10.0, 0.001)]
    points = [
        (f"p{i}", lat, lon)
        for i, (lat, lon) in enumerate(
            [(89.95, -170.0), (89.5, 100.0), (-0.2, -179.9), (0.1, 179.7), (37.8199, -122.4783), (37.8044, -122.2712),
             (5.0, 5.0), (17.9, 0.0), (10.0, 10.0), (0.0, 0.0), (-89.99, 0.0), (37.7749, -122.4194)]
        )
    ]
    points.append(("p0", 37.7749, -122.4194))
    area_df = spark.createDataFrame(areas, "area_id bigint, centre_lat double, centre_lon double, radius_km double")
    pts = spark.createDataFrame(points, "photo_id string, photo_lat double, photo_lon double")
    got = {(r["photo_id"], r["area_id"]): r["distance_km"] for r in assign_to_areas(pts, area_df, cell_deg=0.5).collect()}
    want = brute_force_matches(points, areas)
    assert got.keys() == want.keys()
    for key, d in want.items():
        assert got[key] == pytest.approx(d, abs=1e-6)


def test_encoded_events_parse_back(spark):
    from tagpulse.functions import encode_event

    rows = [("1", None, "", "37.7", "-1", "2024-01-01 00:00:00"), ("2", "o", 'q"uote é', None, None, None)]
    df = spark.createDataFrame(rows, "photo_id string, owner string, tags string, lat string, lon string, date_taken string")
    values = [r[0] for r in df.select(encode_event()).collect()]
    assert [tuple(json.loads(v).values()) for v in values] == rows
    assert all(len(json.loads(v)) == 6 for v in values)
