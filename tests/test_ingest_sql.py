"""Ingest jobs against their DuckDB SQL, on clean and odd tables."""

from __future__ import annotations

import json

import pytest

from tagpulse.plans import ingest as i
from tests.conftest import assert_same_rows, data_dir, duck_over

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (i.parse_search_pages, i.PARSED_PAGES_SQL),
    (i.route_pages, i.ROUTED_PAGES_SQL),
    (i.flatten_page_items, i.FLAT_ITEMS_SQL),
    (i.normalize_page_items, i.NORMALIZED_ITEMS_SQL),
    (i.effective_cursors, i.EFFECTIVE_CURSORS_SQL),
    (i.taken_since_cursor, i.TAKEN_SINCE_SQL),
    (i.within_area_radius, i.WITHIN_RADIUS_SQL),
    (i.assign_photos_to_areas, i.ALL_AREA_MATCHES_SQL),
    (i.geo_context_match, i.CONTEXT_MATCH_SQL),
    (i.first_arrival_per_photo, i.FIRST_ARRIVALS_SQL),
    (i.unseen_photo_items, i.UNSEEN_ITEMS_SQL),
    (i.next_cursor, i.NEXT_CURSOR_SQL),
    (i.new_items_per_page, i.NEW_ITEMS_PER_PAGE_SQL),
    (i.ingest_search_pages, i.NEW_PHOTO_EVENTS_SQL),
    (i.merge_seen_ids, i.MERGED_SEEN_IDS_SQL),
    (i.ingest_run_summary, i.INGEST_SUMMARY_SQL),
    (i.ingest_poll_rounds, i.POLL_ROUNDS_SQL),
    (i.pages_to_top_tags, i.PAGES_TO_TOP_TAGS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    tables = data_dir(folder)
    assert_same_rows(job(spark, tables), duck_over(tables), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejected_items_keep_their_json(spark, folder):
    tables = data_dir(folder)
    got = i.reject_bad_items(spark, tables)
    assert_same_rows(got.select("page_id", "pos", "reason"), duck_over(tables), i.REJECTED_ITEM_KEYS_SQL)
    con = duck_over(tables)
    want = dict(
        ((p, q), json.loads(t))
        for p, q, t in con.sql(
            f"WITH {i.PAGES_CTE_SQL} SELECT page_id, pos, CAST(item AS VARCHAR) FROM flat "
            "WHERE id IS NULL OR owner IS NULL"
        ).fetchall()
    )
    for row in got.collect():
        assert json.loads(row["item"]) == want[(row["page_id"], row["pos"])]


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_messages_parse_back_to_events(spark, folder):
    tables = data_dir(folder)
    got = i.publish_events(spark, tables)
    assert_same_rows(got.select("photo_id"), duck_over(tables), i.PUBLISHED_IDS_SQL)
    events = {r["photo_id"]: r.asDict() for r in i.ingest_search_pages(spark, tables).collect()}
    for row in got.collect():
        assert json.loads(row["value"]) == events[row["photo_id"]]
