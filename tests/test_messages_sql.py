"""Topic jobs against their DuckDB SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from tagpulse.plans import messages as m
from tests.conftest import assert_same_rows, data_dir, duck_over

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (m.parse_photo_events, m.PARSED_EVENTS_SQL),
    (m.parse_taken_time, m.TAKEN_TIMES_SQL),
    (m.explode_photo_tags, m.TAG_TOKENS_SQL),
    (m.sliding_window_assign, m.WINDOW_ASSIGNMENT_SQL),
    (m.window_tag_counts, m.SLIDING_TAG_COUNTS_SQL),
    (m.tumbling_tag_counts, m.TUMBLING_TAG_COUNTS_SQL),
    (m.ten_minute_tag_counts, m.TEN_MINUTE_TAG_COUNTS_SQL),
    (m.nonempty_tag_counts, m.NONEMPTY_TAG_COUNTS_SQL),
    (m.top_tags_from_messages, m.TOP_TAGS_FROM_MESSAGES_SQL),
    (m.backfill_window_counts, m.BACKFILL_COUNTS_SQL),
    (m.quarantine_bad_messages, m.QUARANTINED_MESSAGES_SQL),
    (m.seen_ids_from_published, m.SEEN_IDS_FROM_TOPIC_SQL),
    (m.taken_time_order, m.TAKEN_TIME_ORDER_SQL),
    (m.rising_tags, m.RISING_TAGS_SQL),
    (m.top_tags_by_owners, m.TOP_TAGS_BY_OWNERS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    tables = data_dir(folder)
    assert_same_rows(job(spark, tables), duck_over(tables), sql)
