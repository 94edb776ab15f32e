"""Tables that follow the topic, cut into runs in different ways and broken off in between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagpulse.plans import catalogue
from tagpulse.sources import following
from tests.conftest import assert_same_rows, data_dir, duck_over
from tests.streams import event, write_batches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_matches_duckdb_sql_however_the_topic_is_cut(spark, scratch, monkeypatch, folder):
    tables, topic = data_dir(folder), catalogue.read_topic
    con = duck_over(tables)
    assert_same_rows(catalogue.photo_catalogue(spark, tables), con, catalogue.PHOTO_CATALOGUE_SQL)
    half = con.sql("SELECT median(msg_time) FROM photo_messages").fetchall()[0][0]
    with monkeypatch.context() as patch:
        patch.setattr(catalogue, "read_topic", lambda *a, **k: topic(*a, **k).where(F.col("msg_time") < F.lit(half)))
        first = catalogue.photo_catalogue(spark, tables, scratch).count()
    second = catalogue.photo_catalogue(spark, tables, scratch)
    assert 0 < first < second.count()
    assert_same_rows(second, con, catalogue.PHOTO_CATALOGUE_SQL)
    assert_same_rows(catalogue.photo_catalogue(spark, tables, scratch), con, catalogue.PHOTO_CATALOGUE_SQL)


# Made-up photo events for the tests.
BATCHES = [[event("1", "2024-01-01 00:00:02", "a"), event("2", "2024-01-01 00:01:10", "b"), b"{"], [event("1", "2024-01-01 00:00:03", "c")]]


def break_off(*args):
    raise KeyboardInterrupt


@pytest.mark.parametrize("table_saved", [False, True])
def test_a_run_that_breaks_off_is_resumed_without_counting_twice(spark, scratch, monkeypatch, table_saved):
    """More messages come before the run is taken up again; they belong to the next one."""
    write_batches(scratch, BATCHES[:1])
    merge = following.BucketTable.merge

    def merge_then_break(*args):
        if table_saved:
            merge(*args)
        break_off()

    monkeypatch.setattr(following.BucketTable, "merge", merge_then_break)
    with pytest.raises(KeyboardInterrupt):
        catalogue.photo_catalogue(spark, scratch, f"{scratch}/state")
    monkeypatch.undo()
    write_batches(scratch, BATCHES[1:], first=1)
    resumed = catalogue.photo_catalogue(spark, scratch, f"{scratch}/state")
    assert {r["photo_id"]: r["messages"] for r in resumed.collect()} == {"1": 1, "2": 1}
    caught_up = catalogue.photo_catalogue(spark, scratch, f"{scratch}/state")
    assert {r["photo_id"]: (r["messages"], r["tags"]) for r in caught_up.collect()} == {"1": (2, "c"), "2": (1, "b")}
