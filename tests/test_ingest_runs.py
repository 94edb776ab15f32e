"""Successive ingest runs against the single-run SQL hour by hour, and the bucketed state they save."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tagpulse.operators.ingest import earliest_seen
from tagpulse.plans import ingest, runs
from tagpulse.sources.buckets import BucketTable
from tagpulse.sources.tables import SCHEMAS, read_version
from tests.conftest import data_dir, duck_over

HOUR = "strftime(fetched_at, '%Y-%m-%d %H')"


def expected_runs(folder: str) -> tuple[list[tuple], dict[int, str]]:
    """Every hour's events, and the last cursors, from the SQL of one run and saved tables."""
    con = duck_over(folder)
    con.execute("CREATE TABLE landed AS SELECT * FROM search_pages; DROP VIEW search_pages; DROP VIEW seen_photos; DROP VIEW ingest_cursors")
    con.execute("CREATE TABLE seen_photos (photo_id VARCHAR, area_id BIGINT, seen_at TIMESTAMP)")
    con.execute("CREATE TABLE ingest_cursors (area_id BIGINT, min_taken_date VARCHAR)")
    events = []
    for (hour,) in con.sql(f"SELECT DISTINCT {HOUR} FROM landed ORDER BY 1").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW search_pages AS SELECT * FROM landed WHERE {HOUR} = '{hour}'")
        new = con.sql(ingest.NEW_PHOTO_EVENTS_SQL).fetchall()
        cursors = con.sql(ingest.NEXT_CURSOR_SQL).fetchall()
        con.execute("DELETE FROM ingest_cursors")
        con.executemany("INSERT INTO ingest_cursors VALUES (?, ?)", [row[:2] for row in cursors])
        if new:
            con.executemany("INSERT INTO seen_photos VALUES (?, NULL, NULL)", [row[:1] for row in new])
        events += [(hour, *row) for row in new]
    return events, dict(con.sql("SELECT * FROM ingest_cursors").fetchall())


def rows_of(events) -> list[tuple]:
    return [(r["run_hour"].strftime("%Y-%m-%d %H"), *r[1:]) for r in events.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_build_on_each_other(spark, scratch, folder):
    events, cursors = expected_runs(data_dir(folder))
    got = rows_of(runs.ingest_successive_runs(spark, data_dir(folder), scratch))
    assert sorted(got, key=str) == sorted(events, key=str) and events
    saved = read_version(spark, f"{scratch}/cursors", "ingest_cursors").collect()
    assert {r["area_id"]: r["min_taken_date"] for r in saved} == cursors
    assert len({row[1] for row in got}) == len(got)


@pytest.mark.parametrize("step", ["save_seen", "write_version"])
def test_a_run_that_breaks_off_is_taken_up_again(spark, scratch, monkeypatch, step):
    tables = data_dir("sf0.01")
    whole = rows_of(runs.ingest_successive_runs(spark, tables, f"{scratch}/whole"))
    real, calls = getattr(runs, step), []

    def breaks(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return real(*args, **kwargs)

    monkeypatch.setattr(runs, step, breaks)
    with pytest.raises(KeyboardInterrupt):
        runs.ingest_successive_runs(spark, tables, f"{scratch}/broken")
    monkeypatch.undo()
    resumed = rows_of(runs.ingest_successive_runs(spark, tables, f"{scratch}/broken"))
    assert sorted(resumed, key=str) == sorted(whole, key=str)


def test_repeating_the_last_run_adds_nothing(spark, scratch):
    tables = data_dir("sf0.01")
    before = rows_of(runs.ingest_successive_runs(spark, tables, scratch))
    pages = spark.read.parquet(f"{tables}/search_pages.parquet")
    last = max(row[0] for row in before)
    again = ingest.Inputs(spark, tables, scratch)
    again.pages = pages.where(F.date_format("fetched_at", "yyyy-MM-dd HH") == last)
    assert ingest.run_ingest(again, scratch).count() == 0
    assert sorted(rows_of(runs.ingest_successive_runs(spark, tables, scratch)), key=str) == sorted(before, key=str)


def test_an_update_leaves_other_buckets_alone(spark, scratch):
    table = BucketTable(spark, scratch, SCHEMAS["seen_photos"], "photo_id", buckets=8)
    assert table.read() is None

    def ids(names, seen_at):
        return spark.createDataFrame([(n, 1) for n in names], "photo_id STRING, area_id BIGINT").withColumn("seen_at", F.to_timestamp(F.lit(seen_at)))

    table.merge(ids([], "2024-01-02 00:00:00"), earliest_seen)
    assert table.read().count() == 0
    table.merge(ids([str(i) for i in range(100)] + [None], "2024-01-02 00:00:00"), earliest_seen)
    before = table.folders()
    files = {b: sorted(os.stat(os.path.join(scratch, f, n)).st_mtime_ns for n in os.listdir(os.path.join(scratch, f))) for b, f in before.items() if b >= 0}
    # Another number of buckets has no effect on a table that exists.
    table = BucketTable(spark, scratch, SCHEMAS["seen_photos"], "photo_id", buckets=3)
    table.merge(ids(["7", "7", "new"], "2024-01-01 00:00:00"), earliest_seen)
    after = table.folders()
    changed = {b for b in after if after[b] != before.get(b)}
    assert 1 <= len(changed) <= 2 and set(after) == set(before) and len(after) == 9
    for b in set(before) - changed - {-1}:
        assert sorted(os.stat(os.path.join(scratch, after[b], n)).st_mtime_ns for n in os.listdir(os.path.join(scratch, after[b]))) == files[b]
    rows = {r["photo_id"]: r["seen_at"].day for r in table.read().collect()}
    assert len(rows) == 102 and rows["7"] == rows["new"] == 1 and rows["8"] == 2
