"""Window counts made from the ends of the spans in which pane counts apply."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import windows as w

# Made-up tokens (second, tag); 3600 s is where the next block of windows begins.
TOKENS = [(3, "a"), (4, "a"), (61, "a"), (3590, "a"), (3597, "b"), (3597, ""), (3599, "a"), (3600, "a"), (3655, "b"), (9000, "a"), (-7, "a"), (None, "a")]


@pytest.fixture
def tokens(spark):
    rows = spark.createDataFrame(TOKENS, "second LONG, tag STRING")
    return rows.select(F.timestamp_seconds("second").alias("event_time"), "tag")


def expected() -> Counter:
    return Counter((second // 5 * 5 - 5 * i, tag) for second, tag in TOKENS if second is not None for i in range(12))


def test_runs_need_two_or_three_rows_for_a_pane_count(tokens):
    panes = w.pane_counts(tokens, "event_time", 5, ("tag",))
    runs = w.window_runs(w.pane_spans(panes, 12), ("tag",), ("_n",), 12).collect()
    found = {(start * 5, r["tag"]): r["_n"] for r in runs if r["_n"] for start in range(r["_start"], r["_end"])}
    assert found == expected() and len(runs) <= 3 * panes.count()


def test_owners_are_counted_without_a_row_per_window(spark, scratch):
    from tagpulse.plans.messages import top_tags_by_owners
    from tests.streams import event, write_batches

    # Made-up photos; the same owner posts again within a window.
    write_batches(scratch, [[event(str(i), f"2024-01-01 00:00:{s:02d}", "a") for i, s in enumerate((1, 2, 20, 59))]])
    top = top_tags_by_owners(spark, scratch)
    assert "distinct" not in top._jdf.queryExecution().optimizedPlan().toString()
    assert {r["owners"] for r in top.collect()} == {1} and top.count() == 23


def test_only_windows_that_rise_are_made(tokens):
    rows = w.rising_counts(tokens, keys=("tag",)).select(F.unix_seconds("window.start"), "tag", "tag_count", "rise").collect()
    counts = expected()
    assert {tuple(r) for r in rows} == {(at, tag, n, n - counts[at - 5, tag]) for (at, tag), n in counts.items() if n > counts[at - 5, tag]}


def test_counts_without_the_empty_tag_shuffle_no_row_per_window(tokens):
    counts = w.count_tags(tokens.where("tag <> ''"), keys=("tag",))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("sequence(") < plan.index("Repartition")  # windows come after the last shuffle
    rows = counts.select(F.unix_seconds("window.start").alias("at"), "tag", "tag_count").collect()
    assert {(r["at"], r["tag"]): r["tag_count"] for r in rows} == {k: n for k, n in expected().items() if k[1]}


def test_a_large_topic_gets_more_tasks(spark, scratch, monkeypatch):
    from tagpulse import session
    from tagpulse.plans import messages
    from tests.streams import event, write_batches

    write_batches(scratch, [[event(str(i), "2024-01-01 00:00:01", "a") for i in range(3)]])  # made-up photos
    before, tasks = spark.conf.getAll, session.shuffle_tasks(spark)
    assert messages.window_tag_counts(spark, scratch).rdd.getNumPartitions() == tasks and spark.conf.getAll == before
    monkeypatch.setattr(session, "BYTES_PER_TASK", 100)
    try:
        counts = messages.window_tag_counts(spark, scratch)
        assert counts.rdd.getNumPartitions() > tasks
        assert spark.conf.get(session._MERGED) == "100"  # nor does Spark merge them into larger ones
        assert [r["tag_count"] for r in counts.collect()] == [3] * 12
    finally:
        spark.conf.unset(session._READERS)
        spark.conf.unset(session._SHUFFLERS)
        spark.conf.unset(session._MERGED)


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """A session whose shuffles have more partitions than a topic of a few kilobytes needs tasks."""
    from tagpulse import session

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(session, "BYTES_PER_TASK", 1000)
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    yield session
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    for name in (session._READERS, session._SHUFFLERS, session._MERGED):
        spark.conf.unset(name)


def test_a_large_topic_gets_more_readers_however_many_partitions_a_shuffle_has(spark, scratch, many_partitions):
    from tagpulse.plans import messages
    from tests.streams import event, write_batches

    write_batches(scratch, [[event(str(i), "2024-01-01 00:00:01", "a ")] for i in range(12)])  # made-up photos
    counts = messages.nonempty_tag_counts(spark, scratch)
    assert messages.decode_messages(spark, scratch).rdd.getNumPartitions() == 12  # each file has a task
    assert [(r["tag"], r["tag_count"]) for r in counts.collect()] == [("a", 12)] * 12


def test_a_large_backfill_keeps_merged_partitions_small(spark, scratch, many_partitions):
    from tagpulse.plans import messages
    from tests.streams import event, write_batches

    write_batches(scratch, [[event(str(i % 6), "2024-01-01 00:00:01", "a")] for i in range(12)])  # made-up photos, each sent twice
    counts = messages.backfill_window_counts(spark, scratch, f"{scratch}/counts")
    assert spark.conf.get(many_partitions._MERGED, None) == "1000"
    assert [r["tag_count"] for r in counts.collect()] == [6] * 12
