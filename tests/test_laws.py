"""Laws the jobs promise: subsets, idempotence, monotone cursors, numbering."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tagpulse.operators.bloom import build_bloom, might_contain
from tagpulse.operators.ingest import merge_seen
from tagpulse.operators.ordering import number_rows
from tagpulse.plans import ingest as i
from tagpulse.plans import messages as m
from tests.conftest import data_dir


def test_bloom_never_passes_a_member_and_rarely_drops_others(spark):
    members = spark.range(0, 20000).select(F.concat(F.lit("m"), F.col("id").cast("string")).alias("photo_id"))
    others = spark.range(0, 50000).select(F.concat(F.lit("x"), F.col("id").cast("string")).alias("photo_id"))
    bloom, shape = build_bloom(members, "photo_id", 0.001)
    judged_members = might_contain(members, "photo_id", bloom, shape)
    assert judged_members.where(~F.col("maybe_seen")).count() == 0
    false_hits = might_contain(others, "photo_id", bloom, shape).where("maybe_seen").count()
    assert false_hits <= max(3, 0.002 * 50000)


def test_bloom_items_are_a_subset_of_exact_unseen(spark):
    tables = data_dir("sf0.01")
    exact = i.unseen_photo_items(spark, tables)
    approx = i.bloom_unseen_items(spark, tables)
    assert approx.exceptAll(exact).count() == 0
    dropped = exact.exceptAll(approx).select("photo_id").distinct().count()
    assert dropped <= max(3, 0.002 * exact.select("photo_id").distinct().count())


def test_merge_seen_is_idempotent(spark):
    tables = data_dir("odd")
    merged = i.merge_seen_ids(spark, tables)
    again = merge_seen(merged, merged)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    assert merged.groupBy("photo_id").count().where("count > 1").count() == 0


def test_cursor_never_moves_back(spark):
    tables = data_dir("odd")
    old = {r["area_id"]: r["cursor_time"] for r in i.effective_cursors(spark, tables).collect()}
    for row in i.next_cursor(spark, tables).collect():
        assert row["next_cursor"] >= old[row["area_id"]].strftime("%Y-%m-%d %H:%M:%S")
        assert row["advanced"] == (row["next_cursor"] > old[row["area_id"]].strftime("%Y-%m-%d %H:%M:%S"))


def test_publishing_again_adds_nothing(spark, scratch):
    tables = data_dir("sf0.01")
    folder = os.path.join(scratch, "topic")
    once = i.publish_events(spark, tables, folder).count()
    twice = i.publish_events(spark, tables, folder).count()
    assert once == twice > 0


def test_number_rows_has_no_gaps_and_follows_the_order(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("k"), F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 13).alias("v"), "id"
    ).repartition(5)
    order = [F.col("k").desc(), F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = number_rows(df, order, partitions=4)
    want = df.withColumn("want", F.row_number().over(Window.orderBy(*order)))
    joined = got.join(want.select("id", "want"), "id")
    assert joined.count() == 5000
    assert joined.where(F.col("seq") != F.col("want")).count() == 0


def test_window_counts_sum_to_twelve_per_timed_token(spark):
    tables = data_dir("odd")
    counts = m.window_tag_counts(spark, tables).agg(F.sum("tag_count")).first()[0]
    timed = m.parse_taken_time(spark, tables).where("event_time IS NOT NULL").select("msg_partition", "msg_offset")
    tokens = m.explode_photo_tags(spark, tables).join(timed, ["msg_partition", "msg_offset"]).count()
    assert counts == 12 * tokens


def test_nonempty_counts_are_counts_without_the_empty_tag(spark):
    tables = data_dir("odd")
    full = m.window_tag_counts(spark, tables).where("tag <> ''")
    nonempty = m.nonempty_tag_counts(spark, tables)
    assert full.exceptAll(nonempty).count() == 0 and nonempty.exceptAll(full).count() == 0


def test_cursor_scan_does_not_depend_on_block_size(spark):
    import datetime as dt

    from tagpulse.operators.ingest import running_cursor

    # Made-up pages of two areas; page times rise, fall and go missing.
    base = dt.datetime(2024, 6, 15, 18, 0, 0)
    rows = []
    for k in range(40):
        t = None if k % 7 == 0 else base + dt.timedelta(minutes=(k * 37) % 23)
        rows.append((1 + k % 2, 1000 + k, t))
    pages = spark.createDataFrame(rows, "area_id bigint, page_id bigint, page_newest timestamp")
    start = spark.createDataFrame([(1, base + dt.timedelta(minutes=5)), (2, None)], "area_id bigint, cursor_time timestamp")
    small = running_cursor(pages, start, block_rows=3)
    whole = running_cursor(pages, start, block_rows=1 << 20)
    assert small.count() == 40
    assert small.exceptAll(whole).count() == 0 and whole.exceptAll(small).count() == 0
    by_page = {r["page_id"]: r for r in whole.collect()}
    for area in (1, 2):
        cursor = base + dt.timedelta(minutes=5) if area == 1 else None
        for n, (a, page, t) in enumerate([r for r in rows if r[0] == area], start=1):
            got = by_page[page]
            assert got["round"] == n and got["cursor_in_force"] == cursor
            cursor = max([c for c in (cursor, t) if c is not None], default=None)
            assert got["cursor_after"] == cursor


def test_encoded_events_parse_back_to_the_same_rows(spark):
    tables = data_dir("odd")
    events = m.parse_photo_events(spark, tables)
    encoded = m.encode_photo_events(spark, tables)
    from tagpulse.functions import parse_event

    back = encoded.select("msg_partition", "msg_offset", parse_event("value").alias("e")).select(
        "msg_partition", "msg_offset", "e.*"
    )
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_invalid_utf8_payload_becomes_replacement_characters(spark):
    from tagpulse.operators.messages import decode_messages

    # Made-up message bytes: a truncated two-byte sequence and a stray byte.
    rows = [(0, 1, b'{"tags": "caf\xc3"}'), (0, 2, b"\xff"), (0, 3, b""), (0, 4, None)]
    topic = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, payload binary")
    got = [r["json_str"] for r in decode_messages(topic).orderBy("msg_offset").collect()]
    assert got == ['{"tags": "caf�"}', "�", "", None]
