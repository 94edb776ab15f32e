"""Report jobs over stored window counts against their DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagpulse.plans import report as r
from tagpulse.sources import merging
from tests.conftest import assert_same_rows, data_dir, duck_over

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (r.rank_window_tags, r.RANKED_COUNTS_SQL),
    (r.top_tags_report, r.TOP_FIVE_REPORT_SQL),
    (r.ordered_report, r.ORDERED_REPORT_SQL),
    (r.report_preview, r.REPORT_PREVIEW_SQL),
    (r.report_csv_readback, r.TOP_FIVE_REPORT_SQL),
    (r.window_bound_labels, r.WINDOW_BOUND_LABELS_SQL),
    (r.hourly_top_tags, r.HOURLY_TOP_TAGS_SQL),
    (r.compact_stored_counts, r.STORED_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    tables = data_dir(folder)
    assert_same_rows(job(spark, tables), duck_over(tables), sql)


def test_leading_tags_of_any_time_in_sql(spark):
    """Made-up counts: one overlapping window and one repeated row must not add anything."""
    rows = [("10:00:00", "a", 3), ("10:00:00", "a", 2), ("10:00:05", "a", 9), ("10:01:00", "a", 1), ("10:01:00", "b", 5), ("11:00:00", "a", 7)]
    counts = spark.createDataFrame(rows, "at STRING, tag STRING, tag_count BIGINT").selectExpr(
        "named_struct('start', CAST('2024-01-01 ' || at AS TIMESTAMP), 'end', CAST('2024-01-01 ' || at AS TIMESTAMP) + INTERVAL 60 SECONDS) AS window",
        "'1' AS lat", "CAST(NULL AS STRING) AS lon", "tag", "tag_count",
    )
    r.register_leading_tags(counts, "asked")

    def ask(arguments):
        return [(row["period_start"].hour, row["rank"], row["tag"], row["tag_count"]) for row in spark.sql(f"SELECT * FROM asked({arguments}) ORDER BY 1, rank").collect()]

    hour = "TIMESTAMP '2024-01-01 10:00:00', TIMESTAMP '2024-01-01 11:00:00'"
    assert ask(hour) == [(10, 1, "b", 5), (10, 2, "a", 4)]
    assert ask(f"{hour}, 1") == [(10, 1, "b", 5)]
    assert ask("TIMESTAMP '2024-01-01 10:00:00', TIMESTAMP '2024-01-02 00:00:00', 1") == [(10, 1, "a", 11)]
    assert ask("TIMESTAMP '2024-01-01 10:00:00', TIMESTAMP '2024-01-02 00:00:00', 1, 'HOUR'") == [(10, 1, "b", 5), (11, 1, "a", 7)]


def test_readers_find_the_same_rows_while_files_are_merged(spark, scratch, monkeypatch):
    table, merged, schema, order = f"{scratch}/counts %1", f"{scratch}/merged", "tag STRING, n INT", [F.col("tag").asc()]

    def add(*rows):
        spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(table)

    def found():
        return sorted((tuple(row) for row in merging.read_merged(spark, table, schema, merged).collect()), key=str)

    add(("a", 1), ("a", 1), (None, 2))
    add(("b", 3), ("", 4))
    want = found()
    assert len(want) == 5
    with monkeypatch.context() as patch:
        patch.setattr(merging, "write_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merging.merge_files(spark, table, schema, merged, order)
    assert found() == want
    assert merging.merge_files(spark, table, schema, merged, order) >= 3
    assert found() == want and merging.merge_files(spark, table, schema, merged, order) == 0
    assert len(merging.read_merged(spark, table, schema, merged).inputFiles()) == 1
    add(("c", 5))
    want = sorted([*want, ("c", 5)], key=str)
    assert found() == want
    merging.merge_files(spark, table, schema, merged, order)
    assert found() == want
