"""Related tags against DuckDB SQL, and shares that doubles can't tell apart."""

from __future__ import annotations

import pytest

from tagpulse.operators.related import exact_share
from tagpulse.operators.related import related_tags as relate
from tagpulse.plans.related import RELATED_TAGS_SQL, related_tags
from tests.conftest import assert_same_rows, data_dir, duck_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, folder):
    tables = data_dir(folder)
    assert_same_rows(related_tags(spark, tables), duck_over(tables), RELATED_TAGS_SQL)


def test_odd_photos(spark):
    photos = spark.createDataFrame([(None,), ("",), ("alone",), ("b a  a",), ("a b",), ("a c",)], "tags STRING")
    rows = sorted(tuple(r) for r in relate(photos).collect())
    assert rows == [("a", 1, "b", 2, 2 / 3), ("a", 2, "c", 1, 1 / 3), ("b", 1, "a", 2, 2 / 3), ("c", 1, "a", 1, 1 / 3)]
    assert relate(photos.limit(0)).collect() == []


def test_close_shares_keep_their_order(spark):
    n = 10**12
    shares = [(n - 2, n - 1), (n - 1, n), (1, n), (1, n - 1), (n, n)]
    assert (n - 2) / (n - 1) == (n - 1) / n
    rows = spark.createDataFrame(shares, "part BIGINT, whole BIGINT").orderBy(exact_share("part", "whole")).collect()
    assert [tuple(r) for r in rows] == [shares[i] for i in (2, 3, 0, 1, 4)]
