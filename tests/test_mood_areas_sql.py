"""Mood and area jobs against their DuckDB SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from tagpulse.operators import mood
from tagpulse.operators.quantiles import group_quantiles
from tagpulse.plans import areas as a
from tagpulse.plans import mood as m
from tests.conftest import assert_same_rows, data_dir, duck_over

CASES = [
    (m.photo_sentiment, m.AREA_MOODS_SQL),
    (m.unhappy_spells, m.UNHAPPY_SPELLS_SQL),
    (m.unhappy_spell_causes, m.SPELL_CAUSES_SQL),
    (m.estimate_tag_moods, m.ESTIMATED_SCORES_SQL),
    (a.arrival_delay_report, a.ARRIVAL_DELAYS_SQL),
    (a.distinctive_area_tags, a.DISTINCTIVE_TAGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, folder, job, sql):
    tables = data_dir(folder)
    assert_same_rows(job(spark, tables), duck_over(tables), sql)


def test_spells_end_at_gaps_and_at_windows_that_are_not_unhappy(spark):
    windows = [(None, "1", s, v) for s, v in [(1, -0.5), (2, -1.0), (3, 0.0), (4, -0.1), (6, -0.2), (7, -0.3)]] + [("a", "1", 8, -0.4), ("a", "1", 7, -0.9)]
    found = mood.unhappy_spells(spark.createDataFrame(windows, "lat STRING, lon STRING, start BIGINT, sentiment DOUBLE"))
    rows = sorted((tuple(r) for r in found.select("lat", "first", "last", "windows", "lowest_sentiment").collect()), key=str)
    assert rows == [("a", 7, 8, 2, -0.9), (None, 1, 2, 2, -1.0), (None, 4, 4, 1, -0.1), (None, 6, 7, 2, -0.3)]


def test_quantiles_of_ties_single_and_huge_values(spark):
    values = {"ties": [5] * 99 + [6], "one": [0], "huge": [2**63 - 1, 2**42, 2**21, 2**21 - 1], "none": [-1, None], None: list(range(1, 21))}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "key STRING, v BIGINT")
    got = {(r["key"], r["percent"]): r["value"] for r in group_quantiles(rows, ("key",), "v", (50, 95, 100)).collect()}
    want = {}
    for key, vs in values.items():
        vs = sorted(v for v in vs if v is not None and v >= 0)
        want |= {(key, p): vs[-(-len(vs) * p // 100) - 1] for p in (50, 95, 100) if vs}
    assert got == want
