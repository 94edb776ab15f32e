"""Shared fixtures: a local Spark session, DuckDB views over the test tables,
and helpers that compare results as multisets of normalised rows."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = (
    "search_areas",
    "ingest_cursors",
    "search_pages",
    "seen_photos",
    "photo_messages",
    "window_counts",
    "tag_sentiment",
)


def data_dir(name: str) -> str:
    """A folder of test tables under ``TEST_DATA_DIR`` (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tagpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tagpulse-tests-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tagpulse-case-")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _select_list(con, relation: str, columns: list[str]) -> str:
    """Columns of ``relation`` made comparable: doubles rounded, timestamps as
    UTC text (so zone-aware and plain timestamps compare)."""
    types = dict(r[:2] for r in con.sql(f"DESCRIBE SELECT * FROM {relation}").fetchall())
    out = []
    for c in columns:
        t = types[c].upper()
        q = f'"{c}"'
        if t == "DOUBLE":
            out.append(f"round({q}, 6) AS {q}")
        elif t.startswith("STRUCT") and "TIMESTAMP" in t:
            out.append(f"strftime(CAST({q}.start AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') || '/' || "
                       f"strftime(CAST({q}.\"end\" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS {q}")
        elif "TIMESTAMP" in t:
            out.append(f"strftime(CAST({q} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f') AS {q}")
        else:
            out.append(q)
    return ", ".join(out)


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result and the DuckDB SQL hold the same multiset of rows."""
    path = tempfile.mkdtemp(prefix="tagpulse-got-") + "/rows"
    df.write.option("outputTimestampType", "TIMESTAMP_MICROS").parquet(path)
    cols = df.columns
    con.execute(f"CREATE OR REPLACE VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE VIEW want AS SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})")
    got_sel = _select_list(con, "got", cols)
    want_sel = _select_list(con, "want", cols)
    extra = con.sql(f"SELECT {got_sel} FROM got EXCEPT ALL SELECT {want_sel} FROM want").fetchall()
    missing = con.sql(f"SELECT {want_sel} FROM want EXCEPT ALL SELECT {got_sel} FROM got").fetchall()
    n_got = con.sql("SELECT count(*) FROM got").fetchall()[0][0]
    assert not missing and not extra, (
        f"{len(missing)} rows missing, e.g. {missing[:3]}; {len(extra)} extra, e.g. {extra[:3]} "
        f"(got {n_got} rows)"
    )
