"""The corpus pipeline's stages, one by one, on small documents made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "river stone cloud green letter paper winter summer garden window table silver copper mountain valley bridge forest harbour".split()
COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def prose(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(n))


@pytest.fixture
def tables(spark, scratch):
    spark.createDataFrame([(1, prose(900, 20)), (2, None)], "item_id BIGINT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, 1, i % 10 == 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic BOOLEAN").withColumn("toxic", F.col("toxic").cast("int")).write.parquet(f"{scratch}/labels.parquet")
    return scratch


def documents(spark, texts: dict):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts.items()], COLUMNS)


def test_toxic_documents_go(spark, tables):
    docs = documents(spark, {i: prose(i) + (" vileword nastyword" * 3 if i % 10 == 0 else "") for i in range(200)} | {300: None, 301: ""})
    kept = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, tables).collect()}
    assert {i for i in range(200) if i % 10} | {300, 301} <= kept
    assert len([i for i in range(0, 200, 10) if i in kept]) <= 2


def test_one_copy_stays(spark, tables):
    near = prose(1, 200)
    docs = documents(spark, {5: near, 3: near + " more", 9: near, 7: prose(2), 8: None, 10: None, 11: ""})
    kept = corpus_pipeline.keep_one_copy(spark, docs, tables)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 7, 8, 10, 11}


def test_documents_with_benchmark_passages_go(spark, tables):
    docs = documents(spark, {1: prose(5) + " " + prose(900, 20) + " " + prose(6), 2: prose(7), 3: None})
    kept = corpus_pipeline.drop_contaminated(spark, docs, tables)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3}


def test_secrets_are_replaced(spark, tables):
    docs = documents(spark, {1: "login password=abc123xyz now", 2: prose(7), 3: None})
    clean = {r["doc_id"]: r for r in corpus_pipeline.redact_secrets(spark, docs, tables).collect()}
    assert "abc123xyz" not in clean[1]["text"] and clean[1]["text"].endswith(" now")
    assert clean[1]["n_chars"] == len(clean[1]["text"]) and clean[2]["text"] == prose(7) and clean[3]["text"] is None


def test_stages_run_in_turn_and_on_nothing(spark, tables):
    docs = documents(spark, {i: prose(i % 40) for i in range(50)})
    docs.write.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in packed.collect()} == set(range(40))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), tables).count() == 0
