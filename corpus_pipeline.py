"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it
kept. All but the last return the columns of ``docs``. Rows with a null ``doc_id`` pass the
filters that compare documents; null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import decontamination, packing, queries, secret_scan, set_join, toxicity
from tagpulse.llm.text import bound_batches, read_corpus, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity scorer doesn't reject."""
    bound_batches(spark)
    model = toxicity.train_toxicity(docs, read_corpus(spark, tables_dir, "labels").where(queries.in_training()))
    return toxicity.drop_toxic(docs, model, queries.TOXIC_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    bound_batches(spark)
    copies = set_join.group_similar(docs).where("component <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    bound_batches(spark)
    found = decontamination.find_benchmark_passages(docs, read_corpus(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and ``n_chars`` adjusted."""
    bound_batches(spark)
    clean = secret_scan.redact(docs, secret_scan.train_tagger(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens packed into training sequences, one row per piece."""
    bound_batches(spark)
    return packing.pack_documents(docs, queries.tokenizer_file(queries.WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again as the next one's input."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
