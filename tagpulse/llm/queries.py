"""The operators applied to the corpus tables: ``query(spark, tables_dir)``."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import chat, decontamination, manifest, mixing, neighbours, packing, personal_data, secret_scan, set_join, spans, tokens, toxicity, warc, whitening
from tagpulse.llm.text import read_corpus
from tagpulse.session import run_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Embeddings are rounded down to whole steps of one over GRID, and shifted to be positive.
GRID, SHIFT = 64, 1_000_000
#: Documents with more tokens than this are marked as over the limit.
TOKEN_LIMIT = 512
#: Documents from this score on count as toxic.
TOXIC_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    return packing.pack_documents(read_corpus(spark, tables_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formats all conversations for training and reports what can be read back from them."""
    return chat.conversation_digests(chat.expand_replies(conversations))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it's over the limit."""
    counts = tokens.count_tokens(read_corpus(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    found = decontamination.contamination(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    items = F.coalesce(F.array_sort(F.transform("items", lambda i: i.cast("string"))), F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and reads the archives back."""
    folder = run_dir(spark, "warc")
    warc.write_archive(read_corpus(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder)


def in_training(id_column: str = "doc_id"):
    """Whether a row's label may be learned from; the others are held out."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 != 1


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    documents = read_corpus(spark, tables_dir, "documents")
    model = toxicity.train_toxicity(documents, read_corpus(spark, tables_dir, "labels").where(in_training()))
    return toxicity.score_documents(documents, model).select(
        "doc_id", F.coalesce(~in_training(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    groups = set_join.group_similar(read_corpus(spark, tables_dir, "documents"))
    return groups.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the patterns' finds by kind, their digest, and all spans as text."""
    base = F.filter("spans", lambda s: s["base"])
    names = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.filter(names, lambda name: name == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(spans.listed(base), 256).alias("base_sha256"), spans.listed(F.col("spans")).alias("spans"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and telephone numbers in every document."""
    documents = read_corpus(spark, tables_dir, "documents")
    return span_report(personal_data.find_personal_data(documents, personal_data.train_field(documents)), personal_data.KINDS)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys and other secrets in every document."""
    documents = read_corpus(spark, tables_dir, "documents")
    return span_report(secret_scan.scan_secrets(documents, secret_scan.train_tagger(documents)), ("assign", "access", "hex"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return neighbours.find_neighbours(read_corpus(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def verify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proves every document against the manifest of all, after changing a fifth of the texts.

    The changed ones have their letters A to Z lower-cased, so that those with capitals fail.
    """
    def digest(text):
        return manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = read_corpus(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("id"), "source", digest(F.col("text")).alias("leaf"),
        F.when(changed, digest(F.translate("text", ascii_uppercase, ascii_lowercase))).alias("presented"),
    )
    return manifest.prove_rows(rows).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    mix = mixing.mix_sources(read_corpus(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "source", words.alias("size")))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened principal components.

    Embeddings that are null or hold null, non-finite or (beyond what a grid of whole
    numbers can hold) huge entries are left out.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    fits = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**40))
    vector = F.when(fits, F.transform(entries, lambda c: F.floor(c * GRID) + SHIFT))
    rows = read_corpus(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), vector.alias("vector"))
    return whitening.whiten(rows).withColumnRenamed("id", "vec_id")
