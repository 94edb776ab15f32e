"""Benchmark decontamination as a prefix-filtered containment join, in DataFrame operations.

An item is cut into windows of consecutive words. A window occurs in a document only if
all its words do, so it's enough to look for one of them: the one that is rarest over all
documents. Where that word stands in a document, its place within the window gives the
only possible start; length and position rule out starts outside the document, and
the words there are compared with the window exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Anything but ASCII letters, digits and characters beyond ASCII parts words.
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark tables up to this many windows are broadcast (about 300 bytes each).
BROADCAST_WINDOWS = 200_000


def words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORDS), "")


def benchmark_windows(benchmark: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """The distinct windows of all items: ``window`` (its words) and ``items``."""
    cut = benchmark.select(F.col(item).alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        cut.select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    size: int = WINDOW_WORDS,
) -> DataFrame:
    """Every place where a window of a benchmark item occurs in a document.

    Returns the document's id, ``text_hash`` (which tells rows that share an id apart),
    ``start`` (word, from 0), ``length`` in words and ``items``. An item of fewer than
    ``size`` words is one window; texts without words have none and match nothing. Null
    items' ids are left out of ``items``. Repeated documents are found on each row.
    """
    windows = benchmark_windows(benchmark, item_column, item_text, size).persist()
    small = windows.count() <= BROADCAST_WINDOWS
    hint = F.broadcast if small else (lambda df: df)
    cut = documents.select(F.col(id_column).alias(id_column), F.xxhash64(text_column).alias("text_hash"), words(F.col(text_column)).alias("words"))

    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = cut.select(F.explode("words").alias("word")).join(hint(vocabulary), "word", "left_semi").groupBy("word").count()
    ranked = (
        windows.select("window", "items", F.posexplode("window").alias("place", "word"))
        .join(counts, "word")  # a window with a word that no document has can't occur
        .groupBy("window")
        .agg(F.count("*").alias("found"), F.min(F.struct("count", "word", "place")).alias("rarest"), F.first("items").alias("items"))
        .where(F.col("found") == F.size("window"))
        .select("window", "items", F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"))
    )
    by_word = ranked.groupBy("word").agg(F.collect_list(F.struct("place", "window", "items")).alias("windows"))
    # Cut out before the join, so that only the words around each word move, never the whole text.
    lead = F.least(F.col("at"), F.lit(size - 1))
    around = F.slice("words", F.col("at") - lead + 1, 2 * size - 1)
    found = (
        cut.select(id_column, "text_hash", "words", F.posexplode("words").alias("at", "word"))
        .select(id_column, "text_hash", "word", "at", lead.alias("lead"), around.alias("around"))
        .join(hint(by_word), "word")
    )
    fits = F.filter(
        "windows",
        lambda w: (w["place"] <= F.col("lead"))
        & (F.slice("around", F.greatest(F.col("lead") - w["place"], F.lit(0)) + 1, F.size(w["window"])) == w["window"]),
    )
    return found.select(id_column, "text_hash", "at", F.explode(fits).alias("hit")).select(
        id_column, "text_hash", (F.col("at") - F.col("hit.place")).alias("start"), F.size("hit.window").alias("length"), "hit.items"
    )


def contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any occurring window) and ``items``.

    Rows that share an id are each judged on their own text. See
    ``find_benchmark_passages`` for the options and for odd rows.
    """
    hits = find_benchmark_passages(documents, benchmark, id_column, text_column, **options)
    # Windows are gathered by start: what a window covers beyond the next start is counted once.
    spans = hits.groupBy(id_column, "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["end"], x["start"] + x["length"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(s["end"], x["start"]))).cast("long").alias("n"),
        ),
    )["n"]
    hit = spans.select(F.col(id_column).alias("hit_id"), F.col("text_hash").alias("hit_hash"), covered.alias("n_hit"), "items")
    sizes = documents.select(F.col(id_column).alias(id_column), F.xxhash64(text_column).alias("text_hash"), F.size(words(F.col(text_column))).cast("long").alias("n_words"))
    return sizes.join(hit, F.col(id_column).eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left").select(
        id_column, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), "items"
    )
