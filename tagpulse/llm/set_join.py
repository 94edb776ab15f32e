"""Exact similarity join of documents on word shingles, by a size-aware heavy-light scheme.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.

- Light (small) sets: linked sets share a subset of a known size, so all subsets of
  that size are enumerated as keys. Heavy (large) sets: in an order that puts rare
  shingles first, linked sets share one of their first few, so these are looked up in
  inverted lists. The boundary is where enumerating starts to cost more than scanning.
- A list of many near copies isn't expanded into pairs. All its members are compared
  with the list's smallest id first. Only members that are still apart after that,
  and whose similarities to that document allow a link, are compared with each other.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.components import connected_components
from tagpulse.llm.text import mix, shingle_sets, text_blocks, written

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)
#: Cells of the table of shingle frequencies that every task gets (4 bytes each).
FREQUENCY_CELLS = 1 << 18
#: Larger sets are never considered for enumeration: their subsets are too many.
LARGEST_LIGHT = 12


def shared_at_least(a: int, b: int, threshold: Fraction) -> int:
    """The smallest intersection with which sets of these sizes reach the threshold."""
    return ceil(threshold * (a + b) / (1 + threshold))


def subset_plan(size: int, boundary: int, threshold: Fraction) -> list[tuple[int, int, int]]:
    """For each size of partner up to ``boundary``: smaller size, larger size, size of the shared subset."""
    plan = []
    for other in range(1, boundary + 1):
        need = shared_at_least(size, other, threshold)
        if need <= min(size, other):
            plan.append((min(size, other), max(size, other), need))
    return plan


def prefix_length(size: int, threshold: Fraction) -> int:
    return size - ceil(threshold * size) + 1


def signature_keys(shingles: np.ndarray, frequencies: np.ndarray, boundary: int, threshold: Fraction) -> np.ndarray:
    """The keys of which two linked sets share at least one."""
    size, keys = len(shingles), []
    if 0 < size <= boundary:
        for small, large, need in subset_plan(size, boundary, threshold):
            salt = mix(np.array([(small * 64 + large) * 64 + need], np.uint64))
            subsets = np.array(list(combinations(shingles.tolist(), need)), np.uint64)
            keys.append(mix(mix(subsets + salt).sum(axis=1, dtype=np.uint64)))
    if size and size > threshold * boundary:
        order = np.lexsort((shingles, frequencies[shingles % np.uint64(len(frequencies))]))
        keys.append(shingles[order[: prefix_length(size, threshold)]])
    return np.unique(np.concatenate(keys)) if keys else shingles


def profile_documents(documents: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """In one pass over the texts: a row (``id``, ``size``, ``small``: the shingles of small sets) per
    document, and per task the rows (``cell``, ``count``) of how often shingles fell in each cell."""
    schema = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("small", pa.list_(pa.int64())), ("cell", pa.int32()), ("count", pa.int64())])

    def run(batches):
        totals = np.zeros(FREQUENCY_CELLS, np.int64)
        for batch, texts in text_blocks(batches, text_column):
            sets = shingle_sets(texts, words)
            totals += np.bincount((np.concatenate(sets) % np.uint64(FREQUENCY_CELLS)).astype(np.int64), minlength=FREQUENCY_CELLS)
            small = [s.astype(np.int64).tolist() if 0 < len(s) <= LARGEST_LIGHT else None for s in sets]
            n = len(sets)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(map(len, sets)), pa.int64()), pa.array(small, schema.field("small").type), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())], schema=schema)
        cells = np.flatnonzero(totals)
        for start in range(0, len(cells), 50_000):
            some = cells[start : start + 50_000]
            n = len(some)
            yield pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, schema.field("small").type), pa.array(some.astype(np.int32)), pa.array(totals[some])], schema=schema)

    return documents.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(run, "id BIGINT, size BIGINT, small ARRAY<BIGINT>, cell INT, count BIGINT")


def choose_boundary(profile: DataFrame, threshold: Fraction) -> int:
    """The largest size of light sets, by the number of keys made and list entries scanned."""
    small = profile.where("small is not null").select("size", F.explode("small").alias("shingle"))
    lists = small.groupBy("shingle").agg(F.count("*").alias("entries"))
    rows = small.join(lists, "shingle").groupBy("size").agg((F.sum("entries") / F.col("size")).alias("scan")).collect()  # at most LARGEST_LIGHT rows
    scans = {r["size"]: r["scan"] for r in rows}
    sets = {r["size"]: r["count"] for r in profile.where("small is not null").groupBy("size").count().collect()}

    def cost(boundary: int) -> float:
        keys = sum(n * comb(s, need) for s, n in sets.items() if s <= boundary for _, _, need in subset_plan(s, boundary, threshold))
        return keys + sum(scans[s] * prefix_length(s, threshold) for s in sets if s > threshold * boundary)

    return min(range(LARGEST_LIGHT + 1), key=cost)


def compare_pairs(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``pairs`` (x, y) with the sizes of their shingle sets' intersection and union."""

    def run(batches):
        known: dict[tuple[int, int], np.ndarray] = {}  # by id and text, as an id may have several texts
        for whole in batches:
            for batch, ys in text_blocks(iter([whole]), "y_text"):
                for part, xs in text_blocks(iter([batch]), "x_text"):
                    both = []
                    for side in "xy":
                        ids, column = list(zip(part.column(side).to_pylist(), part.column(f"{side}_hash").to_pylist())), part.column(f"{side}_text")
                        new = {i: at for at, i in enumerate(ids) if i not in known}
                        if new:
                            sets = shingle_sets(column.take(pa.array(list(new.values()))).cast(pa.large_string()).fill_null(""), words)
                            known.update(zip(new, sets))
                        both.append([known[i] for i in ids])
                    shared = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*both)]
                    union = [len(a) + len(b) - n for a, b, n in zip(*both, shared)]
                    yield pa.RecordBatch.from_arrays([part.column("x"), part.column("y"), pa.array(shared, pa.int64()), pa.array(union, pa.int64())], names=["x", "y", "shared", "together"])
                    if sum(map(len, known.values())) > 1_000_000:
                        known.clear()

    left, right = (texts.select(F.col("id").alias(c), F.col("text").alias(f"{c}_text"), F.xxhash64("text").alias(f"{c}_hash")) for c in "xy")
    return pairs.join(left, "x").join(right, "y").select("x", "y", "x_text", "y_text", "x_hash", "y_hash").mapInArrow(run, "x BIGINT, y BIGINT, shared BIGINT, together BIGINT")


def may_link(a: str, b: str, threshold: Fraction, keys: str = "listed") -> Column:
    """Whether documents ``a`` and ``b`` can link by their sizes and by how many ``keys`` they have left to share.

    Of the shingles that two sets share, all but those behind the longer set's keys are among
    the keys of both. True where the facts of either are unknown.
    """
    ratio, slack = float(threshold), 1e-6
    sizes = [F.col(f"{x}.size") for x in (a, b)]
    common = (sizes[0] + sizes[1]) * (ratio / (1 + ratio)) - F.ceil(F.greatest(*sizes) * ratio - slack) + 1 - slack
    possible = (F.least(*sizes) >= F.greatest(*sizes) * ratio - slack) & (F.least(f"{a}.{keys}", f"{b}.{keys}") >= common)
    return F.coalesce(possible, F.lit(True))


def join_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further ``links`` (x, y)."""
    if links.isEmpty():
        return groups
    return connected_components(links.select("x", "y").unionByName(groups.select(F.col("node").alias("x"), F.col("component").alias("y"))), "x", "y")


def group_similar(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Per row of ``documents``: its id, ``n_shingles`` and ``component``, the smallest id that
    links lead to.

    Ids must be whole numbers. A text of fewer than ``words`` words is one shingle; texts
    that are null or without words have none and link with nothing. Rows that repeat an
    id are one document, whose texts all count for links. A null id gives a null
    component and joins nothing. Other columns are left out.
    """
    spark = documents.sparkSession
    profile = written(profile_documents(documents, id_column, text_column, words), "shingle-profile")
    frequencies = np.zeros(FREQUENCY_CELLS, np.int64)
    for row in profile.where("cell is not null").groupBy("cell").agg(F.sum("count").alias("n")).collect():  # at most FREQUENCY_CELLS
        frequencies[row["cell"]] = row["n"]
    frequencies = spark.sparkContext.broadcast(np.argsort(np.argsort(frequencies, kind="stable")).astype(np.int32))
    boundary = choose_boundary(profile, threshold)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")

    def sign(batches):
        for batch, column in text_blocks(batches, "text"):
            keys = [signature_keys(s, frequencies.value, boundary, threshold) for s in shingle_sets(column, words)]
            ids = np.repeat(batch.column("id").to_numpy(), list(map(len, keys)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids)], names=["key", "id"])

    keys = texts.mapInArrow(sign, "key BIGINT, id BIGINT")
    lists = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("key", "first")
    members = written(keys.join(lists, "key"), "inverted-lists")

    linked = (F.col("shared") * threshold.denominator >= F.col("together") * threshold.numerator) & (F.col("together") > 0)
    texts = written(texts.join(members.select("id").distinct(), "id", "left_semi"), "listed-texts")

    def label(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        """``members`` with their components, and the lists that still hold more than one."""
        labelled = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        split = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("entries")).where("low < high")
        return labelled, split.select("key", "entries")

    # What is known of documents without their texts; not of small sets, which have other keys.
    heavy = profile.where(F.col("size") > LARGEST_LIGHT).groupBy("id").agg(F.min("size").alias("size"), F.max("size").alias("most"))
    facts = written(members.groupBy("id").agg(F.count("*").alias("listed")).join(heavy.where("size = most").drop("most"), "id"), "facts")

    def compare(pairs: DataFrame) -> DataFrame:
        known = pairs.join(facts.alias("a"), F.col("x") == F.col("a.id"), "left").join(facts.alias("b"), F.col("y") == F.col("b.id"), "left")
        return written(compare_pairs(known.where(may_link("a", "b", threshold)).select("x", "y"), texts, words), "compared")

    # First every document is compared with one other: the smallest id on any of its lists.
    pairs = members.groupBy(F.col("id").alias("x")).agg(F.min("first").alias("y")).where("x <> y")
    compared = compare(pairs)
    groups = connected_components(compared.where(linked), "x", "y")

    # Then with the smallest id of each list where it's still apart from that.
    labelled, split = label(groups)
    heads = labelled.where("id = first").select("key", F.col("component").alias("head"))
    pairs = labelled.join(split, "key", "left_semi").join(heads, "key").where("component <> head").select(F.col("id").alias("x"), F.col("first").alias("y")).distinct()
    further = compare(pairs.join(compared, ["x", "y"], "left_anti"))
    compared = compared.unionByName(further)
    groups = join_groups(groups, further.where(linked))

    # Last, what is still apart within a list. Jaccard distance is a metric, so two linked
    # documents are also about as similar to the list's first document.
    labelled, split = label(groups)
    measured = compared.select(F.col("x").alias("id"), F.col("y").alias("first"), (F.col("shared") / F.col("together")).alias("near"))
    apart = labelled.where("id <> first").join(split, "key").join(measured, ["id", "first"], "left").join(facts, "id", "left")
    # A pair is made where it first meets, going from short lists to long ones: not where both had the
    # same list before, nor where either has too few lists left for all that they would have to share.
    by_length = Window.partitionBy("id").orderBy("entries", "key")  # one document's lists
    apart = apart.withColumn("before", F.lag("key").over(by_length)).withColumn(
        "left", F.count("*").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    apart = written(apart, "apart")
    near = F.coalesce(F.abs(F.col("a.near") - F.col("b.near")) <= 1 - float(threshold) + 1e-6, F.lit(True))
    first_meeting = F.coalesce(F.col("a.before") != F.col("b.before"), F.lit(True)) & may_link("a", "b", threshold, "left")
    pairs = apart.alias("a").join(
        apart.alias("b"),
        (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component")) & near & first_meeting,
    )
    pairs = pairs.select(F.col("a.id").alias("x"), F.col("b.id").alias("y")).distinct()
    groups = join_groups(groups, compare(pairs).where(linked))
    sizes = profile.where("size is not null").select("id", "size")
    return sizes.join(groups, sizes["id"] == groups["node"], "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )
