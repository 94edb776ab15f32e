"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows become leaves, ordered by id within their source. Every ``FAN`` consecutive nodes hash
into one above them until each source has a single node, its subroot; the subroots, ordered
by source, are joined into the root in the same way. Built levels are stored as rows that
name their parent. A recursive query climbs from the leaves along these links, gathers the
siblings met on the way, and hashes its way up to what the root would be.

Leaves under one node share all siblings above it, so the climb moves the leaves of a run
together. Nodes that many leaves pass are few and are broadcast; the others are joined by
shuffles, where none of them is a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.text import written
from tagpulse.operators.common import broadcast_if_small
from tagpulse.operators.ordering import number_rows

#: Nodes that are hashed into one.
FAN = 16
DIGEST_LENGTH = 64
#: Of a level's nodes, at most this many are broadcast: those with the largest shares of all leaves.
BROADCAST_NODES = 4096
#: Tree number of the nodes above the subroots.
TOP = -1

CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT tree, run, parent, place, folded, siblings FROM {start}
  UNION ALL
  SELECT c.tree, c.run, n.parent, n.place,
         transform(c.folded, d -> sha2(concat(left(n.children, c.place * 64), d, substr(n.children, c.place * 64 + 65)), 256)),
         concat(c.siblings, left(n.children, c.place * 64), substr(n.children, c.place * 64 + 65))
  FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT * FROM climb"""


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its UTF-8 length, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*fields), 256)


def _parent(level: Column, sources: int) -> list[Column]:
    """A node's parent and its place among the parent's children; ``count`` is its level's size in its tree."""
    def link(tree, above, index):
        return F.struct(tree.cast("long").alias("tree"), above.cast("int").alias("level"), index.alias("index"))

    inside, joined = F.col("count") > 1, (F.col("tree") != TOP) & F.lit(sources > 1)
    up = F.when(inside, link(F.col("tree"), level + 1, F.expr(f"index div {FAN}"))).when(joined, link(F.lit(TOP), F.lit(1), F.expr(f"tree div {FAN}")))
    return [up.alias("parent"), F.when(inside, F.col("index") % FAN).otherwise(F.greatest("tree", F.lit(0)) % FAN).cast("int").alias("place")]


def _levels(nodes: DataFrame, level: int, largest: int) -> list[DataFrame]:
    """All levels above ``nodes``, each written before the next is built from it."""
    found = []
    while largest > 1:
        level, largest = level + 1, -(-largest // FAN)
        runs = nodes.where("count > 1").groupBy("tree", F.expr(f"(count + {FAN - 1}) div {FAN}").alias("count"), F.expr(f"index div {FAN}").alias("index"))
        below = runs.agg(F.array_sort(F.collect_list(F.struct(F.col("index").alias("at"), "digest"))).alias("below"), F.sum("leaves").alias("leaves"))
        joined = below.withColumn("children", F.array_join("below.digest", ""))
        nodes = written(joined.select("tree", F.lit(level).alias("level"), "index", "count", "leaves", F.sha2("children", 256).alias("digest"), "children"), "manifest-level")
        found.append(nodes)
    return found


def _climb(start: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every state that the runs pass on their way up through ``nodes``."""
    return start.sparkSession.sql(CLIMB_SQL, start=start, nodes=nodes)


def _without_row_limit(df: DataFrame, name: str) -> DataFrame:
    """``df`` written; a recursive query else ends at a million rows."""
    spark, setting = df.sparkSession, "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        return written(df, name)
    finally:
        spark.conf.set(setting, before)


def prove_rows(rows: DataFrame, broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """A proof of each row against the manifest of all.

    ``rows`` has ``id``, ``source``, ``leaf`` (the digest that the manifest is built from) and
    ``presented`` (the digest of the row as it's found now, null where it equals ``leaf``);
    other columns are ignored. Returns id, leaf, subroot, root, siblings (the digests that
    prove the leaf, bottom up, joined) and folded_root (what ``presented`` and the siblings
    hash to). A null source comes first and is a source of its own, as is an empty one; null
    ids come first in their source, and equal ids follow each other by leaf. Repeated rows
    are leaves of their own. No rows give no proofs.
    """
    spark = rows.sparkSession
    order = [F.col("source").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf").asc(), F.col("presented").asc_nulls_first()]
    numbered = number_rows(rows.select("id", "source", "leaf", "presented"), order)
    sizes = numbered.groupBy("source").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("count"))
    sources = number_rows(sizes, [F.col("first").asc()], "tree").withColumn("tree", F.col("tree") - 1).select(F.col("source").alias("of"), "first", "count", "tree")
    totals = sources.agg(F.count(F.lit(1)), F.max("count"), F.sum("count")).first()
    n_sources, largest, total = (value or 0 for value in totals)

    leaves = numbered.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("of"))).withColumn("index", F.col("seq") - F.col("first"))
    members = F.array_sort(F.collect_list(F.struct("index", "id", "leaf", "presented")))
    runs = written(leaves.groupBy("tree", "count", F.expr(f"index div {FAN}").alias("run")).agg(members.alias("members")), "manifest-runs")
    digests = F.array_join("members.leaf", "")
    # A source's only leaf is its subroot; all other runs have a node above them.
    bottom = runs.select(
        "tree", F.when(F.col("count") > 1, 1).otherwise(0).alias("level"), F.col("run").alias("index"), F.expr(f"(count + {FAN - 1}) div {FAN}").alias("count"),
        F.size("members").cast("long").alias("leaves"), F.when(F.col("count") > 1, F.sha2(digests, 256)).otherwise(digests).alias("digest"),
    )
    levels = _levels(bottom, 1, -(-largest // FAN))
    built = reduce(DataFrame.unionByName, levels, bottom.withColumn("children", F.lit("")))
    subroots = written(built.where("count = 1").select("tree", "digest", "leaves"), "manifest-subroots")
    tops = _levels(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"), F.lit(n_sources).cast("long").alias("count"), "leaves", "digest"), 0, n_sources)
    root = (tops[-1] if tops else subroots).select("digest").first()

    linked = [level.select(F.struct("tree", "level", "index").alias("node"), *_parent(F.col("level"), n_sources), "leaves", "children") for level in levels + tops]
    around = {"before": "transform(members, (m, i) -> array_join(slice(members.leaf, 1, i), ''))", "after": f"transform(members, (m, i) -> array_join(slice(members.leaf, i + 2, {FAN}), ''))"}
    runs = runs.withColumns({name: F.expr(siblings) for name, siblings in around.items()})
    shown = F.transform(F.arrays_zip("before", "members", "after"), lambda m: F.concat(m["before"], F.coalesce(m["members"]["presented"], m["members"]["leaf"]), m["after"]))
    folded = F.when(F.col("count") > 1, F.transform(shown, lambda joined: F.sha2(joined, 256))).otherwise(shown)
    start = runs.select("tree", "run", folded.alias("folded"), F.col("run").alias("index"), F.when(F.col("count") > 1, 1).otherwise(0).alias("level"), F.expr(f"(count + {FAN - 1}) div {FAN}").alias("count"))
    start = start.select("tree", "run", *_parent(F.col("level"), n_sources), "folded", F.lit("").alias("siblings"))

    if linked:
        nodes, share = reduce(DataFrame.unionByName, linked), total // broadcast_nodes
        small = nodes.where(F.col("leaves") <= share)
        if small.limit(1).count():
            passed = _climb(start, small).join(small.select("node"), F.col("parent") == F.col("node"), "left_anti")
            start = _without_row_limit(passed, "manifest-climb")
        start = _without_row_limit(_climb(start, F.broadcast(nodes.where(F.col("leaves") > share))).where("parent IS NULL"), "manifest-climb")
    climbed = start.select("tree", "run", "folded", "siblings")
    proofs = runs.join(climbed, ["tree", "run"]).join(broadcast_if_small(subroots.select("tree", F.col("digest").alias("subroot"))), "tree")
    each = proofs.select("subroot", "siblings", F.explode(F.arrays_zip("members", "before", "after", "folded")).alias("m"))
    return each.select(
        F.col("m.members.id").alias("id"), F.col("m.members.leaf").alias("leaf"), "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"),
        F.concat("m.before", "m.after", "siblings").alias("siblings"), F.col("m.folded").alias("folded_root"),
    )
