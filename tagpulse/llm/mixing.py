"""Mixing sources to target weights by systematic sampling.

Every document of a source is to appear equally often on average: the source's target size
over its own. Documents stand in a line, ordered by size, and each takes up as much of it as
its expected copies. From one random offset on, a copy is emitted at every whole number, so a
source's copies never stray from what's expected by a whole one. Neighbours in the line are
about equally long, so the words taken stray by no more than about the longest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.common import broadcast_if_small
from tagpulse.operators.ordering import number_rows

#: Weights that the sources take in turn.
WEIGHTS = (5, 2, 1)
#: A source's target is at most this many times its size.
MOST_COPIES = 3
#: Random offsets are multiples of one over this, which doubles hold exactly.
OFFSETS = 1024


def share_out(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Adds ``target``: the total of ``size`` shared out by ``weight``, none above
    ``most_copies`` times its size, with what is cut off going to the others by weight.

    A source is full if the others' level (target over weight) reaches its limit. Filling
    sources only raises the level, so it's raised until no more of them are full.
    """
    limit = F.col("size") * most_copies
    total = sources.agg(F.sum("size")).first()[0] or 0
    level, filled = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        n, taken, weights = sources.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == filled or not weights:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(level)).cast("double"))
        level, filled = (total - (taken or 0)) / weights, n


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How many copies of each document the mix takes: id, source, size, source_size, target, copies.

    ``docs`` has ``id``, ``source`` and ``size``; other columns are ignored. Sources in order,
    null last, take the ``weights`` in turn. The same rows and seed always give the same
    copies. Null sizes count as 0. Documents of size 0 may be emitted too but add nothing, and
    where a whole source has size 0 none is. Rows that repeat an id are documents of their own.
    No rows give no rows.
    """
    rows = docs.select("id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    numbered = number_rows(rows, [F.col("source").asc_nulls_last(), F.col("size").asc(), F.col("id").asc_nulls_first()])
    sizes = numbered.groupBy("source").agg(F.min("seq").alias("first"), F.sum("size").alias("size"))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = share_out(number_rows(sizes, [F.col("first").asc()], "turn").withColumn("weight", turn), most_copies)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSETS)) / OFFSETS
    sources = sources.select(F.col("source").alias("of"), "first", F.col("size").alias("source_size"), "target", offset.alias("offset"))

    placed = numbered.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("of")))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start, place = F.col("offset"), F.col("seq") - F.col("first")
    copies = F.floor(start + (place + 1) * each) - F.floor(start + place * each)
    # Rounding must not add a copy where each document is taken most_copies times.
    return placed.select("id", "source", "size", "source_size", "target", F.least(copies, F.lit(most_copies).cast("long")).alias("copies"))


def emit_copies(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, numbered by ``copy`` from 1; ids must be unique."""
    taken = mix.where("copies > 0").select(F.col("id").alias(id_column), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return docs.join(taken, id_column)
