"""Tags that appear together on photos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions import tag_tokens

# Steps of long division that compare two shares of counts exactly, 6 decimal digits each.
DIGIT_GROUPS = 4


def exact_share(part: str, whole: str) -> Column:
    """``part / whole`` (whole numbers, part not above whole) as groups of decimal digits, which compare as the fractions do.

    Different fractions of counts up to 10^12 differ within the first 24 digits.
    """
    groups, rest = [], f"`{part}`"
    for _ in range(DIGIT_GROUPS):
        groups.append(f"({rest}) * 1000000L div `{whole}`")
        rest = f"({rest}) * 1000000L % `{whole}`"
    return F.expr(f"struct({', '.join(groups)})")


def related_tags(photos: DataFrame, n: int = 5) -> DataFrame:
    """For each tag of ``photos`` (one row per photo, with ``tags``) the ``n`` tags most like it.

    ``shared`` photos carry both tags; ``likeness`` is their share of the photos that carry either. Ties
    go to the smaller tag. The empty tag takes no part, and a tag that is always alone gets no row. Photos with the
    same tags are counted first, and each pair is made in one direction only, so the work grows with
    the different sets of tags.
    """
    tags = F.array_sort(F.array_distinct(F.filter(tag_tokens("tags"), lambda tag: tag != "")))
    sets = photos.groupBy(tags.alias("tags")).agg(F.count(F.lit(1)).alias("n")).where(F.size("tags") > 0).checkpoint(eager=True)
    uses = sets.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("uses"))
    firsts = sets.select("n", "tags", F.posexplode("tags").alias("at", "a"))
    later = F.slice("tags", F.col("at") + 2, F.size("tags"))
    pairs = firsts.select("n", "a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.sum("n").alias("shared"))
    either = pairs.join(uses.toDF("a", "a_uses"), "a").join(uses.toDF("b", "b_uses"), "b").withColumn("either", F.expr("a_uses + b_uses - shared"))
    ways = F.array(F.struct(F.col("a").alias("tag"), F.col("b").alias("related")), F.struct(F.col("b").alias("tag"), F.col("a").alias("related")))
    both = either.select("shared", "either", exact_share("shared", "either").alias("exact"), F.inline(ways))
    order = Window.partitionBy("tag").orderBy(F.col("exact").desc(), F.col("related").asc())
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("tag", "rank", "related", "shared", (F.col("shared") / F.col("either")).alias("likeness"))
