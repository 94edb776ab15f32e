"""Exact quantiles per group, from counts instead of one sorted buffer per group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.common import broadcast_if_small

# A value is found digit by digit: three digits of 21 bits make up a non-negative long.
_BITS, _DIGITS = 21, 3


def group_quantiles(rows: DataFrame, keys: tuple[str, ...], value: str, percents: tuple[int, ...]) -> DataFrame:
    """Per group and percent, the smallest ``value`` that at least so many percent of the
    group's values do not exceed: the keys, ``percent`` and ``value``.

    Values are longs from 0 on; others are left out, and so are groups without any. Equal
    values are counted before anything is shuffled. Each pass then adds up the counts by the
    next digit of those values that share all digits found so far, so a task handles at most
    2**21 sums per group however many rows it has.
    """
    counts = rows.where(F.col(value) >= 0).groupBy(*keys, F.col(value).cast("long").alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.checkpoint(eager=True)
    wanted = F.explode(F.array(*map(F.lit, percents))).alias("percent")
    found = counts.groupBy(*keys).agg(F.sum("_n").alias("_all")).select(*keys, "_all", wanted)
    found = found.select(*keys, "percent", F.expr("(_all * percent + 99) div 100").alias("_rank"), F.lit(0).cast("long").alias("_prefix"))
    for place in reversed(range(_DIGITS)):
        targets = found.select(*[F.col(k).alias(f"_{k}") for k in keys], "percent", "_rank", "_prefix")
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        near = counts.join(broadcast_if_small(targets), same & (F.shiftright("_value", _BITS * (place + 1)) == F.col("_prefix")))
        digits = near.groupBy(*keys, "percent", "_rank", F.shiftright("_value", _BITS * place).alias("_prefix")).agg(F.sum("_n").alias("_n"))
        up_to = F.sum("_n").over(Window.partitionBy(*keys, "percent").orderBy("_prefix"))
        summed = digits.withColumn("_up_to", up_to).where((F.col("_up_to") >= F.col("_rank")) & (F.col("_up_to") - F.col("_n") < F.col("_rank")))
        found = summed.select(*keys, "percent", (F.col("_rank") - F.col("_up_to") + F.col("_n")).alias("_rank"), "_prefix")
    return found.select(*keys, "percent", F.col("_prefix").alias("value"))
