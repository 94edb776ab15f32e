"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes, that is shipped whole to every task in a join.
BROADCAST_MAX_BYTES = 64 << 20
# Largest optimizer size estimate (bytes of input files, carried through
# filters, projections, aggregates and joins as an upper bound) accepted
# without counting rows.
BROADCAST_MAX_ESTIMATE = 8 << 20


def _estimate(df: DataFrame) -> tuple[int, bool]:
    """Optimizer size estimate of ``df`` and whether its plan can multiply
    rows beyond it (a generator such as ``explode``)."""
    plan = df._jdf.queryExecution().optimizedPlan()
    size = int(str(plan.stats().sizeInBytes()))
    return size, "Generate" in plan.toString()


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join only behind a size check.

    Used for dimension tables (areas, cursors, grid cells, per-range offsets,
    small Bloom bitmaps). A plan without generators whose estimate is small is
    broadcast at once; otherwise its bytes are added up. Larger inputs are
    joined with a shuffle, where AQE can still split skewed keys.
    """
    if df.isStreaming:
        return df
    size, multiplies = _estimate(df)
    if not multiplies and size <= BROADCAST_MAX_ESTIMATE:
        return F.broadcast(df)
    # Text and bytes by their length, other values by 16 bytes each.
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    total = df.agg(F.sum(sum(texts, F.lit(16 * len(df.columns))).cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
