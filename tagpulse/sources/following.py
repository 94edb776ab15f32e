"""Tables that follow the topic: each run merges what came since the last one, exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.buckets import BucketTable
from tagpulse.sources.tables import SCHEMAS, read_version, version_labels, write_version


def follow_topic(read: Callable[[dict[int, int]], DataFrame], table: BucketTable, summarise: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame]) -> bool:
    """Bring ``table`` up to date with the topic; False if nothing had come.

    ``read`` gives the messages from the given offsets on, by partition. ``summarise`` turns
    messages into rows of the table, and ``combine`` merges rows of equal keys. A run notes how
    far it is going to read, saves the table, then notes that it's done. One that
    broke off is resumed over the same messages, and its table isn't merged a second time.
    """
    spark, noted = table.spark, {name: f"{table.folder}/{name}" for name in ("planned", "done")}

    def offsets(name: str) -> dict[int, int]:
        saved = read_version(spark, noted[name], "topic_offsets")
        return {} if saved is None else {row["msg_partition"]: row["next_offset"] for row in saved.collect()}

    start, run = offsets("done"), f"run{len(version_labels(spark, noted['done'])) + 1}"
    if run in version_labels(spark, noted["planned"]):
        end = offsets("planned")
    else:
        ends = read(start).groupBy("msg_partition").agg((F.max("msg_offset") + 1).alias("next_offset")).collect()
        if not ends:
            return False
        end = start | {row["msg_partition"]: row["next_offset"] for row in ends}
        write_version(spark.createDataFrame(list(end.items()), SCHEMAS["topic_offsets"]), noted["planned"], run)
    if run not in table.labels():
        planned = F.coalesce(*[F.when(F.col("msg_partition") == p, F.col("msg_offset") < n) for p, n in end.items()], F.lit(False))
        table.merge(summarise(read(start).where(planned)).checkpoint(eager=True), combine, run)
    write_version(spark.createDataFrame(list(end.items()), SCHEMAS["topic_offsets"]), noted["done"], run)
    return True
