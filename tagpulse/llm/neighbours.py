"""Approximate nearest neighbours by balanced posting lists.

Centroids are fitted on a bounded sample. Every task holds them in memory as a graph that joins
each to its nearest others; a search walks it from the middle outwards. Each vector goes
to the list of its nearest centroid, and near a boundary to the lists of others about as
near. Long lists are cut into blocks, so none depends on one task. A query looks into the
lists whose centroids are near enough compared with the nearest one, and on into the next
ones until they hold enough vectors. The distances there are exact. In larger tables the lists
grow longer, not more: vectors without clusters have their neighbours spread over a fixed share
of all lists, which a query must reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

#: Vectors that centroids are fitted on, at most.
SAMPLE_VECTORS = 50_000
LIST_VECTORS = 400
BLOCK_VECTORS = 4_000
#: A vector is repeated in lists up to this much farther than its nearest, this many at most.
BOUNDARY, COPIES = 1.1, 4
#: A query looks into lists up to this much farther than the nearest, this many at most.
REACH, PROBES = 1.8, 48
#: Nearest centroids that each is joined to; centroids a walk follows at a time, and beyond those asked for.
LINKS, STEP, SPARE = 16, 8, 16
#: Lists, at most: so few that PROBES of them hold over nine tenths of the neighbours.
MOST_LISTS = 512


def usable(vector: Column) -> Column:
    """Whether a vector has components, none null or non-finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


class CentroidGraph:
    """Centroids around ``middle``, each joined to its nearest others and to a few far ones.

    Distances are taken from the middle, where single precision loses nothing to a common offset.
    """

    def __init__(self, centroids: np.ndarray, middle: np.ndarray):
        self.centroids, self.middle, n = centroids, middle, len(centroids)
        near = np.concatenate([squared_distances(centroids[i : i + 1000], centroids).argsort(1)[:, 1 : LINKS + 1] for i in range(0, n, 1000)])
        # Steps by powers of two around the ring of numbers keep the graph in one piece.
        far = (np.arange(n)[:, None] + 2 ** np.arange(max(1, (n - 1).bit_length()))) % n
        self.links = np.concatenate([near, far], axis=1)

    def nearest(self, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the ``most`` nearest centroids that the walk finds, nearest first, and their distances.

        The walk goes on from the nearest centroids seen until the links of ``most`` and a few more have been followed.
        """
        vectors = (vectors - self.middle).astype(np.float32)
        n, rows = len(self.centroids), np.arange(len(vectors))[:, None]
        most = min(most, n)
        seen = np.full((len(vectors), n), np.inf, np.float32)
        seen[:, 0] = squared_distances(vectors, self.centroids[:1])[:, 0]
        followed, beam = np.zeros(seen.shape, bool), min(n, most + SPARE)
        while True:
            best = np.argpartition(seen, beam - 1, axis=1)[:, :beam]
            waiting = np.where(followed[rows, best] | np.isinf(seen[rows, best]), np.inf, seen[rows, best])
            if np.isinf(waiting).all():
                break
            step = min(beam, STEP)
            following = np.take_along_axis(best, np.argpartition(waiting, step - 1, axis=1)[:, :step], 1)
            following = np.where(np.isinf(seen[rows, following]), best[rows[:, 0], waiting.argmin(1)][:, None], following)
            followed[rows, following] = True
            reached = np.zeros(seen.shape, bool)
            reached[rows, self.links[following].reshape(len(vectors), -1)] = True
            row, centroid = np.nonzero(reached & np.isinf(seen))
            seen[row, centroid] = ((vectors[row] - self.centroids[centroid]) ** 2).sum(1)
        order = np.argsort(seen, axis=1)[:, :most]
        return order, np.sqrt(np.take_along_axis(seen, order, 1))


def fit_centroids(sample: np.ndarray, lists: int, steps: int = 8) -> np.ndarray:
    """Centroids by k-means; a list that stays empty takes over part of the fullest."""
    random = np.random.default_rng(0)
    centroids = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)].copy()
    for _ in range(steps):
        nearest = np.concatenate([squared_distances(sample[i : i + 2000], centroids).argmin(1) for i in range(0, len(sample), 2000)])
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        full = sizes > 0
        centroids[full] = sums[full] / sizes[full, None]
        for empty, large in zip(np.flatnonzero(~full), np.argsort(-sizes)[: full.sum()]):
            centroids[empty] = sample[random.choice(np.flatnonzero(nearest == large))]
    return centroids


def find_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, the neighbour's id and score.

    Queries are the rows where ``is_query`` holds; candidates are all rows but those with
    the query's own id. Score is the Euclidean distance in double precision; ties go to
    the smaller id. Vectors that are null, all zero or have null or non-finite components take
    no part, nor do null ids and vectors of another length than most have. Rows that
    repeat an id and vector count once. Equal vectors are searched as one and then told apart.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.transform(vector_column, lambda x: x.cast("double")).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, total = (lengths["length"], lengths["count"]) if lengths else (0, 0)
    rows = rows.where(F.size("vector") == length)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest.
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    firsts = rows.select("id", "vector").distinct().withColumn("place", rank).where(F.col("place") <= k + 1)
    distinct = firsts.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))

    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toPandas()["vector"]
    points = np.unique(np.array(sample.tolist(), float).reshape(-1, length or 1), axis=0)
    if not len(points):
        points = np.zeros((1, 1))
    middle = points.mean(0)
    points = (points - middle).astype(np.float32)
    lists = min(MOST_LISTS, max(1, total // LIST_VECTORS), max(1, len(points) // 8))
    centroids = fit_centroids(points, lists)
    graph = spark.sparkContext.broadcast(CentroidGraph(centroids, middle))

    def near_lists(ratio: float, most: int, held: np.ndarray, least: int):
        """The lists within ``ratio``, ``most`` at most, but as many as it takes to hold ``least`` vectors."""

        @F.pandas_udf("array<int>")
        def choose(vector: pd.Series) -> pd.Series:
            out = []
            for start in range(0, len(vector), 256):
                some = np.array(vector.iloc[start : start + 256].tolist(), float)
                found, distance = graph.value.nearest(some, most)
                if (held[found].sum(axis=1) < least).any():
                    found, distance = graph.value.nearest(some, len(held))
                within = np.minimum((distance <= ratio * distance[:, :1] + 1e-6).sum(axis=1), most)
                enough = (np.cumsum(held[found], axis=1) < least).sum(axis=1) + 1
                out += [f[:n] for f, n in zip(found, np.maximum(within, enough))]
            return pd.Series(out)

        return choose

    held = np.zeros(len(centroids), np.int64)
    postings = distinct.select("ids", "vector", F.posexplode(near_lists(BOUNDARY, COPIES, held, 0)("vector")).alias("copy", "list"))
    counts = postings.groupBy("list").agg(F.count("*").alias("all"), F.count_if(F.col("copy") == 0).alias("firsts")).collect()  # at most MOST_LISTS rows
    sizes = spark.createDataFrame([(r["list"], -(-r["all"] // BLOCK_VECTORS)) for r in counts], "list INT, blocks INT")
    # Copies don't count, so that no vector counts in two lists.
    held = held.copy()
    for r in counts:
        held[r["list"]] = r["firsts"]
    postings = postings.join(F.broadcast(sizes), "list").select(F.col("list").alias("list"), F.pmod(F.xxhash64("vector"), "blocks").cast("int").alias("block"), F.col("ids").alias("ids"), F.col("vector").alias("there"))
    asked = rows.where("asks").select("id", "vector").distinct()
    probes = asked.groupBy("vector").agg(F.min("id").alias("asker")).select("asker", "vector", F.explode(near_lists(REACH, PROBES, held, k + 1)("vector")).alias("list"))
    probes = probes.join(F.broadcast(sizes), "list").select(F.col("list").alias("list"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("asker").alias("asker"), F.col("vector").alias("question"))

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"asker": [], "ids": [], "score": []}, dtype=object)
        there, out = np.array(block["there"].tolist()), []
        for asker, vector in zip(queries["asker"], queries["question"]):
            score = np.sqrt(((there - vector) ** 2).sum(axis=1))
            # Ties at the end of the list are kept, since a smaller id may decide later.
            limit = np.partition(score, k)[k] if len(score) > k + 1 else np.inf
            out += [(asker, block["ids"].iat[i], score[i]) for i in np.flatnonzero(score <= limit)]
        return pd.DataFrame(out, columns=["asker", "ids", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    found = probes.groupBy("list", "block").cogroup(postings.groupBy("list", "block")).applyInPandas(compare, f"asker {kind}, ids ARRAY<{kind}>, score DOUBLE")
    told_apart = found.select("asker", F.explode("ids").alias("id"), "score").distinct()
    nearest = told_apart.withColumn("place", F.row_number().over(Window.partitionBy("asker").orderBy("score", "id"))).where(F.col("place") <= k + 1)
    # Each query of equal vectors gets the same finds, less itself.
    same = asked.select(F.col("id").alias("query_id"), F.min("id").over(Window.partitionBy("vector")).alias("asker"))
    own = nearest.join(same, "asker").where("id <> query_id")
    ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
