"""Exact top-k search by inner product, over vectors grouped by length.

An inner product is the cosine times both lengths.  So a query that has k results with a score of at least
s needs from a group of vectors only those with a cosine of s / (its length * the group's greatest length):
the group's local threshold.

1. Vectors are grouped by length, in steps of a few per cent, and large groups are cut into buckets of about
   BUCKET_VECTORS.
2. Each query meets the longest vectors first.  Its k-th best score there is where it starts.
3. Each query is sent to the buckets whose local threshold is no more than 1.  There it is compared with

   * the longest vectors only (length pruning), if its threshold is low, or
   * those whose coordinates lie near its own strongest ones (coordinate pruning), if it is high,

   and what is left is verified by exact products.

Components are scaled and rounded down to integers, so scores are exact integers.  Queries are a stated
subset; blocks of queries meet buckets, so no task holds more than a block of each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir

BUCKET_VECTORS = 65_536
SMALLEST_BUCKET = 1024
QUERY_BLOCK = 65_536
FIRST_VECTORS = 1024
FIRST_QUERIES = 512
LENGTH_STEP = 1.05
TILE = 128
COORDINATE_COSINE = 0.8  # from here on coordinates leave few vectors, and looking them up is cheaper than all products
COORDINATES = 4
SLACK = 1e-6


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one dimension as rows."""
    flat = np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks] or [np.zeros(0, np.int64)])
    return flat.reshape(len(column), -1) if len(flat) else np.zeros((len(column), 0), np.int64)


def _exact(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices in a type with exact products: no partial sum exceeds the product of the greatest lengths."""
    longest = [math.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for m in (queries, vectors)]
    reach = longest[0] * longest[1]
    if reach >= 2 ** 62:
        raise OverflowError("scores of these vectors don't fit into 64 bits; choose a smaller scale")
    kind = np.float32 if reach < 2 ** 23 else np.float64 if reach < 2 ** 52 else np.int64
    return queries.astype(kind), vectors.astype(kind)


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores with their ids, of equal scores those with the smallest ids; in no order."""
    if len(scores) <= k:
        return scores, ids
    least = np.partition(scores, -k)[-k]
    above, tied = scores > least, ids[scores == least]
    room = k - int(above.sum())
    return np.append(scores[above], np.full(room, least)), np.append(ids[above], np.partition(tied, room - 1)[:room])


class Bucket:
    """Vectors in order of falling length; the values of a coordinate are put in order when first asked for."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        self.vectors, self.ids, self.length = vectors[order], ids[order], length[order]
        self._ordered: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _unit(self, coordinate: int, places=slice(None)) -> np.ndarray:
        return self.vectors[places, coordinate] / np.maximum(self.length[places], SLACK)

    def near(self, direction: np.ndarray, cosine: float) -> np.ndarray:
        """Places of all vectors that can have at least this cosine with a direction of length 1.

        An angle between two directions bounds how far their angles to any axis differ.
        """
        axes = np.argsort(-np.abs(direction), kind="stable")[:COORDINATES].tolist()
        angle, turn = np.arccos(np.clip(direction[axes], -1, 1)), math.acos(min(cosine, 1))
        low, high = np.cos(np.minimum(angle + turn, np.pi)) - SLACK, np.cos(np.maximum(angle - turn, 0)) + SLACK
        runs = []
        for axis, a, b in zip(axes, low, high):
            if axis not in self._ordered:
                unit = self._unit(axis)
                order = np.argsort(unit, kind="stable")
                self._ordered[axis] = order, unit[order]
            order, unit = self._ordered[axis]
            runs.append(order[np.searchsorted(unit, a): np.searchsorted(unit, b, side="right")])
        places = min(runs, key=len)
        for axis, a, b in zip(axes, low, high):
            unit = self._unit(axis, places)
            places = places[(unit >= a) & (unit <= b)]
        return places

    def search(self, queries: np.ndarray, own_ids: np.ndarray, least: np.ndarray, k: int):
        """(query, scores, ids) for each query with its k best vectors here that score at least ``least``."""
        if not len(self.ids):
            return
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(least > 0, least / length, 0) * (1 - SLACK)  # length that a vector must have
        reach = np.searchsorted(-self.length, -needed, side="right")
        cosine = needed / max(self.length[0], SLACK)
        by_coordinate = (cosine >= COORDINATE_COSINE) & (reach > 0)
        for i in np.flatnonzero(by_coordinate):
            places = self.near(queries[i] / length[i], cosine[i])
            yield i, *self._verified(self.vectors[places] @ queries[i], self.ids[places], own_ids[i], least[i], k)
        rest = np.flatnonzero(~by_coordinate & (reach > 0))
        rest = rest[np.argsort(reach[rest], kind="stable")]
        for tile in np.split(rest, range(TILE, len(rest), TILE)):
            if len(tile):
                stop = reach[tile[-1]]
                scores = queries[tile] @ self.vectors[:stop].T
                for i, row in zip(tile, scores):
                    yield i, *self._verified(row, self.ids[:stop], own_ids[i], least[i], k)

    @staticmethod
    def _verified(scores: np.ndarray, ids: np.ndarray, own_id: int, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        good = np.flatnonzero(scores >= least)
        good = good[ids[good] != own_id]
        return _top(scores[good], ids[good], k)


def _search(queries: pa.Table, vectors: pa.Table, k: int):
    """All (query, scores, ids) of a block of queries in one bucket."""
    q, v = _exact(_matrix(queries["vector"]), _matrix(vectors["vector"]))
    least = queries["least"].to_numpy()
    return Bucket(v, vectors["id"].to_numpy()).search(q, queries["id"].to_numpy(), least, k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with the other rows.

    Components are multiplied by ``scale`` and rounded down.  Equal scores are ranked by the smaller id.
    Vectors that are NULL or hold NULL, NaN or infinite components take no part, nor do rows without an id.
    A query is compared with vectors of its own dimension, never with rows that have its id.  Repeated rows
    are candidates one by one, and one query; different vectors under one id are queries of their own.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad)
            .select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"), whole.alias("vector"))
            .withColumn("length", norm).withColumn("dimension", F.size("vector"))
            .withColumn("step", F.when(F.col("length") > 0, F.floor(F.log("length") / math.log(LENGTH_STEP))).otherwise(-1).cast("int")).checkpoint())

    # a few hundred length steps at most, whatever the number of vectors
    steps = rows.groupBy("dimension", "step").agg(F.count("*").alias("n"), F.max("length").alias("longest")).checkpoint()
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = max(SMALLEST_BUCKET, min(BUCKET_VECTORS, n // tasks))
    steps = steps.withColumn("buckets", F.ceil(F.col("n") / bucket))

    deal = lambda key, blocks: F.pmod(F.xxhash64(F.lit(key), "id", "vector"), F.lit(blocks))
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    queries = rows.where("is_query").select("id", "vector", "length", "dimension").distinct()
    first_blocks, blocks = 1 + n_queries // FIRST_QUERIES, 1 + n_queries // QUERY_BLOCK

    def start(queries: pa.Table, longest: pa.Table) -> pa.Table:
        least = np.full(len(queries), -np.inf)
        if len(queries) and len(longest):
            open_ = queries.append_column("least", pa.array(least))
            for i, scores, _ in _search(open_, longest, k):
                least[i] = scores.min() if len(scores) == k else -np.inf
        return queries.drop_columns("block").append_column("least", pa.array(least))

    longest = rows.orderBy(F.desc("length"), "id").limit(FIRST_VECTORS).select("id", "vector", "dimension", each(first_blocks).alias("block"))
    started = (queries.withColumn("block", deal(1, first_blocks)).groupBy("dimension", "block")
               .cogroup(longest.groupBy("dimension", "block"))
               .applyInArrow(start, "id long, vector array<long>, length double, dimension int, least double"))

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = list(_search(queries, vectors, k)) if len(queries) and len(vectors) else []
        sizes = [len(ids) for _, _, ids in found]
        joined = lambda part: np.concatenate([np.zeros(0, np.int64), *part]).astype(np.int64)
        own = pa.array(np.repeat(np.array([i for i, _, _ in found], np.int64), sizes))
        return pa.table({"query_id": queries["id"].take(own), "query_key": queries["key"].take(own),
                         "vec_id": joined([ids for _, _, ids in found]), "score": joined([scores for _, scores, _ in found])})

    sent = (started.join(steps, "dimension").where(F.col("least") <= F.greatest(F.col("length") * F.col("longest") * (1 + SLACK), F.lit(0.0)))
            .select("dimension", "step", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("bucket"), deal(2, blocks).alias("block"),
                    "id", F.xxhash64("id", "vector").alias("key"), "vector", "least"))
    held = rows.join(steps, ["dimension", "step"]).select(
        "dimension", "step", F.pmod(F.xxhash64("id", "vector"), "buckets").alias("bucket"), each(blocks).alias("block"), "id", "vector")
    place = ["dimension", "step", "bucket", "block"]
    found = sent.groupBy(*place).cogroup(held.groupBy(*place)).applyInArrow(search, "query_id long, query_key long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
