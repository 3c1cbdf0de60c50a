"""Approximate nearest neighbours by inner product, with balanced posting lists.

* Centroids are fitted on a bounded sample. Every vector joins the posting list
  of its nearest centroid, and of further ones that are about as near, if it lies
  on a boundary between them.
* The centroids form a graph held in memory: each knows its nearest ones. A
  search walks along it and goes on only from centroids whose distance is within
  a given ratio of the nearest one found. Those are the lists that are read.
* That ratio is set by measurement: for a sample of queries the true neighbours
  are found by brute force, and the ratio is the smallest that covers the wanted
  part of them.
* Long lists are dealt out in blocks, so that no task gets more than a block of
  vectors and a block of queries.

Largest inner product becomes nearest distance by one extra coordinate, which
gives all stored vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflat.llm.staging import staged
from shopflat.sources.tables import read_table

BLOCK = 4096            # vectors, and queries, that meet in one task
LINKS = 16              # graph neighbours of a centroid


@dataclass(frozen=True)
class Centroids:
    points: np.ndarray      # (lists, dimensions + 1)
    graph: np.ndarray       # (lists, LINKS) nearest centroids of each
    length: float           # the length of all extended vectors

    def extend(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Stored vectors get the coordinate that fills them up; queries get 0
        and the same length, which doesn't change the order of their neighbours."""
        norms = np.einsum("ij,ij->i", vectors, vectors)
        if stored:
            extra = np.sqrt(np.maximum(self.length ** 2 - norms, 0))
            return np.column_stack([vectors, extra])
        return np.column_stack([vectors * (self.length / np.sqrt(norms))[:, None],
                                np.zeros(len(vectors))])

    def search(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distances (points, lists) of the centroids that the walk has seen and
        that lie within ``ratio`` of the nearest; infinite for all others."""
        seen = np.full((len(points), len(self.points)), np.inf)
        entry = np.arange(0, len(self.points), max(1, len(self.points) // 8))
        seen[:, entry] = np.linalg.norm(points[:, None] - self.points[entry], axis=2)
        done = np.zeros(seen.shape, dtype=bool)
        while True:
            limit = ratio * seen.min(axis=1, keepdims=True)
            rows, nodes = np.nonzero((seen <= limit) & ~done)
            if not rows.size:
                return np.where(seen <= limit, seen, np.inf)
            done[rows, nodes] = True
            near = np.zeros(seen.shape, dtype=bool)
            near[np.repeat(rows, self.graph.shape[1]), self.graph[nodes].ravel()] = True
            rows, nodes = np.nonzero(near & np.isinf(seen))
            seen[rows, nodes] = np.linalg.norm(points[rows] - self.points[nodes], axis=1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can take part."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")) \
        .where(F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def fit_centroids(vectors: DataFrame, size: int, count: int, lists: int, sample: int) -> Centroids:
    """k-means on about ``sample`` vectors, chosen by a hash of their ids."""
    part = max(1, count // sample)
    rows = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(part)) == 0) \
        .orderBy("vec_id").select("vector").toArrow()
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    data = _matrix(rows["vector"], size)
    blank = Centroids(np.empty((0, size + 1)), np.empty((0, 0), dtype=int), float(np.sqrt(longest)))
    data = np.unique(blank.extend(data, stored=True), axis=0)
    random = np.random.default_rng(1)
    lists = max(1, min(lists, len(data) // 32))
    points = data[random.choice(len(data), lists, replace=False)] if len(data) else \
        np.zeros((1, size + 1))
    for _ in range(8 if len(data) else 0):
        nearest = (np.einsum("ij,ij->i", points, points) - 2 * data @ points.T).argmin(axis=1)
        sums = np.zeros_like(points)
        np.add.at(sums, nearest, data)
        sizes = np.bincount(nearest, minlength=lists)
        points = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], points)
    apart = np.linalg.norm(points[:, None] - points[None], axis=2)
    return Centroids(points, apart.argsort(axis=1)[:, :LINKS + 1], blank.length)


def assign(vectors: DataFrame, centroids: Centroids, size: int, copies: int = 4,
           boundary: float = 1.1) -> DataFrame:
    """``list``, ``vec_id``, ``vector``: the posting lists of every vector.

    A vector joins up to ``copies`` lists whose centroids are within ``boundary``
    of the nearest, but none whose centroid is nearer to an already chosen one
    than to the vector: that list would be read together with the other anyway.
    """
    apart = np.linalg.norm(centroids.points[:, None] - centroids.points[None], axis=2)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                part = batch.slice(begin, BLOCK)
                found = centroids.search(
                    centroids.extend(_matrix(part["vector"], size), stored=True), boundary)
                rows, lists = [], []
                for row, order in enumerate(np.argsort(found, axis=1)[:, :4 * copies]):
                    chosen: list[int] = []
                    for node in order[np.isfinite(found[row, order])]:
                        if len(chosen) < copies and all(apart[node, c] > found[row, node]
                                                        for c in chosen):
                            chosen.append(int(node))
                    rows += [row] * len(chosen)
                    lists += chosen
                picked = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists, pa.int32()), picked["vec_id"], picked["vector"]],
                    names=["list", "vec_id", "vector"])

    return vectors.mapInArrow(place, "list int, vec_id long, vector array<double>")


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and exact score of each query's ``k`` best vectors."""
    out: list[tuple[np.ndarray, ...]] = []
    for begin in range(0, len(queries), 32):
        own, own_ids = queries[begin:begin + 32], query_ids[begin:begin + 32]
        rough = np.where(own_ids[:, None] == ids, -np.inf, own @ vectors.T)
        floor = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        slack = 1e-12 * (1 + np.linalg.norm(own, axis=1) * np.linalg.norm(vectors, axis=1).max())
        row, place = np.nonzero((rough >= (floor - slack)[:, None]) & np.isfinite(rough))
        # Equal vectors must score equally wherever they lie: sum each pair alone.
        score = (own[row] * vectors[place]).sum(axis=1)
        order = np.lexsort((ids[place], -score, row))
        row, place, score = row[order], place[order], score[order]
        first = np.searchsorted(row, row)
        top = np.arange(row.size) - first < k
        out.append((own_ids[row[top]], ids[place[top]], score[top]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


RESULT = "query_id long, vec_id long, score double"


def _found(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[pa.Array]:
    return [pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
            pa.array(found[2], pa.float64())]


def brute_force(vectors: DataFrame, queries: np.ndarray, query_ids: np.ndarray, size: int,
                k: int) -> DataFrame:
    """The true neighbours of a few queries: every block of vectors meets all of them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(_found(best_matches(
                    queries, query_ids, _matrix(batch["vector"], size),
                    batch["vec_id"].to_numpy(), k)), names=["query_id", "vec_id", "score"])

    return _top(vectors.mapInArrow(scan, RESULT), k)


def _measured_ratio(vectors: DataFrame, lists: DataFrame, is_query: Column, centroids: Centroids,
                    size: int, k: int, recall: float, tries: int) -> float:
    """The distance ratio whose lists hold ``recall`` of the true neighbours."""
    sample = vectors.where(is_query).orderBy(F.xxhash64("vec_id")).limit(tries).toArrow()
    if not sample.num_rows:
        return 1.0
    queries, ids = _matrix(sample["vector"], size), sample["vec_id"].to_numpy()
    true = brute_force(vectors, queries, ids, size, k)
    places = true.join(lists.select("vec_id", "list"), "vec_id") \
        .groupBy("query_id", "vec_id").agg(F.collect_set("list").alias("lists")).collect()
    away = centroids.search(centroids.extend(queries, stored=False), np.inf)
    away /= away.min(axis=1, keepdims=True)
    row = {int(q): i for i, q in enumerate(ids)}
    ratios = [away[row[r["query_id"]], r["lists"]].min() for r in places]
    return float(np.quantile(ratios, recall, method="higher")) + 1e-9 if ratios else 1.0


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.96,
                       lists: int = 256, sample: int = 20_000, tries: int = 200) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest of every query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` says which rows
    are queries. Null and zero vectors, those with null or non-finite parts and
    those of another length than most take no part. A query is never its own
    neighbour. Ties go to the smaller ``vec_id``. The centroids are fitted on
    about ``sample`` vectors and the ratio on ``tries`` queries; all are indexed.
    """
    spark = vectors.sparkSession
    vectors = staged(usable(vectors), "vectors")
    sizes = vectors.groupBy(F.size("vector").alias("size")).count() \
        .orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = sizes["size"]
    vectors = vectors.where(F.size("vector") == size)
    centroids = fit_centroids(vectors, size, sizes["count"], lists, sample)
    posted = staged(assign(vectors, centroids, size), "posting-lists")
    ratio = _measured_ratio(vectors, posted, is_query, centroids, size, k, recall, tries)
    counts = {r["list"]: r["count"] for r in posted.groupBy("list").count().collect()}
    held = np.array([counts.get(i, 0) for i in range(len(centroids.points))])
    blocks = F.array(*(F.lit(int(-(-n // BLOCK)) or 1) for n in held))
    queries = vectors.where(is_query)
    query_blocks = -(-queries.count() // BLOCK) or 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                part = batch.slice(begin, BLOCK)
                points = centroids.extend(_matrix(part["vector"], size), stored=False)
                chosen = np.isfinite(centroids.search(points, ratio))
                # Too few vectors in those lists: read the nearest that hold enough.
                for row in np.flatnonzero(chosen @ held < 8 * (k + 1)):
                    order = np.linalg.norm(centroids.points - points[row], axis=1).argsort()
                    enough = np.searchsorted(np.cumsum(held[order]), 8 * (k + 1)) + 1
                    chosen[row, order[:enough]] = True
                rows, nodes = np.nonzero(chosen)
                picked = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int32()), picked["vec_id"], picked["vector"]],
                    names=["list", "vec_id", "vector"])

    def block(name: str, many: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), many).cast("int").alias(name)

    def every(many: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), many - 1))

    own = F.get(blocks, F.col("list"))
    asked = queries.mapInArrow(route, "list int, vec_id long, vector array<double>") \
        .select("list", block("query_block", F.lit(query_blocks)), every(own).alias("block"),
                "vec_id", "vector")
    stored = posted.select("list", every(F.lit(query_blocks)).alias("query_block"),
                           block("block", own), "vec_id", "vector")

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table(_found(((), (), ())), names=["query_id", "vec_id", "score"])
        return pa.table(_found(best_matches(
            _matrix(left["vector"], size), left["vec_id"].to_numpy(),
            _matrix(right["vector"], size), right["vec_id"].to_numpy(), k)),
            names=["query_id", "vec_id", "score"])

    keys = ["list", "query_block", "block"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(meet, RESULT)
    return _top(found, k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
