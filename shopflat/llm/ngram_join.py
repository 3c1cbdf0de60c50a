"""Linking documents whose word runs overlap, exactly, by prefix filters.

A document is the set of its five-word runs; two documents link when the
overlap is at least 80 % of the union (Jaccard similarity). To find such pairs
without comparing all:

1. Every set is put in one global order, the same for all documents, with runs
   known to be common at the end. If two sets are similar enough, their
   prefixes (about a fifth of each set) must share a run. That holds for every
   global order, so a candidate pair has to share a prefix run under several
   orders, which differ in how they rank the runs, before it is verified.
   Where two sets first share a run, all else that they share comes later in the
   order. So a pair is left out if either set has too few runs from there on.
2. Documents with the same set are one class from the start.
3. Documents are compared with one leader per shared run first, and with others
   only while their components differ (see :func:`link_by_keys`), so a large
   group of near copies never costs all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.llm.components import link_by_keys
from shopflat.llm.staging import SMALL_BATCH, cut_by_text, narrowed, staged
from shopflat.llm.words import mix, shingles
from shopflat.sources.tables import read_table

PERCENT = 80           # least overlap, in percent of the union
ORDERS = 3             # global orders whose prefixes must share a run
COMMON_RUNS = 1 << 20  # the most frequent runs that the orders put last


def prefix_length(size: int) -> int:
    """Runs of a set's prefix: any similar set must share one of them."""
    return size - -(-PERCENT * size // 100) + 1


class CommonRuns:
    """How often the most frequent runs occur; all others count as rare."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        order = np.argsort(runs)
        self.runs, self.counts = runs[order], np.minimum(counts[order], (1 << 20) - 1)
        self.marks = np.zeros(1 << 22, dtype=bool)   # by the runs' top bits: skips most lookups
        self.marks[(self.runs >> np.uint64(42)).astype(np.int64)] = True

    def frequency(self, runs: np.ndarray) -> np.ndarray:
        result = np.zeros(runs.size, dtype=np.uint64)
        maybe = np.flatnonzero(self.marks[(runs >> np.uint64(42)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.runs, runs[maybe]), self.runs.size - 1)
        known = self.runs[at] == runs[maybe]
        result[maybe[known]] = self.counts[at[known]]
        return result

    def prefix(self, runs: np.ndarray, order: int) -> np.ndarray:
        """The first runs of the set under one of the global orders, in that order: by
        frequency, then by a hash that differs from order to order."""
        ranks = mix(runs ^ np.uint64(order * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(20)
        places = (self.frequency(runs) << np.uint64(44)) | ranks
        length = prefix_length(runs.size)
        first = np.argpartition(places, length - 1)[:length]
        return runs[first[np.argsort(places[first])]]


def common_runs(counts: DataFrame) -> CommonRuns:
    """The up to ``COMMON_RUNS`` most frequent runs of ``counts`` (``key``, ``n``)."""
    totals = staged(counts.groupBy("key").agg(F.sum("n").alias("n")), "run-counts")
    # The least count that leaves no more than COMMON_RUNS runs.
    tiers = totals.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n"))
    least, kept = 10_001, 0
    for tier in tiers.collect():
        kept += tier["count"]
        if kept > COMMON_RUNS:
            break
        least = tier["n"]
    table = totals.where(F.col("n") >= least).toArrow()
    return CommonRuns(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy())


def _set_id(runs: np.ndarray) -> int:
    """One number for the whole set (0 for the empty one)."""
    if not runs.size:
        return 0
    return int(mix(np.array([np.bitwise_xor.reduce(mix(runs)) + np.uint64(runs.size)]))
               .view(np.int64)[0])


def _described(docs: DataFrame, size: int) -> DataFrame:
    """In one pass, two kinds of rows (``is_run``, ``doc_id``, ``key``, ``n``).

    Every document with its set's id and size; and runs with how many sets of a
    batch hold them. Those seen once in a batch are left out: the counts only
    shape the global orders, and any order is right.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["is_run", "doc_id", "key", "n"]
        for batch in cut_by_text(batches, 16 << 20):
            sets = [shingles(t, size) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([False] * len(sets), pa.bool_()), batch["doc_id"],
                 pa.array([_set_id(s) for s in sets], pa.int64()),
                 pa.array([s.size for s in sets], pa.int64())], names=names)
            runs, many = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]),
                                   return_counts=True)
            runs, many = runs[many > 1].view(np.int64), many[many > 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([True] * runs.size, pa.bool_()), pa.nulls(runs.size, pa.int64()),
                 pa.array(runs), pa.array(many, pa.int64())], names=names)

    return docs.mapInArrow(describe, "is_run boolean, doc_id long, key long, n long")


def _prefixes(docs: DataFrame, size: int, common: CommonRuns) -> DataFrame:
    """(key, id, place): every run in a set's prefix under the first order, the set, and
    how many of its runs come before.

    A set that a task has seen before is not repeated.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in cut_by_text(batches):
            heads, ids = [np.empty(0, np.uint64)], [0]
            for text in batch["text"].to_pylist():
                runs = shingles(text, size)
                if runs.size and (own := _set_id(runs)) not in seen:
                    seen.add(own)
                    heads.append(common.prefix(runs, 0))
                    ids.append(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(heads).view(np.int64)),
                 pa.array(np.repeat(np.array(ids, dtype=np.int64), [h.size for h in heads])),
                 pa.array(np.concatenate([np.arange(h.size, dtype=np.int32) for h in heads]))],
                names=["key", "id", "place"])

    return docs.select("text").mapInArrow(prefixes, "key long, id long, place int")


def may_first_share(size: Column, rest: Column, other_size: Column, other_rest: Column) -> Column:
    """Whether two sets can be similar if the first run that they share is one with so many
    runs (``rest``) of either set from there on."""
    return (100 + PERCENT) * F.least(rest, other_rest) >= PERCENT * (size + other_size)


def sketch(runs: np.ndarray) -> np.ndarray:
    """How many runs start with each value of their top bits; some eight each.

    The counts of two sets can't differ by more than the sets do.
    """
    bits = max(1, int(runs.size).bit_length() - 3)
    counts = np.bincount((runs >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return counts.astype(np.uint16)


def may_be_similar(x: np.ndarray, y: np.ndarray) -> bool:
    """False only if the sketched sets can't overlap by ``PERCENT``."""
    while x.size > y.size:
        x = x.reshape(-1, 2).sum(axis=1)
    while y.size > x.size:
        y = y.reshape(-1, 2).sum(axis=1)
    total = int(x.sum()) + int(y.sum())
    apart = int(np.abs(x.astype(np.int64) - y).sum())
    return (100 + PERCENT) * apart <= (100 - PERCENT) * total


def _whole_sets(docs: DataFrame, size: int, shape: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``set_id`` and ``value``: what ``shape`` makes of each document's set."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_text(batches):
            sets = [s for s in (shingles(t, size) for t in batch["text"].to_pylist()) if s.size]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.int64()),
                 pa.array([shape(s).tobytes() for s in sets], pa.binary())],
                names=["set_id", "value"])

    return docs.select("text").mapInArrow(whole, "set_id long, value binary")


def _paired(pairs: DataFrame, sets: DataFrame, kind: type,
            keep: Callable[[np.ndarray, np.ndarray], bool]) -> DataFrame:
    """The pairs (a, b) of set ids whose two values in ``sets`` pass ``keep``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = pa.array([keep(*(np.frombuffer(v.as_buffer(), dtype=kind) for v in pair))
                             for pair in zip(batch["x"], batch["y"])], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"].filter(kept), batch["b"].filter(kept)],
                                             names=["a", "b"])

    return pairs.join(sets.select(F.col("set_id").alias("a"), F.col("value").alias("x")), "a") \
        .join(sets.select(F.col("set_id").alias("b"), F.col("value").alias("y")), "b") \
        .select("a", "b", "x", "y").mapInArrow(judge, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, owners: DataFrame, sketches: DataFrame, size: int,
              common: CommonRuns) -> DataFrame:
    """The pairs (a, b) of set ids that are similar enough: those that pass the
    small sketches, then the prefixes of the other orders, then the whole sets.

    Whole sets are large, so only those of the pairs left are made, from a text
    that has them (``owners``).
    """

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        return all(np.intersect1d(common.prefix(x, k), common.prefix(y, k), True).size
                   for k in range(1, ORDERS)) and _similar(x, y)

    near = staged(_paired(pairs, sketches, np.uint16, may_be_similar), "near-pairs", SMALL_BATCH)
    ids = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = narrowed(docs, staged(owners.join(ids, "set_id"), "near-documents"), "doc_id")
    return _paired(near, _whole_sets(texts, size, lambda s: s), np.uint64, similar)


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    both = np.intersect1d(x, y, assume_unique=True).size
    return 100 * both >= PERCENT * (x.size + y.size - both)


def link_documents(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``
    (``doc_id``, ``text``; other columns are ignored).

    Words are runs of anything but space and the ASCII control spaces, A to Z in
    lower case; a text of fewer than ``size`` words is one run. Null and blank
    texts have no runs and link with nothing. ``component_id`` is the smallest
    ``doc_id`` reachable over links. Rows that repeat a ``doc_id`` are judged
    one by one; rows without one link with nothing and have no ``component_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = staged(_described(docs, size), "shingle-sets")
    common = common_runs(described.where("is_run"))
    known = described.where("not is_run").selectExpr("doc_id", "key AS set_id", "n AS n_shingles")
    # One exchange by run serves both finding the shared ones and selecting them. It is the
    # same for both only if neither gets a filter of its own, so the nulls of joins go first.
    prefixes = _prefixes(docs.where("doc_id is not null"), size, common) \
        .where("key is not null and id is not null").repartition("key")
    shared = prefixes.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")) \
        .where("low < high").select("key")
    sizes = known.select(F.col("set_id").alias("id"), F.col("n_shingles").alias("size")).distinct()
    postings = staged(prefixes.join(shared, "key").distinct().join(sizes, "id")
                      .select("key", "id", "size", (F.col("size") - F.col("place")).alias("rest")),
                      "shared-prefix-runs")
    owners = staged(known.join(postings.select(F.col("id").alias("set_id")).distinct(), "set_id",
                               "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")),
                    "set-owners")
    sketches = staged(_whole_sets(narrowed(docs, owners, "doc_id"), size, sketch), "sketches")
    groups = link_by_keys(postings, PERCENT / 100, lambda pairs: _verified(
        pairs, docs, owners, sketches, size, common), may_first_share=may_first_share)
    grouped = known.where("doc_id is not null and n_shingles > 0") \
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = known.where("doc_id is null or n_shingles = 0") \
        .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.join(least, "component").select("doc_id", "n_shingles", "component_id") \
        .unionByName(alone)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of documents that it links with."""
    return link_documents(read_table(spark, tables_dir, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that have the smallest ``doc_id`` of
    their group of near duplicates."""
    first = link_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, docs["doc_id"] == first["doc_id"], "left_semi")
