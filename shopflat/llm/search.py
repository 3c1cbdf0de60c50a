"""Ranked lexical search for many items at once, sharing work between them.

Every document gets a score for every item: the sum over the item's terms of a whole
number that grows with the term's rarity and its occurrences in the document. Items
have many terms in common, so these sums overlap. They are planned once per block of
items as a graph of additions:

* terms are ordered by the number of items that hold them, and the order is cut into
  groups of neighbours;
* the terms that an item has of a group form a set. Equal sets, and equal beginnings of
  sets, are one node however many items have them, each node one addition;
* an item's score is the sum of its sets.

The documents are read twice: once to count the terms that the items ask for, once to
add up scores. Each task keeps the best documents of every item, so only those move.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflat.llm.staging import staged
from shopflat.llm.words import hash_texts
from shopflat.sources.tables import read_table

ITEMS = 512        # items answered in one pass over the documents
GROUP = 8          # neighbouring terms whose subsets are shared
CELLS = 2 << 20    # partial sums held at a time: nodes times documents

# Terms are made of ASCII letters, digits and all characters beyond ASCII.
BREAKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


class SharedSums:
    """The sums of many items' terms as a graph of additions.

    ``items`` has each item's terms with their repeats. A leaf is a term taken so many
    times (``leaf_terms``, ``leaf_repeats``); ``levels`` lists further nodes as parent,
    leaf and own place; ``parts`` and ``starts`` hold the nodes that each item adds up.
    """

    def __init__(self, items: list[Counter]):
        holders: dict[tuple[int, int], list[int]] = {}
        for i, terms in enumerate(items):
            for leaf in terms.items():
                holders.setdefault(leaf, []).append(i)
        # Terms of the same items become neighbours.
        leaves = sorted(holders, key=lambda leaf: (-len(holders[leaf]), holders[leaf], leaf))
        self.leaf_terms = np.array([t for t, _ in leaves], dtype=np.int64)
        self.leaf_repeats = np.array([n for _, n in leaves], dtype=np.int64)
        sets: list[dict[int, tuple[int, ...]]] = [{} for _ in items]
        for place, leaf in enumerate(leaves):
            for i in holders[leaf]:
                sets[i][place // GROUP] = (*sets[i].get(place // GROUP, ()), place)
        nodes = {(place,): place for place in range(len(leaves))}
        levels: list[list[tuple[int, int, int]]] = [[] for _ in range(GROUP - 1)]
        for own in sets:
            for members in own.values():
                for size in range(2, len(members) + 1):
                    if members[:size] not in nodes:
                        nodes[members[:size]] = len(nodes)
                        levels[size - 2].append((nodes[members[:size - 1]], members[size - 1],
                                                 nodes[members[:size]]))
        self.size = len(nodes)
        self.levels = [np.array(level).T for level in levels if level]
        parts = [[nodes[members] for members in own.values()] for own in sets]
        self.parts = np.array([node for own in parts for node in own], dtype=np.int64)
        self.starts = np.cumsum([0] + [len(own) for own in parts[:-1]])

    def add_up(self, term_scores: np.ndarray) -> np.ndarray:
        """Scores by item and document from those by term and document."""
        sums = np.empty((self.size, term_scores.shape[1]), dtype=np.int64)
        sums[:len(self.leaf_terms)] = term_scores[self.leaf_terms] * self.leaf_repeats[:, None]
        for parents, leaves, places in self.levels:
            sums[places] = sums[parents] + sums[leaves]
        return np.add.reduceat(sums[self.parts], self.starts, axis=0)


def _asked_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document: ``doc_id``, its number of terms ``n``, and of those in ``terms``
    the places there and how often each occurs."""
    wanted = pa.array(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.zeros(len(batch), dtype=np.int64)
            pairs = []
            for hashes, owner in hash_texts(batch["text"].to_pylist(), BREAKS):
                n += np.bincount(owner, minlength=len(n))
                at = pc.index_in(pa.array(hashes), wanted)
                known = at.is_valid().to_numpy(zero_copy_only=False)
                pairs.append(owner[known] * len(terms) + at.drop_null().to_numpy())
            pairs, tf = np.unique(np.concatenate(pairs or [n[:0]]), return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(n) + 1) * len(terms)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(n),
                pa.ListArray.from_arrays(ends, (pairs % len(terms)).astype(np.int32)),
                pa.ListArray.from_arrays(ends, tf.astype(np.int64))],
                names=["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<long>")


class _Best:
    """The ``top`` highest-scoring documents of each item so far, ties by smaller id."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, dtype=np.int64)  # what a document needs to be among them
        self.rows = np.empty((3, 0), dtype=np.int64)  # item, score, doc_id

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        item, doc = np.nonzero(scores >= self.least[:, None])
        rows = np.concatenate([self.rows, [item, scores[item, doc], ids[doc]]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.least)))
        rank = np.arange(rows.shape[1]) - first[rows[0]]
        self.rows = rows[:, rank < self.top]
        last = rows[:, rank == self.top - 1]
        self.least[last[0]] = last[1]


def _search_block(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """:func:`search` for a bounded number of items, given as (id, text)."""
    found: list[Counter] = [Counter() for _ in items]
    for hashes, owner in hash_texts([text for _, text in items], BREAKS):
        for i, term in zip(owner.tolist(), hashes.tolist()):
            found[i][term] += 1
    kept = [i for i, terms in enumerate(found) if terms]
    terms = sorted({term for own in found for term in own})
    place = {term: i for i, term in enumerate(terms)}
    sums = SharedSums([Counter({place[t]: n for t, n in found[i].items()}) for i in kept]) \
        if kept else None
    counted = staged(_asked_terms(docs, np.array(terms, dtype=np.uint64)), "asked-terms")
    holding, total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    df = np.zeros(len(terms), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * holding + 2) / (2 * int(n) + 1)))
                        for n in df], dtype=np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(kept), top)
        step = max(1, CELLS // sums.size)
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                n = part["n"].to_numpy()
                m = 100 - 75 + 75 * n * holding // total
                held = part["terms"].flatten().to_numpy()
                doc = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy())
                tf = part["tf"].flatten().to_numpy()
                by_term = np.zeros((len(terms), len(part)), dtype=np.int64)
                by_term[held, doc] = weights[held] \
                    * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
                best.add(sums.add_up(by_term), part["doc_id"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(row) for row in best.rows],
                                         names=["item", "score", "doc_id"])

    if not kept or not total:
        return docs.sparkSession.createDataFrame(
            [], "item long, score long, doc_id long, rank int")
    best = counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)) \
        .mapInArrow(score, "item long, score long, doc_id long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.withColumn("item", F.element_at(F.lit(kept), (F.col("item") + 1).cast("int"))
                             .cast("long"))


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) with the highest scores above 0 for
    each item (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Equal scores go by ascending ``doc_id``. Upper-case ASCII letters count as lower-case
    ones. Null and empty texts have no terms: such items get no rows, such documents are
    never found and don't count. Documents without an id count but are not returned.
    Repeated items are answered once; repeated documents each take a rank. Items are
    answered in blocks of bounded size, each with passes of its own over the documents.
    """
    spark = docs.sparkSession
    items = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    blocks = items.count() // ITEMS + 1
    dealt = items.withColumn("_block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    answer = None
    for block in range(blocks):
        rows = [tuple(r) for r in dealt.where(F.col("_block") == block).drop("_block").collect()]
        if not rows and answer is not None:
            continue
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)],
                                      f"item long, item_id {items.schema[0].dataType.simpleString()}")
        own = staged(_search_block(docs, rows, top).join(names, "item")
                     .select("item_id", "rank", "doc_id", "score"), "ranked-documents")
        answer = own if answer is None else answer.unionByName(own)
    return answer


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item by their words."""
    return search(read_table(spark, tables_dir, "documents"),
                  read_table(spark, tables_dir, "benchmark"))
