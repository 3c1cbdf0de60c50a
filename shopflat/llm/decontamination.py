"""Finding benchmark passages in documents, also slightly edited ones.

Both sides are compared in lower case with every run of other characters than
letters and digits as one space. Then:

1. a text and an item line up wherever they share short runs of characters. A
   passage within the allowed edits keeps many such runs, and all at nearly the
   same distance between their places in the text and in the item;
2. wherever enough of them meet, the exact edit distance between the item and the
   most similar stretch of text there decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.sources.tables import read_table

SEED = 8                      # characters of a shared run
PER_RUN = 12                  # characters of an item for each shared run asked for
LEAST_LENGTH = 16             # characters of the shortest item looked for
ITEMS_PER_PASS = 20_000       # items whose runs are held by a task at once
_PRIME = np.uint64(0x100000001B3)


def plain(text: Column) -> Column:
    """Lower case, with everything but letters and digits as single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def seeds(codes: np.ndarray) -> np.ndarray:
    """The hash of every run of ``SEED`` characters (a power of two)."""
    if codes.size < SEED:
        return np.empty(0, dtype=np.uint64)
    total, power, width = codes.astype(np.uint64) + np.uint64(1), _PRIME, 1
    with np.errstate(over="ignore"):
        while width < SEED:
            total = total[:-width] * power + total[width:]
            power, width = power * power, width * 2
    return total ^ (total >> np.uint64(31))


def letter_places(item: str) -> dict[str, int]:
    """For each character a number with a bit set for each of its places."""
    places: dict[str, int] = {}
    for k, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << k
    return places


def nearest_end(places: dict[str, int], size: int, text: str, anchored: bool = False) -> tuple[int, int]:
    """The fewest edits between an item and a stretch of ``text``, and where that ends.

    The stretch may start anywhere, or only where the text does if ``anchored``. One
    step for each character updates a whole column of the edit table, held as the bits
    of two numbers (Myers' algorithm).
    """
    every, top = (1 << size) - 1, 1 << size - 1
    up, down, edits, best = every, 0, size, (size, 0)
    for end, same in enumerate(map(places.get, text, repeat(0)), 1):
        across = ((same & up) + up ^ up) | same
        more, less = down | every & ~(across | up), up & across
        if more & top:
            edits += 1
        elif less & top:
            edits -= 1
            if edits < best[0]:
                best = edits, end
        more = more << 1 | anchored
        same |= down
        up, down = (less << 1 | ~(same | more)) & every, more & same & every
    return best


def joined_bands(found: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Item, first and last band of each row of neighbouring bands in sorted ``found``.

    Neighbouring bands share most of their text, which is then read once for all.
    """
    begin = 0
    for k, (item, band) in enumerate(found, 1):
        if k == len(found) or found[k] != (item, band + 1):
            yield item, found[begin][1], band
            begin = k


def _search(docs: DataFrame, items: list[tuple[int, str]], most_edits: float) -> DataFrame:
    """The best place of each item in each row of ``docs`` (``doc_id``, ``plain``)."""
    runs = [seeds(_codes(text)) for _, text in items]
    keys = np.concatenate(runs)
    order = np.argsort(keys, kind="stable")
    keys, starts, counts = np.unique(keys[order], return_index=True, return_counts=True)
    place = np.concatenate([np.arange(r.size) for r in runs])[order]
    number = np.repeat(np.arange(len(items)), [r.size for r in runs])[order]
    sizes = np.array([len(text) for _, text in items])
    allowed = np.floor(sizes * most_edits + 1e-9).astype(np.int64)
    marked = np.zeros(1 << 22, dtype=bool)
    last = np.uint64(len(marked) - 1)
    marked[(keys & last).view(np.int64)] = True

    def likely(text: str) -> list[tuple[int, int]]:
        """Items and bands of distances, one band as wide as the allowed edits."""
        own = seeds(_codes(text))
        at = np.flatnonzero(marked[(own & last).view(np.int64)])
        key = np.minimum(np.searchsorted(keys, own[at]), keys.size - 1)
        known = keys[key] == own[at]
        at, low, many = at[known], starts[key[known]], counts[key[known]]
        # Each hit with every item run of the same hash.
        hit = np.repeat(np.arange(at.size), many)
        run = np.arange(hit.size) - np.repeat(np.cumsum(many) - many, many) + low[hit]
        item = number[run]
        band = (at[hit] - place[run]) // (allowed[item] + 1)
        # The runs of a passage lie in one band or two neighbours.
        both = np.concatenate([item, item]) << 32 | np.concatenate([band, band - 1]) + (1 << 31)
        found, count = np.unique(both, return_counts=True)
        found = found[count >= np.maximum(sizes[found >> 32] // PER_RUN, 1)]
        return list(zip((found >> 32).tolist(), ((found & (1 << 32) - 1) - (1 << 31)).tolist()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters: dict[int, dict[str, int]] = {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["plain"].to_pylist()):
                best: dict[int, tuple[int, int]] = {}
                for item, band, last_band in joined_bands(likely(text or "")):
                    item_id, wanted = items[item]
                    if item not in letters:
                        letters[item] = letter_places(wanted)
                    width = int(allowed[item]) + 1
                    first = max(band * width, 0)
                    near = text[first:(last_band + 2) * width + len(wanted)]
                    edits, end = nearest_end(letters[item], len(wanted), near)
                    if edits < width:
                        _, size = nearest_end(letter_places(wanted[::-1]), len(wanted),
                                              near[:end][::-1], anchored=True)
                        found = edits, first + end - size
                        best[item] = min(best.get(item, found), found)
                rows += [(doc_id, items[item][0], start, edits) for item, (edits, start) in best.items()]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32()))],
                names=["doc_id", "item_id", "start", "edits"])

    return docs.mapInArrow(search, "doc_id long, item_id long, start long, edits int")


def find_passages(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.15) -> DataFrame:
    """Where ``docs`` (``doc_id``, ``text``) hold items of ``benchmark`` (``item_id``, ``text``).

    One row per document and item within ``most_edits`` edits per character of
    the item: ``doc_id``, ``item_id``, ``start`` (in the plain text), ``edits``.
    Null texts, and items of fewer than ``LEAST_LENGTH`` plain characters, match nothing;
    repeated rows count once. Items are taken in blocks of ``ITEMS_PER_PASS``,
    with one pass over the documents each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), plain(F.col("text")).alias("plain"))
    rows = ((r[0], r[1]) for r in benchmark.select("item_id", plain(F.col("text"))).distinct()
            .toLocalIterator() if r[1] and len(r[1]) >= LEAST_LENGTH)
    found = None
    while block := list(islice(rows, ITEMS_PER_PASS)):
        near = _search(texts, block, most_edits)
        found = near if found is None else found.unionByName(near)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, start long, edits int")
    return found.groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "start")).alias("best")) \
        .select("doc_id", "item_id", "best.start", "best.edits")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits."""
    return find_passages(read_table(spark, tables_dir, "documents"),
                         read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    found = find_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, docs["doc_id"] == found["doc_id"], "left_anti")
