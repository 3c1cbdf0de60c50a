"""Removing every byte that lies in a long string which also occurs elsewhere.

Ordering all suffixes of a corpus at once needs several times its size. Here only
suffixes that can have a long tie are looked at, bucket by bucket:

1. A cover sample is taken of every text: in each stretch as long as a wanted
   repeat, the half-length string with the smallest hash. Like a difference
   cover it has a member at the same offset in any two equal stretches, and it
   is far smaller than the text (about one place in a hundred). Samples are named
   and counted first.
2. Suffixes whose sample occurs once can't repeat. The others are bucketed by
   sample and offset, 16 neighbouring suffixes to a bucket. What all 16 have in
   common, and what they span together, get names as well: if the span repeats,
   all 16 do; if not even the common part repeats, none does.
3. Only in the buckets left undecided, at the ends of repeats, are the suffixes
   named one by one.

Names are 64-bit hashes of the strings' bytes. All counting is by name, so a
passage that very many documents share is counted before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.llm.staging import narrowed, staged
from shopflat.llm.words import mix
from shopflat.sources.tables import read_table

CELL = 16          # suffixes of one bucket
FILTER_BITS = 25   # size of the filter of repeated samples
_BASE = 0x9E3779B97F4A7C15
_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(7)) * np.uint64(_BASE))
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


class Text:
    """A text whose substrings of any length can be named at once."""

    def __init__(self, data: bytes, length: int):
        self.size, self.length = len(data), length
        self.starts = max(0, self.size - length + 1)
        if self.starts:
            powers = np.cumprod(np.full(self.size, _BASE, dtype=np.uint64))
            self.back = np.cumprod(np.full(self.starts + length, _INVERSE, dtype=np.uint64))
            sums = np.cumsum(_VALUES[np.frombuffer(data, dtype=np.uint8)] * powers)
            self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), sums])

    def names(self, begin: np.ndarray, end: np.ndarray | int) -> np.ndarray:
        """The names of the substrings from ``begin`` to before ``end``."""
        size = np.asarray(end - begin, dtype=np.uint64)
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin] + size)

    def samples(self) -> np.ndarray:
        """The place of the cover sample inside each string of ``length`` bytes."""
        half = self.length // 2
        place = np.arange(self.size - half + 1, dtype=np.int64)
        least = (self.names(place, place + half) & np.uint64(0xFFFFFFFF00000000)) \
            | place.astype(np.uint64)
        width, window = 1, self.length - half + 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = window - width
        least = np.minimum(least[:least.size - rest], least[rest:]) if rest else least
        return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def sample_names(self, places: np.ndarray) -> np.ndarray:
        return self.names(places, places + self.length // 2)


def _each_text(docs: DataFrame, columns: str, types: list[pa.DataType], length: int,
               work: Callable[..., list[np.ndarray] | None]) -> DataFrame:
    """Rows that ``work(text, *other columns)`` gives for every row of ``docs``."""
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                text = Text((values[0] or "").encode("utf-8", "surrogatepass"), length)
                if text.starts and (rows := work(text, *values[1:])) is not None:
                    found.append(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c) if c else [], t)
                 for c, t in zip(list(zip(*found)) or [()] * len(types), types)], names=names)

    return docs.mapInArrow(run, columns)


def _sampled(text: Text) -> list[np.ndarray]:
    names, counts = np.unique(text.sample_names(np.unique(text.samples())), return_counts=True)
    return [names.view(np.int64), counts]


def _cells(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of a text: first suffix, end, aligned start and sample place."""
    owner = text.samples()
    place = np.arange(text.starts)
    shift = (text.length // CELL + 1) * CELL
    aligned = owner + (place - owner + shift) // CELL * CELL - shift
    begin = np.flatnonzero((np.diff(aligned, prepend=aligned[0] - 1) != 0)
                           | (np.diff(owner, prepend=-1) != 0))
    return begin, np.append(begin[1:], text.starts), aligned[begin], owner[begin]


def _cell_names(text: Text, row: int, marks: np.ndarray) -> list[np.ndarray] | None:
    begin, end, aligned, owner = _cells(text)
    slot = (text.sample_names(owner) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    maybe = np.flatnonzero((marks[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1)
    if not maybe.size:
        return None
    span = text.names(begin[maybe], end[maybe] - 1 + text.length)
    common = text.names(aligned[maybe] + CELL - 1, aligned[maybe] + text.length)
    return [span.view(np.int64), common.view(np.int64), np.full(maybe.size, row), begin[maybe]]


def _single_names(text: Text, row: int, cells: list[int]) -> list[np.ndarray] | None:
    begin, end, _, _ = _cells(text)
    undecided = np.isin(begin, np.array([-1 - c for c in cells if c < 0], dtype=np.int64))
    if not undecided.any():
        return None
    places = np.concatenate([np.arange(a, b) for a, b in zip(begin[undecided], end[undecided])])
    return [text.names(places, places + text.length).view(np.int64),
            np.full(places.size, row), places]


def _repeated(names: DataFrame) -> DataFrame:
    """Per row of the documents, the places whose name occurs more than once."""
    again = names.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    return names.join(again, "name").groupBy("row").agg(F.collect_set("place").alias("places"))


def _judged(cells: DataFrame) -> DataFrame:
    """Per row of the documents, its buckets: those that repeat whole by their first
    suffix, those whose suffixes must be named one by one by -1 less that.

    The latter are the buckets whose common part occurs in different spans; of
    each span that repeats, one bucket stands for all.
    """
    here = F.struct("row", "place")
    spans = cells.groupBy("span").agg(F.count(F.lit(1)).alias("n"), F.min(here).alias("first"))
    mixed = cells.groupBy("common").agg(F.min("span").alias("low"), F.max("span").alias("high")) \
        .where("low < high").select("common", F.lit(True).alias("mixed"))
    known = cells.join(spans, "span").join(mixed, "common", "left")
    whole = F.when(F.col("n") > 1, F.col("place"))
    open_ = F.when(F.col("mixed") & ((F.col("n") == 1) | (F.col("first") == here)),
                   -1 - F.col("place"))
    return known.select("row", F.explode(F.array_compact(F.array(whole, open_))).alias("place")) \
        .groupBy("row").agg(F.collect_set("place").alias("places"))


def removed_runs(text: Text, cells: list[int] | None, singles: list[int] | None) -> np.ndarray:
    """The (begin, end) of the maximal byte runs covered by repeats."""
    begin, end, _, _ = _cells(text)
    whole = np.isin(begin, np.array([c for c in cells or () if c >= 0], dtype=np.int64))
    single = np.array(sorted(singles or ()), dtype=np.int64)
    first = np.concatenate([begin[whole], single])
    last = np.concatenate([end[whole], single + 1]) - 1 + text.length
    order = np.argsort(first)
    first, last = first[order], np.maximum.accumulate(last[order]) if order.size else last
    opens = np.flatnonzero(np.append(True, first[1:] > last[:-1])) if order.size else order
    return np.stack([first[opens], last[np.append(opens[1:], order.size) - 1]], axis=1) \
        if order.size else np.empty((0, 2), dtype=np.int64)


def row_key() -> Column:
    """Names a row by its id and text; equal rows are copies of each other."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``row``, ``runs`` and ``kept`` for every row of ``docs`` that holds repeats.

    ``docs`` has ``doc_id`` and ``text``; ``row`` is :func:`row_key`, ``runs`` the
    removed (begin, end) in bytes and ``kept`` the bytes left. A byte goes if a
    string of ``length`` bytes around it also starts anywhere else, in the same
    text or another; overlaps count. Null and shorter texts hold no repeats.
    """
    texts = docs.select(F.col("text").cast("string"), row_key().alias("row"))
    types = [pa.int64(), pa.int64(), pa.int64()]
    samples = _each_text(texts.select("text"), "name long, n long", types[:2], length, _sampled)
    # By the low bits: samples are minimums, so their high bits are small.
    slot = F.col("name").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"),
                          slot.bitwiseAND(F.lit(31)).cast("int"))
    again = samples.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1") \
        .groupBy(F.shiftright(slot, 5).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
    marks[again["word"].to_numpy()] = again["bits"].to_numpy().astype(np.uint32)

    columns = "name long, row long, place long"
    buckets = staged(_each_text(texts, "span long, common long, row long, place long",
                                [pa.int64()] * 4, length, partial(_cell_names, marks=marks)),
                     "buckets")
    cells = staged(_judged(buckets), "repeated-buckets")
    open_texts = narrowed(texts, cells, "row").join(cells, "row").select("text", "row", "places")
    singles = staged(_each_text(open_texts, columns, types, length, _single_names), "suffix-names")
    ends = staged(_repeated(singles).withColumnRenamed("places", "singles"), "repeated-suffixes")
    found = open_texts.join(ends, "row", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans, kept = [], [], []
            for row, value, places, single in zip(*(batch[c].to_pylist() for c in (
                    "row", "text", "places", "singles"))):
                data = value.encode("utf-8", "surrogatepass")
                runs = removed_runs(Text(data, length), places, single).tolist()
                bounds = [0, *(x for run in runs for x in run), len(data)]
                rows.append(row)
                spans.append([{"begin": a, "end": b} for a, b in runs])
                kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["row", "runs", "kept"])

    return found.mapInArrow(cut, "row long, runs array<struct<begin: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that repeat."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeats(docs).dropDuplicates(["row"]).select(
        "row", F.size("runs").cast("long").alias("n_spans"),
        F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
        .alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", row_key().alias("row"),
                        F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("whole_sha256"))
    return whole.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
