"""Scoring documents with a language model: prediction by partial matching.

The model is a trie of byte contexts with the counts of the bytes that followed them.
A byte is predicted from the longest known context. If it never followed there, the
model escapes to the next shorter context, leaves out the symbols already ruled out,
and ends at equal chances for all bytes. Every different symbol of a context gives a part
of one count to the escape. Shorter contexts count what the longer ones had to ask them
for: in how many different longer contexts a symbol occurred. A text counts as its lower-cased words with one space between
them and an end symbol.

The trie holds every context of the training texts, so it grows with them and no task
ever has all of it:

1. documents are compressed and dealt into blocks of bounded size, and each block counts its
   different byte runs (a context and the byte after it) and words;
2. the counts are summed over all blocks. Symbols that followed a context also
   followed all shorter ones, so what exclusion takes away is one sum per context.
   That gives every run its final probability, level by level with joins;
3. each block gets the values of its own runs back and sums them up per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflat.llm.staging import staged
from shopflat.llm.words import hash_words
from shopflat.sources.tables import read_table

ORDER = 5                  # bytes of context; six bytes a run fit a whole number
BLOCK_BYTES = 96 << 20     # text that one task scores at a time, compressed
PIECE_BYTES = 1 << 19      # of it, what is held as numbers at a time
SORTED_KEYS = 2 << 20      # keys gathered before equal ones are summed up
SYMBOLS = 257              # all bytes and the end
ESCAPE = 0.35              # of one count, for every different symbol of a context
START, END = b"\xff", b"\xfe"   # bytes that no UTF-8 text has
# Keys of words are below zero, those of byte runs above.
WORD_BIT = np.uint64(1 << 63)
END_WORD = -1
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\r\x0b\x0c",
                         b"abcdefghijklmnopqrstuvwxyz     ")


def _words_only(text: str | None) -> bytes:
    """Lower-cased words with single spaces between them."""
    data = (text or "").encode("utf-8", "replace").translate(_CLEAN).strip()
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return data


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by its words, compressed, and their ``size`` in bytes."""
    for batch in batches:
        words = [_words_only(text) for text in batch["text"].to_pylist()]
        packed = [pa.compress(w, codec="zstd", asbytes=True) for w in words]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["held_out"], batch["block"],
             pa.array([len(w) for w in words], pa.int64()), pa.array(packed, pa.binary())],
            names=["doc_id", "held_out", "block", "size", "words"])


def _keys(docs: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of byte runs and words in packed documents, each with its document's
    place in the table. Only a few documents are unpacked at a time."""
    held: list[bytes] = []
    size = first = 0
    for i, (length, words) in enumerate(zip(docs["size"].to_numpy(), docs["words"])):
        held.append(pa.decompress(words.as_buffer(), int(length), "zstd", asbytes=True))
        size += length
        if size >= PIECE_BYTES or i == len(docs) - 1:
            for keys, owner in _pieces(held):
                yield keys, owner + first
            held, size, first = [], 0, i + 1


def _pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of texts, each with its text's place in the list. A piece of a long text
    ends between words, so no word or run is lost or counted twice."""
    stream = b"".join(part for text in texts for part in (START * ORDER, text, END))
    data = np.frombuffer(stream, dtype=np.uint8)
    ends = np.flatnonzero(data == END[0])
    at = 0
    while at < len(data):
        to = at + PIECE_BYTES
        if to < len(data):
            to = max(stream.rfind(b" ", at, to), stream.rfind(END, at, to)) + 1
            if to == 0:  # one word longer than a piece
                stops = [x for x in (stream.find(b" ", at), stream.find(END, at)) if x >= 0]
                to = min(stops) + 1
        to = min(to, len(data))
        own, before = data[at:to], data[max(0, at - ORDER):at]
        runs = np.zeros(len(own), dtype=np.uint64)
        seen = np.concatenate([np.full(ORDER - len(before), START[0], np.uint8), before, own])
        for back in range(ORDER + 1):
            runs |= seen[ORDER - back:len(seen) - back].astype(np.uint64) << np.uint64(8 * back)
        real = np.flatnonzero(own != START[0])
        starts, words = hash_words(np.where(own >= END[0], np.uint8(32), own))
        stops = np.flatnonzero(own == END[0])
        keys = np.concatenate([runs[real].view(np.int64), (words | WORD_BIT).view(np.int64),
                               np.full(len(stops), END_WORD)])
        yield keys, np.searchsorted(ends, at + np.concatenate([real, starts, stops]))
        at = to


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, sorted, with the sums of their numbers."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n[order], first)


def _tallied(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys where ``training`` holds with their number, then the different
    others with 0, so a key may come twice.

    Sorting keys alone takes a fraction of the time of sorting their places."""
    tallies = []
    for part, each in ((keys[training], 1), (keys[~training], 0)):
        part.sort()
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[:len(part)])
        tallies.append((part[first], np.diff(first, append=len(part)) * each))
    return tuple(map(np.concatenate, zip(*tallies)))


def _count_block(block: tuple, docs: pa.Table) -> pa.Table:
    """Every different key of the block with its number in training documents."""
    training = ~docs["held_out"].to_numpy()
    counts: list[tuple[np.ndarray, np.ndarray]] = []  # of different keys
    fresh = SORTED_KEYS
    for keys, owner in _keys(docs):
        counts.append(_tallied(keys, training[owner]))
        fresh -= len(counts[-1][0])
        if fresh < 0:  # sum up when as much is new as there was, so rarely
            counts = [_summed(*map(np.concatenate, zip(*counts)))]
            fresh = max(SORTED_KEYS, len(counts[0][0]))
    keys, n = _summed(*map(np.concatenate, zip(*counts)))
    return pa.table({"block": np.full(len(keys), block[0].as_py()), "key": keys, "n": n})


def _run_scores(counted: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability of a run's last byte, for byte runs
    with their number ``n`` in training texts.

    A level's rows know how often the symbol followed the context (``n``), how often any
    did (``all``), how many different ones (``kinds``), and ``rest``: the symbol's log10
    probability once the context's own symbols are ruled out."""

    def level_of(order: int) -> DataFrame:
        if order == ORDER:
            return counted.select(F.col("key").alias("run"), "n")
        longer = counted.groupBy(_last(F.col("key"), order + 2).alias("longer")) \
            .agg(F.max("n").alias("n"))
        return longer.groupBy(_last(F.col("longer"), order + 1).alias("run")) \
            .agg(F.count_if(F.col("n") > 0).alias("n"))

    below = None
    for order in range(ORDER + 1):
        level = level_of(order)
        # Runs of one context; at most one for each symbol.
        context = Window.partitionBy(F.shiftright("run", 8))
        every, kinds = F.sum("n").over(context), F.count_if(F.col("n") > 0).over(context)
        if below is None:
            below = level.withColumn("all", every).withColumn("kinds", kinds) \
                .withColumn("rest", -F.log10(SYMBOLS - F.col("kinds")))
            continue
        shorter = below.select(F.col("run").alias("end"), F.col("n").alias("n0"),
                               F.col("all").alias("all0"), F.col("kinds").alias("kinds0"),
                               F.col("rest").alias("rest0"))
        ruled_out = F.sum(F.when(F.col("n") > 0, F.col("n0")).otherwise(0)).over(context)
        left = F.col("all0") - F.col("ruled_out")
        below = level.withColumn("end", _last(F.col("run"), order)) \
            .join(shorter, "end").withColumn("all", every).withColumn("kinds", kinds) \
            .withColumn("ruled_out", ruled_out) \
            .select("run", "n", "all", "kinds", _chance(
                F.col("n0"), left, F.col("kinds0") - F.col("kinds"), F.col("rest0")).alias("rest"))
    return below.select(F.col("run").alias("key"), _chance(
        F.col("n"), F.col("all"), F.col("kinds"), F.col("rest")).alias("value"))


def _last(run: Column, size: int) -> Column:
    return run.bitwiseAND(F.lit((1 << 8 * size) - 1))


def _chance(n: Column, every: Column, kinds: Column, rest: Column) -> Column:
    """log10 probability of a symbol seen ``n`` times among ``every`` of ``kinds``
    different ones; ``rest`` is that after an escape. Nothing left to see: no escape."""
    return F.when(every <= 0, rest).when(n > 0, F.log10((n - ESCAPE) / every)) \
        .otherwise(F.log10(kinds * ESCAPE / every) + rest)


def score_documents(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score all of them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. One row per row of
    it: ``doc_id``; ``held_out`` (null counts as false); ``n_tokens``, its words and one
    end; ``n_known``, those that training texts have; ``train_tokens``, all tokens of
    these; ``base_score``, the text's log10 probability by word frequencies alone; and
    ``score``, that by the model. A null text is an empty one, repeated rows are learned
    and scored each, and an empty table gives no rows.
    """
    size = F.octet_length(F.col("text").cast("string"))
    total = docs.agg(F.sum(size)).first()[0] or 0
    id_type = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.select(
        F.col("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", size), F.lit(total // block_bytes + 1)).alias("block")) \
        .mapInArrow(_packed, f"doc_id {id_type}, held_out boolean, block long, size long, words binary")
    keys = staged(dealt.groupBy("block").applyInArrow(
        _count_block, "block long, key long, n long"), "block-keys")
    counts = staged(keys.groupBy("key").agg(F.sum("n").alias("n")), "key-counts")
    words = counts.where("key < 0")
    known = words.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    different, tokens = known
    values = _run_scores(counts.where("key >= 0")) \
        .unionByName(words.select("key", F.col("n").cast("double").alias("value")))
    slices = keys.select("block", "key").join(values, "key")

    def score_block(docs: pa.Table, values: pa.Table) -> pa.Table:
        value, place = values["value"].to_numpy(), pd.Index(values["key"].to_numpy())
        sums = np.zeros((4, len(docs)))
        for keys, owner in _keys(docs):
            found = value[place.get_indexer(keys)]
            word = keys < 0
            base = np.log10((found[word] + 0.5) / (tokens + 0.5 * (different + 1)))
            for row, (of, weights) in enumerate((
                    (owner[word], None), (owner[word], found[word] > 0), (owner[word], base),
                    (owner[~word], found[~word]))):
                sums[row] += np.bincount(of, weights, len(docs))
        counted = pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64))
        return pa.table([docs["doc_id"], docs["held_out"], *counted,
                         pa.array(np.full(len(docs), tokens)), pa.array(sums[2]), pa.array(sums[3])],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                               "base_score", "score"])

    return dealt.groupBy("block").cogroup(slices.groupBy("block")).applyInArrow(
        score_block, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, "
                     "train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, tables_dir, "documents"), held_out)
