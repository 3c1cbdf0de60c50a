"""Packing tokenised documents into fixed-length training sequences by best fit.

Every document becomes its token ids followed by one end id. A document longer
than a sequence is cut into full-length pieces, the first of which may be
shorter; nothing else is cut. Pieces are then packed so that few sequences are
needed:

1. pieces are range-sorted by length, longest first, and ranked across the
   whole table (no single task sees all of them);
2. in bulk rounds, one per length from long to short, all pieces of that length
   look for their successor among the open gaps: the smallest gap that holds
   them. Where several want the same gap, the lower rank gets it and the others
   go on to the next gap; leftovers open new sequences; the gaps are updated
   and the next round starts;
3. the rounds' decisions are applied to all pieces in one distributed pass.

Lengths are whole numbers up to the sequence length, so pieces of one length,
and gaps of one size, are interchangeable. A round therefore decides by ranges
of ranks, not by single pieces: what it works on is one count per length, at
most ``capacity`` rows, however large the corpus.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.llm.staging import staged
from shopflat.operators.numbering import number_in_order
from shopflat.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# Text that the vocabulary takes as one id of its own.
SPECIAL_IDS = {"<|endoftext|>": 50256}
# How the byte-level vocabulary splits text into words before merging bytes.
WORD_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                r"""|\s+(?!\S)|\s+""")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


@lru_cache(maxsize=2)
def load_encoding(path: str):
    """The byte-level BPE of a rank file: one base64 token and its id a line."""
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_IDS)


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The same vocabulary from the JSON file beside the rank file: slower, but without
    a limit on runs of white space."""
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encode(text: str, vocabulary: str) -> np.ndarray:
    """The ids of a text."""
    try:
        return load_encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # raised for a run of about a million spaces
        return np.array(load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids,
                        dtype=np.uint32)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece of a document of ``length`` ids."""
    first = length % capacity or capacity
    bounds = [0, *range(first, length + 1, capacity)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048,
                     end_id: int = 0) -> DataFrame:
    """One row per piece of every document; a null text counts as empty, so it
    is one piece holding just the end id."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encode(text or "", vocabulary), end_id).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append((doc_id, piece, start, length,
                                 zlib.crc32(ids[start:start + length].tobytes())))
            columns = list(zip(*rows)) or [()] * len(PIECE_TYPES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, PIECE_TYPES)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(pieces, PIECES)


def best_fit_rounds(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Where the pieces of each length go, as ranges of ranks.

    ``counts`` has the number of pieces of each length. Each returned row
    ``(length, first_rank, sequence, per_sequence, offset)`` sends the pieces of
    that length from ``first_rank`` (0-based) on, up to the next row's, to
    consecutive sequences from ``sequence`` on, ``per_sequence`` to each, the
    first at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of (first sequence, how many)
    sizes: list[int] = []                        # the sizes that have gaps, ascending
    rows, opened = [], 0

    def add(size: int, first: int, many: int) -> None:
        if size and many:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, many = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = size // length
            full, rest = divmod(min(left, many * each), each)
            rows.append((length, rank, first, each, capacity - size))
            add(size - each * length, first, full)
            if rest:
                add(size - rest * length, first + full, 1)
            used = full + bool(rest)
            add(size, first + used, many - used)
            rank, left = rank + full * each + rest, left - full * each - rest
    return rows


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece (lengths 1 to ``capacity``)."""
    pieces = staged(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rounds = best_fit_rounds(counts, capacity)
    # A piece's rank within its length is its place in the whole order less
    # the number of longer pieces.
    longer, before = {}, 0
    for length in sorted(counts, reverse=True):
        longer[length] = before
        before += counts[length]
    firsts = np.array([longer[r[0]] + r[1] for r in rounds], dtype=np.int64)
    plan = np.array([r[2:] for r in rounds], dtype=np.int64).reshape(-1, 3)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["place"].to_numpy() - 1
            row = np.searchsorted(firsts, rank, side="right") - 1
            sequence, each, offset = plan[row].T
            nth = rank - firsts[row]
            length = batch["length"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + nth // each),
                 pa.array(offset + nth % each * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ordered = pieces.orderBy(F.desc("length"), "doc_id", "piece", "ids_crc32")
    ranked = number_in_order(ordered, "place").select(*pieces.columns, "place")
    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Tokenise and pack ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``vocabulary`` is the rank file, by default the byte-level one in the folder
    that the environment variable TOKENIZER_DIR names; every executor must have
    it at the same path. Repeated rows are packed once each, a null ``doc_id``
    stays null, and an empty table gives an empty result.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(tokenised_pieces(docs, vocabulary, capacity, end_id), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
