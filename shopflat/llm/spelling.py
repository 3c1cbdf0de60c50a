"""Spelling variants: which words differ by one letter from a much more frequent one.

Near words are found by pivotal bigrams. All bigrams have one order, rare ones first.
A word's prefix is its rarest bigrams, and two of these that don't overlap are its
pivots. One changed letter can't touch both pivots: either everything up to the end of
the left one stays as it is, or everything from the right one on. So of two near words,
the one whose prefix ends earlier in the order has a pivot in the other one's prefix, at
the same distance from the start or from the end, with the same letters up to there.
Pivots are therefore looked up among prefixes by place, letters and length, and only
words that meet this way are compared.

Of all pairs of pivots, dynamic programming takes the one that fewest words are likely
to share: rare at their places, and far enough inside to pin the word down.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflat.llm.staging import staged

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 4   # shorter words may not have two bigrams that don't overlap
PREFIX = 5          # bigrams in a word's prefix; three are enough, more give better pivots
PLACES = 12         # distances from the start and the end that are told apart
FLUSH = 300_000     # different words counted before they are passed on


def lower_ascii(text: str | None) -> str:
    """The text with A to Z, and only these, in lower case."""
    return (text or "").encode("utf-8", "replace").lower().decode("utf-8")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, the occurrences of every run of Latin letters in the column
    ``text``. A null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                names=["word", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(LETTERS.findall(lower_ascii(text)))
                if len(counts) > FLUSH:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _bigram_counts(words: DataFrame) -> tuple[dict[str, int], dict[tuple[str, int], int]]:
    """Each bigram's place in the order, rare ones first, and how many words have it so
    many letters after the start or, below zero, before the end.

    There are at most as many bigrams as pairs of the 90 letters that words consist of."""
    length = F.length("word")
    grams = words.select("word", length.alias("length"),
                         F.explode(F.sequence(F.lit(1), length - 1)).alias("at")) \
        .select(F.substring("word", F.col("at"), F.lit(2)).alias("gram"),
                F.least(F.col("at") - 1, F.lit(PLACES)).alias("start"),
                F.least(F.col("length") - F.col("at") - 1, F.lit(PLACES)).alias("end"))
    total: Counter = Counter()
    placed: Counter = Counter()
    for row in grams.groupBy("gram", "start", "end").count().collect():
        total[row.gram] += row["count"]
        placed[row.gram, row.start] += row["count"]
        placed[row.gram, -1 - row.end] += row["count"]
    order = {gram: i for i, gram in enumerate(sorted(total, key=lambda g: (total[g], g)))}
    return order, dict(placed)


def pivots_and_prefix(word: str, order: dict[str, int], placed: dict[tuple[str, int], int]
                      ) -> tuple[int, int, list[int], int]:
    """The places of both pivots, those of all prefix bigrams, and where the prefix ends
    in the order. Equal bigrams are in the prefix together or not at all."""
    ranks = [order[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[:PREFIX][-1]
    prefix = [i for i, rank in enumerate(ranks) if rank <= last]

    # Every further letter that must agree leaves about a third of the words.
    def shared_start(i: int) -> float:
        return placed[word[i:i + 2], min(i, PLACES)] / 3 ** i

    def shared_end(i: int) -> float:
        after = len(word) - 2 - i
        return placed[word[i:i + 2], -1 - min(after, PLACES)] / 3 ** after

    best, left, waiting = None, None, iter(prefix)
    ahead = next(waiting)
    for right in prefix:
        while ahead is not None and ahead <= right - 2:  # the best left pivot so far
            left = min(filter(None, (left, (shared_start(ahead), ahead))))
            ahead = next(waiting, None)
        if left is not None:
            cost = left[0] + shared_end(right), left[1], right
            best = cost if best is None else min(best, cost)
    return best[1], best[2], prefix, last


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words that one inserted, deleted or replaced letter turns
    into each other, in both directions: ``word``, ``near`` and ``near_n``.

    ``words`` has every ``word`` once, of at least four Latin letters, and its ``n``."""
    order, placed = _bigram_counts(words)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                left, right, prefix, last = pivots_and_prefix(word, order, placed)
                size = len(word)
                for at in prefix:
                    rows.append((f"{size}<{word[:at + 2]}", word, n, last, False))
                    rows.append((f"{size}>{word[at:]}", word, n, last, False))
                for other in (size - 1, size, size + 1):
                    rows.append((f"{other}<{word[:left + 2]}", word, n, last, True))
                    rows.append((f"{other}>{word[right:]}", word, n, last, True))
            columns = list(zip(*rows)) or [()] * 5
            types = pa.string(), pa.string(), pa.int64(), pa.int32(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["key", "word", "n", "last", "pivot"])

    found = staged(words.select("word", "n").mapInArrow(
        keys, "key string, word string, n long, last int, pivot boolean")
        .withColumn("key", F.xxhash64("key")), "bigram-keys")
    pivots = found.where("pivot").select("key", "word", "n", "last")
    prefixes = found.where("not pivot").select("key", F.col("word").alias("near"),
                                               F.col("n").alias("near_n"),
                                               F.col("last").alias("near_last"))
    met = pivots.join(prefixes, "key").where(
        (F.col("last") <= F.col("near_last")) & (F.col("word") != F.col("near"))
        & (F.levenshtein("word", "near", 1) == 1))
    return met.select("word", "near", "near_n").unionByName(met.select(
        F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))) \
        .dropDuplicates(["word", "near"])


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead in the end. Each round doubles the way
    that every word has gone; frequencies grow at each step, so ways are short."""
    ways = staged(forms.select("word", F.col("form").alias("root")), "ways")
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = staged(ways.join(on, "root", "left"), "ways")
        if longer.where(F.col("further").isNotNull()).isEmpty():
            return ways
        ways = longer.select("word", F.coalesce("further", "root").alias("root"))


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual form of every word.

    ``words`` has every ``word`` once, of at least four Latin letters, with its number
    ``n``. Returns ``word``; ``form``, its most frequent near word (ties: the first in
    code-point order) if that is at least ``ratio`` times as frequent, else null;
    ``root``, the last word on the way from form to form, or the word itself; ``n``;
    ``n_near``, the number of near words; and ``form_n``, that of the form. ``ratio``
    must be over 1. Other columns are ignored; an empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = staged(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= ratio * F.col("n")
    forms = staged(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "forms")
    return forms.join(_roots(forms.where(F.col("form").isNotNull())), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """:func:`spelling_forms` of the words in the column ``text`` with at least so many
    letters and occurrences."""
    if least_letters < LEAST_LETTERS:
        raise ValueError(f"words need at least {LEAST_LETTERS} letters")
    words = count_words(docs.where(F.length("text") >= least_letters))
    return spelling_forms(words.where((F.length("word") >= least_letters)
                                      & (F.col("n") >= least_count)), ratio)
