"""Finding license notices in documents, whole or in part, also reworded a little.

Templates and texts are compared word by word, in lower case and without
punctuation. Of the hashes of all three-word runs, each window of runs keeps its
smallest (winnowing), so a copied passage gives the same fingerprints wherever it
stands. An inverted index from fingerprints to templates picks candidates and
where they would lie; an alignment within a band around that place then counts
the template's words that the text really has, in order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflat.llm.decontamination import plain
from shopflat.llm.license_texts import LICENSE_TEXTS
from shopflat.llm.words import run_hashes, word_hashes
from shopflat.sources.tables import read_table

RUN, WINDOW = 3, 3         # words per run; runs per window
BAND = 8                   # words that an alignment may drift
TEMPLATES_PER_PASS = 5_000


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept run hashes and their places (word numbers)."""
    runs = run_hashes(words, RUN)
    if runs.size <= WINDOW:
        return runs[runs.argmin()][None] if runs.size else runs, np.array(
            [runs.argmin()] if runs.size else [], dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return runs[places], places


def align(template: list[int], words: list[int], start: int) -> tuple[int, int, int]:
    """Longest common word sequence of the template and the text near ``start``.

    Returns the number of words matched and the first and last of them in the text.
    """
    nothing = (0, 0, 0)
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, start + i - BAND), min(len(words), start + i + BAND + 1)):
            best = max(above.get(j, nothing), row.get(j - 1, nothing))
            if words[j] == word:
                count, first, _ = above.get(j - 1, nothing)
                best = max(best, (count + 1, first if count else j, -j))
            row[j] = best
        above = {**{j: v for j, v in above.items() if j not in row}, **row}
    count, first, last = max(above.values(), default=nothing)
    return count, first, -last


def best_per_place(found: list[tuple[str, int, int, int, float]]) -> list[tuple]:
    """Of the matches (license, first word, end, words matched, coverage) that overlap, the
    one that matches most words and most of its template."""
    starts: list[int] = []
    kept: list[tuple] = []
    for match in sorted(found, key=lambda m: (-m[3] * m[4], m)):
        at = bisect_left(starts, match[1])
        if (at == 0 or kept[at - 1][2] <= match[1]) and (at == len(kept) or kept[at][1] >= match[2]):
            starts.insert(at, match[1])
            kept.insert(at, match)
    return kept


def _scan(docs: DataFrame, templates: list[tuple[str, str]], coverage: float) -> DataFrame:
    words_of = [word_hashes(text) for _, text in templates]
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for number, words in enumerate(words_of):
        for run, place in zip(*winnow(words)):
            index[int(run)].append((number, int(place)))
    known = np.array(sorted(index), dtype=np.uint64)
    as_lists = [w.tolist() for w in words_of]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["plain"].to_pylist()):
                words = word_hashes(text)
                runs, places = winnow(words)
                tried, found = set(), set()
                for hit in np.flatnonzero(np.isin(runs, known)):
                    for number, place in index[int(runs[hit])]:
                        start = int(places[hit]) - place
                        if (number, start) in tried:
                            continue
                        tried.add((number, start))
                        low = max(0, start - BAND)
                        near = words[low:start + len(as_lists[number]) + BAND].tolist()
                        count, first, last = align(as_lists[number], near, start - low)
                        share = count / len(as_lists[number])
                        if share >= coverage:
                            found.add((templates[number][0], low + first, low + last + 1,
                                       count, share))
                rows += [(doc_id, *match) for match in best_per_place(list(found))]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                names=["doc_id", "license", "first_word", "end_word", "matched_words", "coverage"])

    return docs.mapInArrow(scan, "doc_id long, license string, first_word long, end_word long, "
                                 "matched_words long, coverage double")


def find_licenses(docs: DataFrame, templates: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Where ``docs`` (``doc_id``, ``text``) hold a notice of ``templates`` (``license``, ``text``).

    One row per place: the license, the words of the text it spans (from
    ``first_word``, before ``end_word``), how many of them match and which part
    of the template that covers, at least ``coverage``. Where several templates match,
    the best one is reported. Null and empty texts and
    templates match nothing; repeated rows are each reported. Templates are taken
    in blocks of ``TEMPLATES_PER_PASS``, with one pass over the documents each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), plain(F.col("text")).alias("plain"))
    rows = ((r[0], r[1]) for r in templates.select("license", plain(F.col("text"))).distinct()
            .toLocalIterator() if r[1])
    found = None
    while block := list(islice(rows, TEMPLATES_PER_PASS)):
        part = _scan(texts, block, coverage)
        found = part if found is None else found.unionByName(part)
    return _scan(texts.limit(0), [], coverage) if found is None else found


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usual license notice in the documents."""
    templates = spark.createDataFrame([(k, t) for k, v in LICENSE_TEXTS.items() for t in v],
                                      "license string, text string")
    return find_licenses(read_table(spark, tables_dir, "documents"), templates)
